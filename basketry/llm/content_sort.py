"""Exact duplicates by sorting contents: equal texts become neighbours and are compared whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.session import materialize
from basketry.sources.tables import read_table

#: The white space that a comparison of contents ignores.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Code points of the content in a splitter. Splitters only say where partitions begin; the
#: comparison of neighbours reads whole contents.
SPLITTER_CHARS = 24


def _mark_runs(batches: Iterator[pa.RecordBatch], id: str) -> Iterator[pa.RecordBatch]:
    """Find runs of equal contents in one sorted partition.

    Only the ids of the run at hand are held back, until its length is known. The first and
    the last run may go on in a neighbouring partition and are marked ``edge``.
    """
    part = TaskContext.get().partitionId()
    held: list[pa.Table] = []
    last, at_start = None, True

    def flush(run_starts: np.ndarray, rows: pa.Table, final: bool) -> pa.Table:
        nonlocal at_start
        counts = np.diff(np.append(run_starts, len(rows)))
        edge = np.zeros(len(counts), dtype=bool)
        edge[0] |= at_start
        edge[-1] |= final
        at_start = False
        kept = np.zeros(len(rows), dtype=bool)
        kept[run_starts] = True
        keep = rows[id].take(pa.array(np.repeat(run_starts, counts)))
        return pa.table({
            id: rows[id], "chars": rows["chars"], "text_sha256": rows["text_sha256"], "keep_id": keep,
            "group_size": np.repeat(counts, counts), "kept": kept, "edge": np.repeat(edge, counts),
            "part": np.full(len(rows), part, dtype=np.int32),
        })

    for batch in batches:
        if not len(batch):
            continue
        content = batch["content"]
        new = np.ones(len(batch), dtype=bool)
        new[0] = last is None or content[0].as_py() != last
        new[1:] = ~np.asarray(pc.equal(content[1:], content[:-1]))
        last = content[-1].as_py()
        rows = pa.table({name: batch[name] for name in (id, "chars", "text_sha256")})
        starts = np.flatnonzero(new)
        if len(starts) and (held or starts[-1] > 0):
            done = pa.concat_tables([*held, rows[: starts[-1]]])
            before = len(done) - starts[-1]
            begins = starts[:-1] + before
            if len(done):
                begins = begins if len(begins) and begins[0] == 0 else np.append(0, begins)
                yield from flush(begins, done, False).combine_chunks().to_batches()
            held = []
        held.append(rows[starts[-1] if len(starts) else 0 :])
    if held:
        yield from flush(np.zeros(1, dtype=np.int64), pa.concat_tables(held), True).combine_chunks().to_batches()


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are equal apart from white space, and choose the row that stays.

    Returns one row per input row: the id, ``keep_id`` (of the row that stays: the most code
    points in the original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. A null text counts as empty, and all
    empty texts are equal; a null id sorts after every other id; of wholly equal rows one stays.

    Rows are range-partitioned by the beginning and a hash of their content, then by the
    order of preference, so a group of any size spreads over several tasks. Each task sorts
    its rows (spilling to disk) and compares neighbours. A group cut by a partition's edge is
    put together by digest from one row per edge: at most two rows per partition.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id), F.translate(whole, WHITE_SPACE, "").alias("content"), F.length(whole).alias("chars")
    ).withColumns({"beginning": F.substring("content", 1, SPLITTER_CHARS), "code": F.xxhash64("content")})
    preference = [F.desc("chars"), F.asc_nulls_last(id)]
    ordered = (
        rows.repartitionByRange("beginning", "code", *preference)
        .sortWithinPartitions("beginning", "code", "content", *preference)
        .select(id, "chars", F.sha2("content", 256).alias("text_sha256"), "content")
    )
    id_type = rows.schema[id].dataType
    schema = T.StructType([
        T.StructField(id, id_type), T.StructField("chars", T.IntegerType()),
        T.StructField("text_sha256", T.StringType()), T.StructField("keep_id", id_type),
        T.StructField("group_size", T.LongType()), T.StructField("kept", T.BooleanType()),
        T.StructField("edge", T.BooleanType()), T.StructField("part", T.IntegerType()),
    ])
    marked = materialize(ordered.mapInArrow(lambda batches: _mark_runs(batches, id), schema), "content-runs")
    first = F.min(F.struct(-F.col("chars"), F.col("keep_id").isNull(), F.col("keep_id").alias("id"), "part"))
    edges = (
        marked.where("edge AND kept").groupBy("text_sha256")
        .agg(first.alias("first"), F.sum("group_size").alias("total"))
    )
    # At most two rows for each partition of the sort.
    joined = marked.join(F.broadcast(edges), "text_sha256", "left")
    on_edge = F.col("first").isNotNull()
    return joined.select(
        id,
        F.when(on_edge, F.col("first.id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & (~on_edge | (F.col("first.part") == F.col("part")))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the exact copies among all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
