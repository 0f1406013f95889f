"""Pack tokenized documents into sequences of fixed length by harmonic classes."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.schemas import extended
from basketry.session import materialize
from basketry.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2

#: A piece is left as it is when a sequence full of such pieces wastes at most this share.
MAX_WASTE = 1 / 64

#: Pieces shorter than this part of a sequence are never cut.
SMALLEST_CUT = 16

#: Words whose ids a Python worker remembers. When full, the memory starts afresh.
REMEMBERED_WORDS = 1_000_000


class WordIds:
    """Token ids of UTF-8 texts, as packed 32-bit integers (little-endian, as on all workers).

    The tokenizer drops white space before it forms tokens, so a text's ids are those of its
    words one after another. Each word is tokenized once and remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words = text.split()
        known = self._known
        new = list(set(words).difference(known))
        if new:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                new = list(set(words))
            found = self._tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)
            known.update(zip(new, (array("I", x.ids).tobytes() for x in found)))
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def per_sequence(length: int, capacity: int) -> int:
    """How many pieces of this length share a sequence: the harmonic class.

    Counts over 32 are rounded down to five significant bits, so there are few classes.
    """
    count = capacity // length
    drop = max(0, count.bit_length() - 5)
    return count >> drop << drop


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut a document into pieces ``(start, length)`` that fill sequences of their class.

    Full sequences come first. What is left stays whole if its class wastes little;
    otherwise the largest part that fills its class exactly (a half, a third, ...) is cut off.
    """
    start = 0
    while start < n_tokens:
        left = n_tokens - start
        length = min(left, capacity)
        count = capacity // length
        if length * SMALLEST_CUT > capacity and capacity - count * length > MAX_WASTE * capacity:
            length = capacity // (count + 1)
        yield start, length
        start += length


def _pieces(batches: Iterator[pa.RecordBatch], id: str, text: str, tokenizer: str, capacity: int,
            end_id: int) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    word_ids = _word_ids(tokenizer)
    end = end_id.to_bytes(4, "little")
    seen: dict[int, int] = {}
    for batch in batches:
        rows, out = [], []
        for row, value in enumerate(batch[text].cast(pa.binary())):
            ids = word_ids(value.as_py() or b"") + end
            total = len(ids) // 4
            for start, length in cut(total, capacity):
                count = per_sequence(length, capacity)
                place = seen.get(count, 0)
                seen[count] = place + 1
                rows.append(row)
                out.append((start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total, count, place))
        columns = [pa.array(x, pa.int64()) for x in zip(*out)] or [pa.array([], pa.int64())] * 6
        yield pa.RecordBatch.from_arrays(
            [batch[id].take(pa.array(rows, pa.int64())), *columns, pa.array([part] * len(rows), pa.int64())],
            names=[id, "start", "length", "ids_crc32", "doc_tokens", "count", "place", "part"])


def _first_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Put pieces into sequences, longest first, each into the first one with room."""
    pieces = pieces.sort_values(["length", "count", "place"], ascending=[False, True, True], ignore_index=True)
    used: list[int] = []
    sequence, offset = [], []
    for length in pieces["length"]:
        at = next((i for i, x in enumerate(used) if x + length <= capacity), len(used))
        if at == len(used):
            used.append(0)
        sequence.append(at)
        offset.append(used[at])
        used[at] += length
    return pieces.assign(sequence=sequence, offset=offset)


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can open; it must
    ignore white space between words. ``end_id`` follows each document. Returns one row per
    piece of a document: the id, ``start`` (its first token in the document), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps). A null or empty
    text is a document of only the end id. Repeated rows are packed as often as they stand.

    Tasks cut and class their documents on their own. A class holds ``count`` pieces in every
    sequence; counts per task and class number the pieces, so only one sequence per class can
    stay incomplete. The pieces of those, fewer than ``count`` in each class whatever the size
    of the input, are packed together by first fit.
    """
    rows = docs.select(id, text)
    schema = extended(docs.select(id).schema, "start long, length long, ids_crc32 long, doc_tokens long, "
                                              "count long, place long, part long")
    pieces = materialize(rows.mapInArrow(
        lambda batches: _pieces(batches, id, text, tokenizer, capacity, end_id), schema), "pieces")

    counts = pieces.groupBy("count", "part").agg(F.count("*").alias("n"))
    tasks_before = Window.partitionBy("count").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = counts.select("count", "part", F.coalesce(F.sum("n").over(tasks_before), F.lit(0)).alias("base"))
    classes = counts.groupBy("count").agg(F.floor(F.sum("n") / F.col("count")).alias("full"))
    smaller = Window.orderBy("count").rowsBetween(Window.unboundedPreceding, -1)
    classes = materialize(
        classes.withColumn("first", F.coalesce(F.sum("full").over(smaller), F.lit(0))), "classes")
    numbered = (
        pieces.join(tasks, ["count", "part"]).withColumn("place", F.col("place") + F.col("base"))
        .join(F.broadcast(classes), "count")  # a fixed number of classes
        .withColumn("sequence", F.floor(F.col("place") / F.col("count")))
    )
    columns = [id, "start", "length", "ids_crc32", "doc_tokens"]
    complete = F.col("sequence") < F.col("full")
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    full = (
        numbered.where(complete).withColumn("sequence_id", F.col("first") + F.col("sequence"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select(*columns, "sequence_id", "offset")
    )
    rest = numbered.where(~complete).select(*columns, "count", "place")
    rest = rest.groupBy().applyInPandas(
        lambda group: _first_fit(group, capacity), extended(rest.schema, "sequence long, offset long"))
    n_full = classes.agg(F.coalesce(F.sum("full"), F.lit(0)).alias("n_full"))
    rest = rest.join(F.broadcast(n_full), F.lit(True)).select(
        *columns, (F.col("n_full") + F.col("sequence")).alias("sequence_id"), "offset")
    return full.unionByName(rest)


def packing_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents with the word-level tokenizer in the folder ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
