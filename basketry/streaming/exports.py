"""Structured Streaming ingestion of till export files.

The stream is a folder of Parquet files with ``(file_name, line_no, line)`` rows, one file
per export file, taken oldest first. Lines are classified exactly as in the batch ingest
(:mod:`basketry.sources.exports`): invalid lines go, with their reason, to the quarantine,
and valid lines are added to the day baskets.

An export arrives whole, in one file. What the stream remembers of it is its name, one row
for each export: one that is delivered again under another path is left out, whatever it
holds then. Every micro-batch writes what it adds, under its number:

- ``quarantine/batch_id=<id>``: invalid lines,
- ``baskets/batch_id=<id>``: purchases counted by day, customer and article,
- ``files/batch_id=<id>``: names of the exports that it took.

A batch depends only on its files and on the names of earlier batches, so a batch that is
repeated after a failure writes the same rows again. The readers below count them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.sources.exports import split_export_lines
from basketry.sources.tables import path_exists
from basketry.streaming.purchases import ANY_AGE, _start, write_batch_once

EXPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def export_stream(spark: SparkSession, path: str, files_per_trigger: int = 32) -> DataFrame:
    """The export files below ``path`` as a stream of lines, oldest file first."""
    return spark.readStream.schema(EXPORT_SCHEMA).options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge=ANY_AGE).parquet(path)


def _new_exports(batch: DataFrame, batch_id: int, files: str) -> DataFrame:
    """The lines of exports that no earlier batch took, each line once."""
    lines = batch.dropDuplicates(["file_name", "line_no"])
    if not path_exists(batch.sparkSession, files):
        return lines
    seen = batch.sparkSession.read.schema("file_name string, batch_id long").parquet(files)
    return lines.join(seen.where(F.col("batch_id") < batch_id), "file_name", "left_anti")


def start_export_ingest(lines: DataFrame, out: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Start adding exports to ``out/baskets`` and ``out/quarantine``, and their names to ``out/files``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _new_exports(batch, batch_id, f"{out}/files").persist()
        valid, bad = split_export_lines(new)
        counts = valid.groupBy("day", "customer_id", "item").agg(F.count(F.lit(1)).alias("n"))
        write_batch_once(bad, f"{out}/quarantine/batch_id={batch_id}")
        write_batch_once(counts, f"{out}/baskets/batch_id={batch_id}")
        write_batch_once(new.select("file_name").distinct(), f"{out}/files/batch_id={batch_id}")
        new.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger_once)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every invalid line with its ``reason``."""
    lines = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "line", "reason")
    return lines.dropDuplicates(["file_name", "line_no"])


def current_baskets(spark: SparkSession, out: str) -> DataFrame:
    """Every day basket so far: articles ascending, repeats kept."""
    key = ["day", "customer_id", "item"]
    added = spark.read.parquet(f"{out}/baskets").dropDuplicates([*key, "batch_id"])
    total = added.groupBy(*key).agg(F.sum("n").alias("n"))
    pairs = total.groupBy("day", "customer_id").agg(F.array_sort(F.collect_list(F.struct("item", "n"))).alias("_c"))
    items = F.flatten(F.transform("_c", lambda p: F.array_repeat(p["item"], p["n"].cast("int"))))
    return pairs.select("day", "customer_id", items.alias("items"))
