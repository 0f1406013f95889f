"""Prepare a corpus for training: drop toxic texts and copies, mix the sources, pack sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` has
the columns of the table ``documents``, and returns what the next stage works on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.content_sort import exact_duplicates
from basketry.llm.mixture import mix_sources
from basketry.llm.packing import pack_documents
from basketry.llm.simhash import near_duplicates
from basketry.llm.toxicity import drop_toxic, fit_toxicity, held_out
from basketry.session import materialize
from basketry.sources.tables import read_table

#: Names a row of a stage's input. Document ids may be null or repeat.
ROW = "pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with an order-preserving row key: by id, nulls last, then by position.

    The numbered rows are written, since a position depends on how many tasks read the input:
    decisions and the rows that they are joined to must see the same one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"),
                   F.monotonically_increasing_id().alias("position"))
    return materialize(docs.withColumn(ROW, key), "numbered")


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``decisions``."""
    keys = decisions.select(F.col(f"{ROW}.position").alias("kept_position"))
    kept = docs.join(keys, docs[ROW]["position"] == keys["kept_position"], "left_semi")
    return kept.drop(ROW)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model fitted to the labels takes for toxic. Null texts stay."""
    labels = read_table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is equal apart from white space.

    Null and empty texts are one group. Of equal rows one stays.
    """
    rows = _numbered(docs)
    return _keep(rows, exact_duplicates(rows, id=ROW).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, a null id last."""
    rows = _numbered(docs)
    groups = near_duplicates(rows, id=ROW)
    return _keep(rows, groups.where(F.col(ROW) == F.col("component_id")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    rows = _numbered(docs)
    copies = mix_sources(rows, id=ROW, draw_by="doc_id").where("copies > 0").select(
        F.col(f"{ROW}.position").alias("mixed_position"), F.col("copies").cast("int").alias("mixed_copies"))
    joined = rows.join(copies, rows[ROW]["position"] == copies["mixed_position"])
    repeated = joined.withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), "mixed_copies")))
    return repeated.drop(ROW, "mixed_position", "mixed_copies", "mixed_copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing and rereading each result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
