"""Shards of limited size by extendible hashing: only a bucket that is too large splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from basketry.session import materialize, scratch_path, sized_broadcast
from basketry.sources.tables import read_table

#: Largest number of text bytes in a shard: 100 TB make about a million folders.
SHARD_BYTES = 128 << 20

#: Hash bits added to the directory at once.
STEP_BITS = 12

_HASH_BITS = 60


def _prefix(bits) -> F.Column:
    """The first ``bits`` of the 60-bit code, as text of zeros and ones."""
    return F.substring(F.lpad(F.bin("code"), _HASH_BITS, "0"), F.lit(1), bits)


def _code(id: Column) -> Column:
    """60 hash bits of a row. Half of them come from the id, so equal ids share the upper levels
    of the directory; the others come from the row's position."""
    row = F.monotonically_increasing_id()
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(id), 34), 30) + F.shiftrightunsigned(F.xxhash64(row), 34)


def _bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def assign_shards(docs: DataFrame, id: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Give every document a shard of at most ``limit`` text bytes.

    A shard is a prefix of the hash bits: the shortest one whose documents fit the limit, so
    a bucket splits on another bit only while it is too large, and documents keep their shard
    when others are added elsewhere. Returns one row per input row: the id, ``n_bytes``,
    ``shard`` (zeros and ones, empty when everything fits one shard), ``shard_bytes`` and
    ``shard_docs``. A document larger than the limit ends up in a shard of its own. A null text has no
    bytes. Rows with equal ids are told apart by their position, so repeats can split too.

    Only ids, sizes and codes are shuffled. Each pass sums the sizes by the next
    ``STEP_BITS`` of the hash and adds those sums up for all shorter prefixes; buckets that
    are still too large go on to the next pass.
    """
    sizes = docs.select(F.col(id).alias("id"), _bytes(F.col(text)).alias("n_bytes"), _code(F.col(id)).alias("code"))
    return _assign(materialize(sizes, "shard-sizes"), limit).withColumnRenamed("id", id)


def _assign(rest: DataFrame, limit: int) -> DataFrame:
    """Shards of rows with ``id``, ``n_bytes`` and ``code``, which must not change when read again."""
    done = None
    for depth in range(0, _HASH_BITS, STEP_BITS):
        deepest = depth + STEP_BITS
        cells = rest.groupBy(_prefix(F.lit(deepest)).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("docs"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("bits")
        buckets = (
            cells.select("*", levels).groupBy(F.substring("cell", F.lit(1), F.col("bits")).alias("shard"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
            .where((F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1))
        )
        # Of the prefixes of a cell that fit, the shortest is the shard.
        directory = (
            cells.select("cell", levels).withColumn("shard", F.substring("cell", F.lit(1), F.col("bits")))
            .join(buckets, "shard").groupBy("cell")
            .agg(F.min_by(F.struct("shard", "shard_bytes", "shard_docs"), "bits").alias("found"))
        )
        placed = materialize(
            rest.withColumn("cell", _prefix(F.lit(deepest))).join(directory, "cell", "left").drop("cell"), "shards")
        found = placed.where("found IS NOT NULL").select("id", "n_bytes", "found.*")
        done = found if done is None else done.unionByName(found)
        rest = placed.where("found IS NULL").drop("found")
        if rest.isEmpty():
            break
    else:
        last = rest.select("id", "n_bytes", _prefix(F.lit(_HASH_BITS)).alias("shard"))
        sums = last.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs"))
        done = done.unionByName(last.join(sums, "shard").select("id", "n_bytes", "shard", "shard_bytes", "shard_docs"))
    return done


def _place(coded: DataFrame, shards: DataFrame) -> DataFrame:
    """Add to rows with a ``code`` the ``shard`` that it begins with.

    Shards are looked up by equality, once for each length that occurs. Most shards have one of
    two or three lengths, since hashing spreads the documents evenly.
    """
    lengths = shards.groupBy(F.length("shard").alias("bits")).count().orderBy("bits").collect()  # at most 61 rows
    placed = coded.withColumn("shard", F.lit(None).cast("string"))
    for bits, n_shards in lengths:
        level = shards.where(F.length("shard") == bits).select(F.col("shard").alias("found"))
        placed = placed.join(sized_broadcast(level, n_shards), _prefix(F.lit(bits)) == F.col("found"), "left")
        placed = placed.withColumn("shard", F.coalesce("shard", "found")).drop("found")
    return placed


def write_shards(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write every row of ``docs`` once below ``path``, in one folder ``shard=...`` for each shard.

    Shards are those of ``assign_shards``; ids may be null or repeat. The documents are first
    copied with their hash codes, since positions can change when they are read again. A row's
    shard is the one that its code begins with, so texts are shuffled only to their shards.
    """
    spark = docs.sparkSession
    coded = docs.select(F.struct("*").alias("doc"), _bytes(F.col(text)).alias("n_bytes"), _code(F.col(id)).alias("code"))
    copy = scratch_path(spark, "coded-documents")
    coded.write.option("compression", "zstd").parquet(copy)
    coded = spark.read.schema(coded.schema).parquet(copy)
    shards = _assign(coded.select(F.col("doc")[id].alias("id"), "n_bytes", "code"), limit).select("shard").distinct()
    placed = _place(coded, materialize(shards, "shard-names")).select("doc.*", "shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents that ``write_shards`` wrote, with their ``shard``. ``schema`` is that of the documents."""
    written = spark.read.schema(StructType([*schema.fields]).add("shard", StringType())).parquet(path)
    return written.withColumn("shard", F.coalesce("shard", F.lit("")))  # an empty name is read as null


def list_shards(written: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """What written shards hold: the columns of ``assign_shards``, taken from the texts in the files."""
    rows = materialize(written.select(id, _bytes(F.col(text)).alias("n_bytes"), "shard"), "shard-rows")
    sums = materialize(
        rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs")), "shard-sums")
    return rows.join(sized_broadcast(sums, sums.count()), "shard").select(id, "n_bytes", "shard", "shard_bytes", "shard_docs")


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards below the checkpoint folder, and list what the shards hold."""
    docs = read_table(spark, folder, "documents")
    path = scratch_path(spark, "document-shards")
    write_shards(docs, path)
    return list_shards(read_shards(spark, path, docs.schema))
