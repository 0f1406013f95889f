"""Passages that stand in several documents: long word windows, found by super-k-mers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.text_arrays import SpanHasher, byte_hasher, read_texts, slices
from basketry.session import materialize
from basketry.sources.tables import read_table

WINDOW_WORDS = 50

#: Words of the part that names a window's bucket, its minimiser: the part with the least hash.
MINIMISER_WORDS = 16

_STRETCH = T.ArrayType(T.StructType([
    T.StructField("minimiser", T.LongType()), T.StructField("start", T.IntegerType()),
    T.StructField("windows", T.IntegerType()), T.StructField("content", T.LongType())]))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima of doubling widths."""
    n, span = len(x) - width + 1, 1
    if n <= 0:
        return x[:0]
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:n], x[width - span :][:n])


def _stretches(column: pa.Array, k: int, m: int) -> tuple[np.ndarray, pa.Array]:
    """Per text its number of words and its stretches: consecutive windows with one minimiser."""
    texts = read_texts(column)
    words = SpanHasher(byte_hasher(texts)(texts.start, texts.end))
    begin = np.arange(max(0, len(texts.start) - m + 1))
    least = sliding_minimum(words(begin, begin + m), k - m + 1)
    begin = np.arange(len(least))
    inside = texts.text[begin] == texts.text[begin + k - 1] if len(begin) else np.zeros(0, bool)
    begin, least = begin[inside], least[inside]
    owner = texts.text[begin]
    change = np.ones(len(begin), dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(change)
    n = np.diff(np.append(at, len(begin)))
    begin, least, owner = begin[at], least[at], owner[at]
    fields = [least.view(np.int64), (begin - texts.first[owner]).astype(np.int32), n.astype(np.int32),
              words(begin, begin + n + k - 1).view(np.int64)]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(x) for x in fields], names=[f.name for f in _STRETCH.elementType])
    return np.diff(texts.first), pa.ListArray.from_arrays(pa.array(bounds), values)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _earlier(first: Column | str, id: Column | str) -> Column:
    """True if ``first`` comes before ``id``; a null id comes after all others."""
    first, id = (F.col(x) if isinstance(x, str) else x for x in (first, id))
    return F.coalesce(first < id, first.isNotNull())


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", k: int = WINDOW_WORDS,
                           m: int = MINIMISER_WORDS) -> DataFrame:
    """Remove every word inside a ``k``-word window that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_sha256``, the
    digest of the remaining words joined by single blanks. Windows are judged on the input,
    so removals do not influence each other. A null text has no words, a text of fewer than
    ``k`` words loses none, and repeats inside one document (or under one id) stay. A null id
    comes after all others.

    Consecutive windows of a text mostly share their minimiser and form one stretch (a
    super-k-mer), and equal windows always share it. So stretches are first compared by
    minimiser and digest only. A minimiser of one document is done, and where all stretches of a
    minimiser are equal, all but the first document's are removed whole. Only the others
    travel as packed strings to their minimiser's bucket, where equal strings are folded and
    the windows of the different ones are sorted and compared. Each aggregation combines
    before its shuffle, so a passage that very many documents share stays small.
    """
    code = F.xxhash64(text).alias("code")  # tells apart rows that share an id
    rows = docs.select(F.col(id).alias("id"), code, F.col(text).alias("text"))
    key = T.StructType([rows.schema["id"], T.StructField("code", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, stretches = _stretches(part["text"], k, m)
                whole = [_digest((x.as_py() or b"").split()) for x in part["text"].cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["code"], pa.array(n_words), pa.array(whole), stretches],
                    names=["id", "code", "n_words", "whole", "stretches"])

    scanned = materialize(rows.mapInArrow(scan, T.StructType([
        *key, T.StructField("n_words", T.LongType()), T.StructField("whole", T.StringType()),
        T.StructField("stretches", _STRETCH)])), "stretches")
    stretches = scanned.select("id", "code", F.inline("stretches"))

    buckets = stretches.groupBy("minimiser").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.max(F.col("id").isNull()).alias("unnamed"),
        (F.min("content") != F.max("content")).alias("mixed"),
    ).where("first < last OR (unnamed AND first IS NOT NULL)").select("minimiser", "first", "mixed")
    shared = materialize(
        stretches.join(buckets, "minimiser").where(F.col("mixed") | _earlier("first", "id")), "shared")
    span = lambda start, length: F.struct(start.cast("int").alias("start"), F.lit(length).cast("int").alias("length")
                                          if isinstance(length, int) else length.cast("int").alias("length"))
    whole_stretches = shared.where("NOT mixed").select(
        "id", "code", span(F.col("start"), F.col("windows") + (k - 1)).alias("span"))

    # Texts of the documents with shared stretches, each with the stretches that must be compared.
    compared = F.collect_set(F.when(F.col("mixed"), F.struct("minimiser", "start", "windows")))
    wanted = shared.groupBy("id", "code").agg(compared.alias("compared"))
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["code"] == b["code"])
    texts = materialize(rows.join(wanted, same(rows, wanted)).select(rows["id"], rows["code"], "text", "compared"), "texts")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, out = [], []
            for i, (value, found) in enumerate(zip(batch["text"].cast(pa.binary()), batch["compared"])):
                words = (value.as_py() or b"").split()
                for x in found.as_py():
                    owner.append(i)
                    out.append((x["minimiser"], x["start"],
                                b" ".join(words[x["start"] : x["start"] + x["windows"] + k - 1]).decode()))
            minimiser, start, packed = zip(*out) if out else ((), (), ())
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(owner), batch["code"].take(owner), pa.array(minimiser, pa.int64()),
                 pa.array(start, pa.int32()), pa.array(packed, pa.string())],
                names=["id", "code", "minimiser", "start", "packed"])

    travelling = texts.where(F.size("compared") > 0).mapInArrow(pack, T.StructType([
        *key, T.StructField("minimiser", T.LongType()), T.StructField("start", T.IntegerType()),
        T.StructField("packed", T.StringType())]))
    travelling = materialize(travelling.withColumn("string", F.xxhash64("packed")), "packed")
    strings = travelling.groupBy("minimiser", "packed").agg(
        F.min("id").alias("first"), F.first("string").alias("string"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "packed"):
                found = read_texts(part["packed"])
                begin = np.arange(max(0, len(found.start) - k + 1))
                begin = begin[found.text[begin] == found.text[begin + k - 1]]
                owner = found.text[begin]
                keys = SpanHasher(byte_hasher(found)(found.start, found.end))(begin, begin + k).view(np.int64)
                rows = part.select(["minimiser", "string", "first"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(keys), pa.array((begin - found.first[owner]).astype(np.int32))],
                    names=["minimiser", "string", "first", "window", "place"])

    windows = materialize(strings.mapInArrow(unpack, T.StructType([
        T.StructField("minimiser", T.LongType()), T.StructField("string", T.LongType()),
        T.StructField("first", key["id"].dataType), T.StructField("window", T.LongType()),
        T.StructField("place", T.IntegerType())])), "windows")
    earliest = windows.groupBy("minimiser", "window").agg(F.min("first").alias("earliest"))
    answers = (
        windows.join(earliest, ["minimiser", "window"]).where("earliest IS NOT NULL")
        .groupBy("minimiser", "string").agg(F.collect_list(F.struct("place", "earliest")).alias("places"))
    )
    single_windows = (
        travelling.join(answers, ["minimiser", "string"])
        .select("id", "code", "start", F.filter("places", lambda x: _earlier(x["earliest"], F.col("id"))).alias("places"))
        .select("id", "code", F.explode(F.transform("places", lambda x: span(F.col("start") + x["place"], k))).alias("span"))
    )
    spans = whole_stretches.unionByName(single_windows).groupBy("id", "code").agg(F.collect_set("span").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for value, found in zip(batch["text"].cast(pa.binary()), batch["spans"]):
                words = value.as_py().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                for x in found.as_py():
                    change[x["start"]] += 1
                    change[x["start"] + x["length"]] -= 1
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                removed.append(len(words) - len(kept))
                digests.append(_digest([words[i] for i in kept]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["code"], pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["id", "code", "n_removed", "kept_sha256"])

    cut = texts.select("id", "code", "text").join(spans, same(texts, spans)).select(
        texts["id"], texts["code"], "text", "spans")
    cut = cut.mapInArrow(remove, T.StructType([
        *key, T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]))
    cut = cut.dropDuplicates(["id", "code"])  # rows that are equal as a whole
    return scanned.join(cut, same(scanned, cut), "left").select(
        scanned["id"].alias(id), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"))


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of fifty words and more that earlier documents hold too."""
    return drop_repeated_passages(read_table(spark, folder, "documents"))
