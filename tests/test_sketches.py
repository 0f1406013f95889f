"""Bounded-memory summaries: Misra-Gries error bound and key-consistent sampling."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from basketry.operators.sketches import heavy_hitters, sample_by_key


def test_heavy_hitters_stay_within_the_bound(spark):
    rng = random.Random(1)
    values = [0] * 3000 + [1] * 1500 + [rng.randrange(2, 5000) for _ in range(20000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "item bigint").repartition(4)
    capacity = 50
    got = {r.item: r["count"] for r in heavy_hitters(df, "item", capacity).collect()}
    true = Counter(values)
    bound = len(values) / (capacity + 1)
    for item, n in true.items():
        estimate = got.get(item, 0)
        assert n - bound <= estimate <= n
    assert got[0] >= 3000 - bound and got[1] >= 1500 - bound


def test_heavy_hitters_exact_when_capacity_suffices(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(1000)], "item bigint")
    assert {r.item: r["count"] for r in heavy_hitters(df, "item", 10).collect()} == dict(Counter(i % 7 for i in range(1000)))


def test_sample_keeps_whole_keys(spark):
    rows = [(k, i) for k in range(2000) for i in range(3)]
    df = spark.createDataFrame(rows, "key int, i int")
    sample = sample_by_key(df, ["key"], 0.25)
    sizes = sample.groupBy("key").count()
    assert sizes.where(F.col("count") != 3).count() == 0
    n = sizes.count()
    assert 400 < n < 600
    assert sample_by_key(df, ["key"], 0.25).count() == sample.count()
    assert sample_by_key(df, ["key"], 1.0).count() == len(rows)
