"""Approximate pair support from a basket sample, against exact counts on made-up baskets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets
from basketry.operators.support import item_support, pair_support
from basketry.plans.approximate import (
    approx_basket_count,
    approx_frequent_pairs,
    approx_item_support,
    sampled_pair_support,
)
from basketry.plans.purchases import BASKET_KEY, purchases

N = 20_000


def _rows(spark):
    # Made-up baskets: pair (1, 2) in 30% of them, (3, 4) in 10%, (5, 6) in 2%, plus noise.
    b = F.col("b")
    core = (F.when(b % 10 < 3, F.array(F.lit(1), F.lit(2)))
            .when(b % 10 == 3, F.array(F.lit(3), F.lit(4)))
            .when(b % 50 == 4, F.array(F.lit(5), F.lit(6)))
            .otherwise(F.array().cast("array<int>")))
    noise = F.array((F.lit(100) + b % 997).cast("int"), (F.lit(2000) + (b * 7) % 389).cast("int"))
    base = spark.range(N).select(F.col("id").alias("b"))
    return base.select((b % 7).alias("day"), b.cast("string").alias("customer"),
                       F.explode(F.concat(core, noise).cast("array<bigint>")).alias("item"))


def test_sampled_pairs_are_close_to_exact(spark):
    rows = _rows(spark)
    exact = {tuple(r["items"]): r.support for r in pair_support(
        build_baskets(rows, ["day", "customer"], item="item", distinct=True)).collect()}
    keep_from = 1000.0
    got = {tuple(r["items"]): r.support for r in sampled_pair_support(
        rows, ["day", "customer"], "item", 0.5, float(N), keep_from).collect()}
    assert set(got) == {(1, 2), (3, 4)}
    for pair, estimate in got.items():
        assert abs(estimate - exact[pair]) <= 0.1 * exact[pair]
    assert exact[(5, 6)] < keep_from


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_estimates_stay_within_their_bounds(spark, data_dir, table):
    folder = os.path.join(data_dir, table)
    baskets = build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id", distinct=True).cache()
    n = baskets.count()
    s = max(2, -(-n // 1000))
    row = approx_basket_count(spark, folder).first()
    exact = purchases(spark, folder).agg(F.count_distinct("customer_id"), F.count_distinct("article_id")).first()
    for estimate, count in zip(row, [n, *exact]):
        assert abs(estimate - count) <= 0.02 * count

    items = {r["item"]: r["support"] for r in item_support(baskets).collect()}
    got = {r["article_id"]: r["support"] for r in approx_item_support(spark, folder).collect()}
    assert {x for x, c in items.items() if c >= s} <= set(got)
    assert all(items[x] >= s - n / 5000 and abs(items[x] - c) <= n / 5000 for x, c in got.items())

    pairs = {tuple(r["items"]): r["support"] for r in pair_support(baskets).where(F.col("support") >= s / 2).collect()}
    got = {tuple(r["items"]): r["support"] for r in approx_frequent_pairs(spark, folder).collect()}
    assert {x for x, c in pairs.items() if c >= s} <= set(got) <= set(pairs)
    assert all(abs(pairs[x] - c) <= 0.1 * pairs[x] for x, c in got.items())
    baskets.unpersist()
