"""Basket operators: building, canonical form, explosion, size filter and subset expansion."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from basketry.operators.baskets import (
    basket_pairs,
    build_baskets,
    day_customer_key,
    dedupe_baskets,
    expand_subsets,
    explode_items,
    filter_basket_size,
    order_baskets,
    sort_basket_items,
)
from basket_rows import baskets_df

# Purchase rows made up for the tests: a repeat purchase, numeric order and null fields.
PURCHASES = [
    ("2020-01-01", "c1", 10), ("2020-01-01", "c1", 9), ("2020-01-01", "c1", 9),
    ("2020-01-01", "c2", 2), ("2020-01-02", "c1", 10), ("2020-01-02", "c1", 2),
    ("2020-01-02", None, 5), ("2020-01-03", "c3", None),
]


def test_build_baskets_keeps_repeats_in_numeric_order(spark):
    rows = spark.createDataFrame(PURCHASES, "day string, customer_id string, item bigint")
    got = {(r.day, r.customer_id): r.items for r in build_baskets(rows, ["day", "customer_id"]).collect()}
    assert got == {("2020-01-01", "c1"): [9, 9, 10], ("2020-01-01", "c2"): [2], ("2020-01-02", "c1"): [2, 10]}


def test_build_baskets_distinct(spark):
    rows = spark.createDataFrame(PURCHASES, "day string, customer_id string, item bigint")
    got = {(r.day, r.customer_id): r.items for r in build_baskets(rows, ["day", "customer_id"], distinct=True).collect()}
    assert got[("2020-01-01", "c1")] == [9, 10]


def test_dedupe_and_sort(spark):
    df = baskets_df(spark, [("a", [3, 1, 3, None, 2]), ("b", []), ("c", [10, 9])])
    deduped = {r.basket_id: r.items for r in dedupe_baskets(df).collect()}
    assert deduped == {"a": [1, 2, 3], "b": [], "c": [9, 10]}
    df = baskets_df(spark, [("a", [3, 1, 3]), ("c", [10, 9])])
    assert {r.basket_id: r.items for r in sort_basket_items(df).collect()} == {"a": [1, 3, 3], "c": [9, 10]}


def test_explode_items_positions(spark):
    df = baskets_df(spark, [("a", [5, 5, 6]), ("b", [])])
    got = sorted((r.basket_id, r.pos, r.item) for r in explode_items(df, keep=["basket_id"]).collect())
    assert got == [("a", 1, 5), ("a", 2, 5), ("a", 3, 6)]


def test_filter_basket_size_counts_repeats(spark):
    df = baskets_df(spark, [("a", [1, 1, 2]), ("b", [1, 2]), ("c", [])])
    assert sorted(r.basket_id for r in filter_basket_size(df, 3).collect()) == ["a"]


def test_expand_subsets_matches_combinations(spark):
    rng = random.Random(7)
    baskets = [(f"b{i}", [rng.randrange(30) for _ in range(rng.randrange(0, 12))]) for i in range(60)]
    # A long basket: all its subsets must come out, none cut.
    baskets.append(("long", list(range(100, 140))))
    df = baskets_df(spark, baskets)
    for k in (1, 2, 3):
        got = sorted((r.basket_id, tuple(r.items)) for r in expand_subsets(df, k, keep=["basket_id"]).collect())
        want = sorted((b, c) for b, items in baskets for c in itertools.combinations(sorted(set(items)), k))
        assert got == want


def test_basket_pairs_never_pairs_an_item_with_itself(spark):
    df = baskets_df(spark, [("a", [5, 5, 6]), ("b", [7, 7])])
    got = sorted((r.basket_id, tuple(r.items)) for r in basket_pairs(df, keep=["basket_id"]).collect())
    assert got == [("a", (5, 6))]


def test_order_baskets_ranks_by_text_key(spark):
    rows = [(f"2020-01-{d:02d}", f"c{c}", [1]) for d in (3, 1, 2) for c in (10, 2, 1)]
    df = spark.createDataFrame(rows, "t_dat string, customer_id string, items array<bigint>")
    df = df.withColumn("t_dat", F.to_date("t_dat"))
    ranked = order_baskets(df, day_customer_key())
    got = [(str(r.t_dat), r.customer_id) for r in ranked.orderBy("ordinal").collect()]
    assert got == sorted(got, key=lambda x: f"{x[0]},{x[1]}")
    assert sorted(r.ordinal for r in ranked.collect()) == list(range(1, len(rows) + 1))


def test_expand_subsets_spreads_large_baskets_and_stays_exact(spark, monkeypatch):
    import basketry.operators.baskets as baskets_module

    monkeypatch.setattr(baskets_module, "SPREAD_SUBSETS_ABOVE", 5)
    rng = random.Random(12)
    baskets = [(f"b{i}", [rng.randrange(25) for _ in range(rng.randrange(0, 14))]) for i in range(30)]
    df = baskets_df(spark, baskets)
    for k in (2, 3):
        got = sorted((r.basket_id, tuple(r.items)) for r in baskets_module.expand_subsets(df, k, keep=["basket_id"]).collect())
        want = sorted((b, c) for b, items in baskets for c in itertools.combinations(sorted(set(items)), k))
        assert got == want
