"""Support counting: items in both modes, pairs, containment join, member filter, threshold."""

from __future__ import annotations

import itertools
import random

from basketry.operators.support import (
    candidate_support,
    contained_candidates,
    filter_support,
    item_support,
    keep_frequent_members,
    pair_support,
)
from basket_rows import as_sets, baskets_df


def test_item_support_counting_modes(spark):
    df = baskets_df(spark, [("a", [5, 5, 6]), ("b", [5])])
    by_basket = {r.item: r.support for r in item_support(df).collect()}
    by_occurrence = {r.item: r.support for r in item_support(df, count="occurrences").collect()}
    assert by_basket == {5: 2, 6: 1}
    assert by_occurrence == {5: 3, 6: 1}


def test_pair_support_with_weights(spark):
    df = spark.createDataFrame([([1, 2, 3], 2), ([2, 3], 1)], "items array<bigint>, w bigint")
    assert as_sets(pair_support(df, weight="w").collect()) == {(1, 2): 2, (1, 3): 2, (2, 3): 3}


def test_filter_support_is_inclusive(spark):
    df = spark.createDataFrame([([1], 2), ([2], 1)], "items array<bigint>, support bigint")
    assert as_sets(filter_support(df, 2).collect()) == {(1,): 2}


def test_contained_candidates_matches_brute_force(spark):
    rng = random.Random(11)
    baskets = [(f"b{i}", sorted(set(rng.randrange(15) for _ in range(rng.randrange(0, 10))))) for i in range(80)]
    baskets.append(("long", list(range(0, 15))))
    for k in (1, 2, 3, 4):
        cands = sorted({tuple(sorted(rng.sample(range(16), k))) for _ in range(30)})
        cand_df = spark.createDataFrame([(list(c),) for c in cands], "items array<bigint>")
        got = sorted((r.basket_id, tuple(r.items)) for r in contained_candidates(
            baskets_df(spark, baskets), cand_df, k, carry=["basket_id"]).collect())
        want = sorted((b, c) for b, items in baskets for c in cands if set(c) <= set(items))
        assert got == want


def test_candidate_support_skips_unseen_candidates(spark):
    baskets = baskets_df(spark, [("a", [1, 2, 3]), ("b", [1, 2])]).select("items")
    cands = spark.createDataFrame([([1, 2],), ([7, 8],)], "items array<bigint>")
    assert as_sets(candidate_support(baskets, cands, 2).collect()) == {(1, 2): 2}


def test_keep_frequent_members(spark):
    baskets = baskets_df(spark, [("a", [1, 2, 3, 3]), ("b", [3, 4])])
    frequent = spark.createDataFrame([(1,), (3,)], "item bigint")
    got = {r.basket_id: r.items for r in keep_frequent_members(baskets, frequent, keep=["basket_id"]).collect()}
    assert got == {"a": [1, 3], "b": [3]}


def test_pairs_match_combinations(spark):
    rng = random.Random(5)
    baskets = [sorted(set(rng.randrange(10) for _ in range(rng.randrange(0, 8)))) for _ in range(50)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    want: dict = {}
    for b in baskets:
        for c in itertools.combinations(b, 2):
            want[c] = want.get(c, 0) + 1
    assert as_sets(pair_support(df).collect()) == want


def test_pairs_of_large_baskets_are_spread_and_exact(spark, monkeypatch):
    import basketry.operators.support as support

    rng = random.Random(8)
    baskets = [sorted(set(rng.randrange(40) for _ in range(rng.randrange(0, 30)))) for _ in range(40)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    monkeypatch.setattr(support, "SPREAD_BASKETS_ABOVE", 10)
    want: dict = {}
    for b in baskets:
        for c in itertools.combinations(b, 2):
            want[c] = want.get(c, 0) + 1
    assert as_sets(support.pair_support(df).collect()) == want


def test_containment_of_large_baskets_is_spread_and_exact(spark, monkeypatch):
    import basketry.operators.support as support

    monkeypatch.setattr(support, "SPREAD_BASKETS_ABOVE", 6)
    rng = random.Random(13)
    baskets = [(f"b{i}", sorted(set(rng.randrange(15) for _ in range(rng.randrange(0, 12))))) for i in range(50)]
    for k in (2, 3, 4):
        cands = sorted({tuple(sorted(rng.sample(range(15), k))) for _ in range(25)})
        cand_df = spark.createDataFrame([(list(c),) for c in cands], "items array<bigint>")
        got = sorted((r.basket_id, tuple(r.items)) for r in support.contained_candidates(
            baskets_df(spark, baskets), cand_df, k, carry=["basket_id"]).collect())
        want = sorted((b, c) for b, items in baskets for c in cands if set(c) <= set(items))
        assert got == want
