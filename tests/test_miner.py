"""The level-wise miner against brute force, the worked example, the quirks and its plans."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.ml.fpm import FPGrowth

from basketry.functions import relative_support
from basketry.operators.support import candidate_support
from basketry.plans.miner import mine_itemsets
from basket_rows import baskets_df

# Basket lines of a worked example, made up for the tests.
EXAMPLE = [
    ("101", [1, 2, 3]), ("102", [1, 2, 3, 10]), ("103", [1, 2, 10]), ("104", [2, 3, 9]),
    ("105", [3, 10]), ("106", [2, 9]), ("107", [7]),
]


def brute_force(baskets, min_support, max_k=None):
    """Every itemset with its basket count, by enumerating the subsets of every basket."""
    counts: dict = {}
    for items in baskets:
        distinct = sorted(set(i for i in items if i is not None))
        top = len(distinct) if max_k is None else min(max_k, len(distinct))
        for k in range(1, top + 1):
            for c in itertools.combinations(distinct, k):
                counts[c] = counts.get(c, 0) + 1
    return {c: n for c, n in counts.items() if n >= min_support}


def _found(result):
    return {tuple(r.items): r.support for r in result.itemsets.collect()}


def test_worked_example(spark):
    result = mine_itemsets(baskets_df(spark, EXAMPLE), 2, max_k=4)
    got = _found(result)
    assert {c for c in got if len(c) == 1} == {(1,), (2,), (3,), (9,), (10,)}
    assert {c: n for c, n in got.items() if len(c) == 3} == {(1, 2, 3): 2, (1, 2, 10): 2}
    assert sorted(tuple(r.items) for r in result.candidates.collect()) == [(1, 2, 3), (1, 2, 10), (1, 3, 10), (2, 3, 10)]
    assert 4 not in result.level_rows or result.level_rows[4] == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_baskets_match_brute_force(spark, seed):
    rng = random.Random(seed)
    baskets = []
    for _ in range(300):
        size = rng.choice([0, 1, 2, 3, 4, 6, 9])
        baskets.append([min(int(rng.expovariate(0.25)), 25) for _ in range(size)])
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    for max_k in (2, 3, None):
        assert _found(mine_itemsets(df, 6, max_k=max_k)) == brute_force(baskets, 6, max_k)


def test_groups_are_mined_separately_with_their_own_threshold(spark):
    rows = [("s", [1, 2])] * 4 + [("s", [3])] + [("o", [1, 2])] * 2 + [("o", [5])] * 8
    df = spark.createDataFrame(rows, "channel string, items array<bigint>")
    result = mine_itemsets(df, lambda n: relative_support(n, 2), max_k=2, by=["channel"])
    got = {(r.channel, tuple(r.items)): r.support for r in result.itemsets.collect()}
    # Thresholds: s has 5 baskets -> 3; o has 10 baskets -> 5.
    assert got == {("s", (1,)): 4, ("s", (2,)): 4, ("s", (1, 2)): 4, ("o", (5,)): 8}


def test_level_one_counting_modes(spark):
    df = baskets_df(spark, [("a", [5, 5, 6])]).select("items")
    assert _found(mine_itemsets(df, 2, max_k=1)) == {}
    assert _found(mine_itemsets(df, 2, max_k=1, level_one="occurrences")) == {(5,): 2}
    assert _found(mine_itemsets(df, 1, max_k=2)) == {(5,): 1, (6,): 1, (5, 6): 1}


def test_item_order_does_not_matter(spark):
    df = baskets_df(spark, [("a", [1, 2]), ("b", [2, 1])]).select("items")
    assert _found(mine_itemsets(df, 2, max_k=2)) == {(1,): 2, (2,): 2, (1, 2): 2}


def test_max_k_one_stops_after_level_one(spark):
    result = mine_itemsets(baskets_df(spark, EXAMPLE), 2, max_k=1)
    assert set(result.level_rows) == {1}


def test_result_does_not_depend_on_partitioning(spark):
    df = baskets_df(spark, EXAMPLE * 5).select("items")
    one = _found(mine_itemsets(df.coalesce(1), 4, max_k=3))
    many = _found(mine_itemsets(df.repartition(7), 4, max_k=3))
    assert one == many


def test_large_ids_beyond_32_bits(spark):
    df = baskets_df(spark, [("a", [2147483648, 1])]).select("items")
    assert _found(mine_itemsets(df, 1, max_k=2)) == {(1,): 1, (2147483648,): 1, (1, 2147483648): 1}


def test_agrees_with_fpgrowth(spark):
    rng = random.Random(9)
    baskets = [sorted(set(rng.randrange(12) for _ in range(rng.randrange(1, 7)))) for _ in range(400)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    mine = _found(mine_itemsets(df, 30, max_k=None))
    model = FPGrowth(itemsCol="items", minSupport=(30 - 0.5) / len(baskets), minConfidence=1.0).fit(df)
    fp = {tuple(sorted(r.items)): r.freq for r in model.freqItemsets.collect()}
    assert mine == fp


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    df = baskets_df(spark, EXAMPLE * 3).select("items")
    result = mine_itemsets(df, 2, max_k=3)
    for level in [*result.levels.values(), *result.candidate_levels.values()]:
        plan = level._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The counting step of level three, before it is written out.
    counted = candidate_support(result.baskets, result.candidate_levels[3], 3, weight="w")
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_random_baskets_match_a_plain_search(spark):
    rng = random.Random(4)
    baskets = [[rng.randrange(20) for _ in range(rng.randrange(0, 8))] for _ in range(200)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    assert _found(mine_itemsets(df, 5, max_k=3)) == brute_force(baskets, 5, 3)


def test_trimming_keeps_awkward_string_items(spark):
    # Made-up item names with quotes, backslashes, line breaks, blanks and non-ASCII letters.
    names = ["it's", "back\\slash", "two\nlines", " padded ", "Crêpe", "x"]
    baskets = [[names[0], names[1], names[2]], [names[0], names[1], names[3]], [names[0], names[1], names[4]],
               [names[2], names[3]], [names[5]]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    assert _found(mine_itemsets(df, 2, max_k=3)) == brute_force(baskets, 2, 3)
