"""Closed sets, the most frequent sets and incremental mining against plain enumeration."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.functions import relative_support
from basketry.operators.closed import best_itemsets, mine_closed
from basketry.plans.upkeep import Stored, load_batch

ITEMS = "items array<bigint>"


def supports(baskets):
    return Counter(x for b in baskets for k in range(1, len(b) + 1) for x in combinations(sorted(b), k))


@pytest.fixture(params=[None, 8])
def baskets(request):
    """Small random baskets; in the second case all of them share an item."""
    rng = random.Random(3)
    always = set() if request.param is None else {request.param}
    return [set(rng.sample(range(9), rng.randrange(7))) | always for _ in range(40)]


def test_closed_sets_restore_every_support(spark, baskets):
    frequent = {x: n for x, n in supports(baskets).items() if n >= 4}
    found = mine_closed(spark.createDataFrame([(list(b),) for b in baskets], ITEMS), 4).collect()
    closed = {tuple(r["items"]): (r["support"], r["is_maximal"]) for r in found}
    assert len(closed) == len(found) < len(frequent)
    larger = lambda x: [n for y, n in frequent.items() if set(x) < set(y)]
    assert closed == {x: (n, not larger(x)) for x, n in frequent.items() if all(m < n for m in larger(x))}
    for x, n in frequent.items():
        assert n == max(m for y, (m, _) in closed.items() if set(x) <= set(y))


def test_equal_large_baskets_are_one_closed_set(spark):
    rows = [(list(range(60)),), (list(range(60)),), ([1, 99],), ([],), ([None, 5, 5],)]
    found = {(r["k"], r["support"], r["is_maximal"]) for r in mine_closed(spark.createDataFrame(rows, ITEMS), 2).collect()}
    assert found == {(60, 2, True), (1, 3, False)}
    assert mine_closed(spark.createDataFrame([], ITEMS), 2).count() == 0


@pytest.mark.parametrize("n", [5, 400])
def test_best_sets(spark, baskets, n):
    want = sorted((-m, len(x), x) for x, m in supports(baskets).items() if len(x) > 1)[:n]
    found = best_itemsets(spark.createDataFrame([(list(b),) for b in baskets], ITEMS), n).orderBy("rank").collect()
    assert [(-r["support"], r["k"], tuple(r["items"])) for r in found] == want
    assert [r["rank"] for r in found] == list(range(1, len(want) + 1))


def test_each_load_equals_mining_from_scratch(spark):
    rng = random.Random(7)
    day = datetime.date(2025, 1, 1)
    rows = [(day + datetime.timedelta(rng.randrange(3)), f"c{rng.randrange(30)}", int(rng.expovariate(0.3))) for _ in range(500)]
    loads = [rows[:250], rows[250:400], [], rows[240:]]  # repeats some rows, and one load is empty
    stored, seen = Stored(), []
    for load in loads:
        seen += load
        frame = spark.createDataFrame(load, "t_dat date, customer_id string, article_id bigint")
        stored = load_batch(spark, stored, frame, lambda n: relative_support(n, 12))
        held = {}
        for t_dat, customer, article in seen:
            held.setdefault((t_dat, customer), set()).add(article)
        least = max(2, -(-len(held) // 12))
        want = {x: n for b in [held.values()] for x, n in Counter(
            x for items in b for k in (1, 2, 3) for x in combinations(sorted(items), k)).items() if n >= least}
        found = spark.read.parquet(stored.itemsets).collect()
        assert stored.n_baskets == len(held) and stored.min_support == least
        assert {tuple(r["items"]): r["support"] for r in found} == want and len(found) == len(want)
    assert spark.read.parquet(*stored.baskets).agg(F.sum("w")).first()[0] == stored.n_baskets
