"""Candidate generation: prefix split and index, prefix join and the subset prune."""

from __future__ import annotations

import itertools
import random

from basketry.operators.candidates import (
    generate_candidates,
    group_by_prefix,
    join_prefixes,
    prune_candidates,
    split_prefix,
)


def _level(spark, sets):
    return spark.createDataFrame([(list(s),) for s in sets], "items array<bigint>")


def _sets(df):
    return sorted(tuple(r.items) for r in df.collect())


def test_split_prefix(spark):
    row = split_prefix(_level(spark, [(123, 234, 456)])).first()
    assert (row.prefix, row.last) == ([123, 234], 456)
    row = split_prefix(_level(spark, [(7,)])).first()
    assert (row.prefix, row.last) == ([], 7)


def test_group_by_prefix(spark):
    level = _level(spark, [(1, 2, 3), (1, 2, 4), (1, 2, 5), (1, 3, 8), (1, 3, 10)])
    got = {tuple(r.prefix): r.lasts for r in group_by_prefix(level).collect()}
    assert got == {(1, 2): [3, 4, 5], (1, 3): [8, 10]}


def test_textbook_example(spark):
    level = _level(spark, [(1, 2, 3), (1, 2, 4), (1, 3, 4), (1, 3, 5), (2, 3, 4)])
    assert _sets(join_prefixes(level)) == [(1, 2, 3, 4), (1, 3, 4, 5)]
    assert _sets(generate_candidates(level)) == [(1, 2, 3, 4)]


def test_empty_prefix_in_numeric_order(spark):
    level = _level(spark, [(1,), (2,), (10,)])
    assert _sets(generate_candidates(level)) == [(1, 2), (1, 10), (2, 10)]


def test_prune_all_positions_for_arbitrary_candidates(spark):
    level = _level(spark, [(1, 2), (1, 3), (2, 3), (2, 4)])
    cands = _level(spark, [(1, 2, 3), (1, 2, 4), (2, 3, 4)])
    assert _sets(prune_candidates(cands, level, check="all")) == [(1, 2, 3)]


def test_generate_candidates_matches_brute_force(spark):
    rng = random.Random(3)
    for k in (2, 3, 4):
        universe = range(12)
        sets = sorted({tuple(sorted(rng.sample(universe, k))) for _ in range(40)})
        want = sorted(
            c for c in itertools.combinations(universe, k + 1)
            if all(s in set(sets) for s in itertools.combinations(c, k))
        )
        assert _sets(generate_candidates(_level(spark, sets))) == want


def test_grouped_levels_stay_apart(spark):
    df = spark.createDataFrame([("r1", [1]), ("r1", [2]), ("r2", [3])], "run string, items array<bigint>")
    got = sorted((r.run, tuple(r.items)) for r in generate_candidates(df, by=["run"]).collect())
    assert got == [("r1", (1, 2))]
