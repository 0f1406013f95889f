"""Resuming saved runs, against a plain-Python level-wise search over the same lines."""

from __future__ import annotations

import itertools
import os
import re

from basketry.plans.saved_runs import resume_stopped_run

MIN_SUPPORT = 100
MAX_K = 4


def _saved_top_levels(result_lines):
    """``{run: (j, {itemset})}``: each run's largest saved K<j> with its itemsets."""
    levels: dict = {}
    for r in result_lines:
        m = re.fullmatch(r"[^/]+/K(\d+)/(part-[^/]*)", r.path)
        if not m:
            continue
        tokens = [t for t in r.line.split(",") if t]
        if not tokens:
            continue
        k = int(m.group(1))
        levels.setdefault(r.run_id, {}).setdefault(k, set()).add(tuple(sorted(int(t) for t in tokens[:-1])))
    return {run: (max(ks), ks[max(ks)]) for run, ks in levels.items()}


def _baskets(basket_lines):
    out = []
    for r in basket_lines:
        tokens = [t for t in r.line.split(",") if t]
        if tokens:
            out.append(frozenset(int(t) for t in tokens[1:]))
    return out


def _next_level(prev, k, baskets, min_support=MIN_SUPPORT):
    by_prefix: dict = {}
    for s in prev:
        by_prefix.setdefault(s[:-1], []).append(s[-1])
    cands = set()
    for prefix, lasts in by_prefix.items():
        for a, b in itertools.combinations(sorted(set(lasts)), 2):
            c = prefix + (a, b)
            if all(sub in prev for sub in itertools.combinations(c, k - 1)):
                cands.add(c)
    found = {}
    for c in cands:
        n = sum(1 for b in baskets if b.issuperset(c))
        if n >= min_support:
            found[c] = n
    return found


def test_resume_matches_a_plain_level_wise_search(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    saved = spark.read.parquet(f"{folder}/result_lines.parquet").collect()
    baskets = _baskets(spark.read.parquet(f"{folder}/basket_lines.parquet").collect())
    want = {}
    for run, (j, top) in _saved_top_levels(saved).items():
        prev = top
        for k in range(j + 1, MAX_K + 1):
            found = _next_level(prev, k, baskets)
            if not found:
                break
            want.update({(run, k, c): n for c, n in found.items()})
            prev = set(found)
    got = {(r.run_id, r.k, tuple(r["items"])): r.support for r in resume_stopped_run(spark, folder).collect()}
    assert got == want


def _expected(saved, baskets, min_support):
    want = {}
    for run, (j, top) in _saved_top_levels(saved).items():
        prev = top
        for k in range(j + 1, MAX_K + 1):
            found = _next_level(prev, k, baskets, min_support)
            if not found:
                break
            want.update({(run, k, c): n for c, n in found.items()})
            prev = set(found)
    return want


def test_resume_on_made_up_runs(spark, scratch):
    # Saved runs and basket lines made up for the test: marker and checksum files, a run
    # that stopped after writing C3, a run that is already complete, unsorted baskets.
    saved = [
        ("r1", "r1/K1/part-r-00000", 1, "1,5"), ("r1", "r1/K1/part-r-00000", 2, "2,5"),
        ("r1", "r1/K1/part-r-00001", 1, "3,5"), ("r1", "r1/K1/part-r-00001", 2, "4,5"),
        ("r1", "r1/K1/_SUCCESS", 1, ""), ("r1", "r1/K1/.part-r-00000.crc", 1, "7,junk"),
        ("r2", "r2/K1/part-r-00000", 1, "1,9"),
        ("r2", "r2/K2/part-r-00000", 1, "1,2,9"), ("r2", "r2/K2/part-r-00000", 2, "1,3,9"),
        ("r2", "r2/K2/part-r-00000", 3, "2,3,9"), ("r2", "r2/C3/part-m-00000", 1, "1,2,3"),
        ("r3", "r3/K4/part-r-00000", 1, "1,2,3,4,9"),
        ("r4", "r4/K2/part-r-00000", 1, "5,6,3"),
    ]
    lines = ["b1,1,2,3,4", "b2,1,2,3", "b3,4,3,2,1", "b4,1,2,4", "b5,3,4", "b6,1,,3,4", "b7", ""]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(saved, "run_id string, path string, line_no bigint, line string").write.parquet(
        f"{folder}/result_lines.parquet")
    spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                          "file_name string, line_no bigint, line string").write.parquet(f"{folder}/basket_lines.parquet")
    got = {(r.run_id, r.k, tuple(r["items"])): r.support
           for r in resume_stopped_run(spark, folder, min_support=2).collect()}
    saved_rows = spark.read.parquet(f"{folder}/result_lines.parquet").collect()
    basket_rows = spark.read.parquet(f"{folder}/basket_lines.parquet").collect()
    want = _expected(saved_rows, _baskets(basket_rows), 2)
    assert got == want
    assert ("r1", 4, (1, 2, 3, 4)) in got and ("r2", 3, (1, 2, 3)) in got
    assert not any(run == "r3" for run, _, _ in got)


def test_mine_all_levels_matches_a_plain_search_and_its_laws(spark, data_dir):
    from basketry.plans.prepared import mine_all_levels

    folder = os.path.join(data_dir, "sf0.01")
    baskets = _baskets(spark.read.parquet(f"{folder}/basket_lines.parquet").collect())
    threshold = max(10, -(-len(baskets) // 200))
    counts: dict = {}
    for b in baskets:
        for item in b:
            counts[(item,)] = counts.get((item,), 0) + 1
    level = {c: n for c, n in counts.items() if n >= threshold}
    want, k = dict(level), 2
    while level:
        level = _next_level(set(level), k, baskets, threshold)
        want.update(level)
        k += 1
    got = {tuple(r["items"]): (r.k, r.support) for r in mine_all_levels(spark, folder).collect()}
    assert {c: n for c, (_, n) in got.items()} == want
    assert all(k == len(c) for c, (k, _) in got.items())
    for c, (_, n) in got.items():
        for sub in itertools.combinations(c, len(c) - 1):
            if sub:
                assert sub in got and got[sub][1] >= n
