"""Result folders of many runs: written by name, read back, and used to resume runs."""

from __future__ import annotations

import pytest

from basketry.plans.mining_runs import levels_of_one_run, resume_from_candidates
from basketry.sources.result_text import (
    folders_without_sets,
    level_lines,
    load_result_tree,
    read_candidates,
    read_itemsets,
    result_tree_lines,
    saved_level_folders,
    write_run_tree,
)

ROWS = [("a", 2, [1, 2], 7), ("a", 2, [1, 3], 5), ("b", 2, [4, 5], 9)]


def test_written_levels_read_back(spark, scratch):
    root = f"{scratch}/tree"
    rows = spark.createDataFrame(ROWS, "run_id string, k int, items array<bigint>, support bigint")
    empty = spark.createDataFrame([("a", 3), ("a", 2)], "run_id string, k int")
    write_run_tree(rows, root, "K", with_support=True, levels=empty)
    write_run_tree(rows, root, "C", with_support=False)
    assert saved_level_folders(spark, root) == [("a", "C2"), ("a", "K2"), ("a", "K3"), ("b", "C2"), ("b", "K2")]
    lines = result_tree_lines(spark, root)
    back = read_itemsets(lines).select("run_id", "k", "items", "support").collect()
    assert sorted(map(tuple, back)) == ROWS
    assert sorted(map(tuple, read_candidates(lines).select("run_id", "k", "items").collect())) == [x[:3] for x in ROWS]


def test_lines_that_do_not_fit_their_folder_are_set_aside(spark, scratch):
    root = f"{scratch}/tree"
    # Made-up lines: repeated set, short line, word, number beyond 64 bits.
    lines = ["2,1,7", "1,2,9", "1,7", "1,x,7", "1,99999999999999999999,7"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{root}/a/K2")
    sets, aside = load_result_tree(spark, root)
    assert [tuple(r) for r in sets.collect()] == [("a", "K", 2, [1, 2], 9)]
    assert sorted(r["line"] for r in aside.collect()) == sorted(lines[2:])
    assert level_lines(result_tree_lines(spark, root), "K").count() == 5


def test_runs_resume_from_their_saved_candidates(spark, scratch):
    # Made-up runs: a stopped after C3, b has counted it, c is a stopped run with an empty C3.
    runs = [("a", None, 4, 2), ("b", "a", 4, 2), ("c", None, 3, 2)]
    lines = [("a", "a/K2/part-r-0", 1, "1,2,3"), ("b", "b/C3/part-m-0", 1, "1,2,3"), ("b", "b/K3/_SUCCESS", 1, ""),
             ("c", "c/C3/_SUCCESS", 1, ""), ("a", "a/C3/part-m-0", 9, "7,8,9")]
    lines += [("a", "a/C3/part-m-0", i, x) for i, x in enumerate(["1,2,3", "1,2,4", "1,3,4", "2,3,4", "1,2,3"])]
    baskets = ["x,1,2,3,4", "y,4,3,2,1,1", "z,1,2,3", "w,7,8,9"]
    spark.createDataFrame(runs, "run_id string, previous_run_id string, max_k int, min_support long").write.parquet(
        f"{scratch}/mining_runs.parquet")
    spark.createDataFrame(lines, "run_id string, path string, line_no long, line string").write.parquet(
        f"{scratch}/mining_lines.parquet")
    spark.createDataFrame([("f", i, x) for i, x in enumerate(baskets)], "file_name string, line_no long, line string").write.parquet(
        f"{scratch}/basket_lines.parquet")
    found = {(r["run_id"], r["k"], tuple(r["items"])): r["support"] for r in resume_from_candidates(spark, scratch).collect()}
    assert found == {("a", 3, (1, 2, 3)): 3, ("a", 3, (1, 2, 4)): 2, ("a", 3, (1, 3, 4)): 2, ("a", 3, (2, 3, 4)): 2,
                     ("a", 4, (1, 2, 3, 4)): 2}
    one = levels_of_one_run(spark.read.parquet(f"{scratch}/mining_runs.parquet"),
                            spark.read.parquet(f"{scratch}/mining_lines.parquet"))
    assert {(r["k"], r["has_it"]) for r in one.collect()} == {(2, "previous run"), (3, "run")}


def test_names_of_runs_survive_a_round_trip(spark, scratch):
    names = ["a:b é%", "x y", "1+1", "100%zz"]
    rows = spark.createDataFrame([(name, 2, [1, 2], 7) for name in names], "run_id string, k int, items array<bigint>, support bigint")
    write_run_tree(rows, f"{scratch}/tree", "K", with_support=True)
    sets, _ = load_result_tree(spark, f"{scratch}/tree")
    assert sorted(r["run_id"] for r in sets.collect()) == sorted(names)
    assert folders_without_sets(spark, f"{scratch}/tree", sets).count() == 0


@pytest.mark.parametrize("read, folder, good, bad", [
    (read_itemsets, "K2", "1,2,9", ["1,2", "1,2,3,9"]), (read_candidates, "C2", "1,2", ["1", "1,2,3"])])
def test_a_line_with_the_wrong_number_of_items_fails_the_job(spark, read, folder, good, bad):
    table = lambda *lines: spark.createDataFrame(
        [("a", f"a/{folder}/part-r-00000", i, x) for i, x in enumerate(lines, 1)], "run_id string, path string, line_no long, line string")
    assert [r["items"] for r in read(table(good)).collect()] == [[1, 2]]
    for line in bad:
        with pytest.raises(Exception, match=f"tokens in saved line a/{folder}/part-r-00000:2"):
            read(table(good, line)).collect()
