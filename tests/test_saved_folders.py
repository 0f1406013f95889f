"""Level folders that hold only a marker file, and numbers beyond 64 bits."""

from __future__ import annotations

from basketry.plans.saved_runs import check_saved_runs, top_saved_level

# Made-up saved lines: run a ended with an empty K2, run b has a number too long to be an item.
LINES = [
    ("a", "a/K1/part-r-00000", 1, "1,9"), ("a", "a/K1/_SUCCESS", 1, ""), ("a", "a/K2/_SUCCESS", 1, ""),
    ("b", "b/K1/part-r-00000", 1, "1,9"), ("b", "b/K1/part-r-00000", 2, "99999999999999999999,9"),
]


def test_empty_levels_and_long_numbers(spark, scratch):
    lines = spark.createDataFrame(LINES, "run_id string, path string, line_no long, line string")
    lines.write.parquet(f"{scratch}/result_lines.parquet")
    rows = {(r["run_id"], r["kind"], r["k"]): (r["n_lines"], r["bad_lines"]) for r in check_saved_runs(spark, scratch).collect()}
    assert rows == {("a", "K", 1): (1, 0), ("a", "K", 2): (0, 0), ("b", "K", 1): (2, 1)}


def test_the_top_level_may_be_empty(spark, scratch):
    lines = spark.createDataFrame(LINES[:4], "run_id string, path string, line_no long, line string")
    lines.write.parquet(f"{scratch}/result_lines.parquet")
    assert {r["run_id"] for r in top_saved_level(spark, scratch).collect()} == {"b"}
