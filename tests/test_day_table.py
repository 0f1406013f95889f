"""The basket table partitioned by day: merges give what a fresh build gives."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets
from basketry.plans.purchases import BASKET_KEY, merge_into_days, purchases, read_days, write_days
from basketry.session import scratch_path
from basketry.sources.basket_text import read_basket_folder, write_basket_folder

SCHEMA = "t_dat date, customer_id string, article_id long"


def _baskets(df):
    return sorted((r["t_dat"], r["customer_id"], tuple(r["items"])) for r in df.collect())


def test_merges_equal_a_fresh_build(spark, data_dir):
    rows = purchases(spark, os.path.join(data_dir, "odd"))
    path = scratch_path(spark, "table")
    part = lambda lo, hi: rows.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))
    write_days(build_baskets(part("2000-01-01", "2025-09-01"), BASKET_KEY, item="article_id"), path)
    merge_into_days(spark, path, part("2025-09-01", "2026-06-01"))
    merge_into_days(spark, path, part("2026-06-01", "2100-01-01"))
    assert _baskets(read_days(spark, path)) == _baskets(build_baskets(rows, BASKET_KEY, item="article_id"))


def test_only_days_with_late_rows_are_rewritten(spark):
    days = [datetime.date(2026, 1, x) for x in (1, 2, 3)]
    path = scratch_path(spark, "table")
    first = spark.createDataFrame([(days[0], "a", 5), (days[1], "a", 5), (days[1], "b", 6)], SCHEMA)
    write_days(build_baskets(first, BASKET_KEY, item="article_id"), path)
    late = spark.createDataFrame([(days[1], "a", 4), (days[2], "c", 7)], SCHEMA)
    changed = merge_into_days(spark, path, late)
    assert sorted((r["customer_id"], r["items"], r["is_new"], r["n_late"]) for r in changed.collect()) == [
        ("a", [4, 5], False, 1), ("c", [7], True, 1)]
    assert _baskets(read_days(spark, path)) == [
        (days[0], "a", (5,)), (days[1], "a", (4, 5)), (days[1], "b", (6,)), (days[2], "c", (7,))]
    versions = read_days(spark, path).select("t_dat", "version").distinct().collect()
    assert {r["t_dat"]: r["version"] for r in versions} == {days[0]: 0, days[1]: 1, days[2]: 1}


def test_nothing_late_changes_nothing(spark):
    path = scratch_path(spark, "table")
    rows = spark.createDataFrame([(datetime.date(2026, 1, 1), "a", 5)], SCHEMA)
    write_days(build_baskets(rows, BASKET_KEY, item="article_id"), path)
    assert merge_into_days(spark, path, rows.limit(0)).isEmpty()
    assert read_days(spark, path).count() == 1


def test_written_baskets_keep_their_order(spark, scratch):
    baskets = spark.range(500).select(F.array(F.col("id")).alias("items"), (-F.col("id")).alias("place"))
    write_basket_folder(baskets.repartition(7), f"{scratch}/ordered", ordered_by=F.col("place"))
    lines = [int(x) for name in sorted(os.listdir(f"{scratch}/ordered")) if name.startswith("part")
             for x in open(f"{scratch}/ordered/{name}")]
    assert lines == list(range(499, -1, -1))
    assert read_basket_folder(spark, f"{scratch}/ordered", has_id=False).count() == 500
