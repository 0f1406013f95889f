"""Streams that close purchase days: each day once, in the batch that closes it."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from basketry.streaming import purchases as streams

SCHEMA = "t_dat date, customer_id string, article_id bigint, ingested_at timestamp"


def _load(spark, folder, days, loaded=1):
    """One arrival file: three made-up customers buy articles 1 and 2 on each day."""
    rows = [(day, customer, article, datetime.combine(day, datetime.min.time()) + timedelta(days=loaded))
            for day in days for customer in "abc" for article in (2, 1, 1)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_day_is_emitted_by_the_batch_that_closes_it_and_only_open_days_are_kept(spark, scratch):
    source, out, state = f"{scratch}/in", f"{scratch}/out", f"{scratch}/state"
    first, second, third, fourth = date(2025, 1, 1), date(2025, 1, 4), date(2025, 1, 17), date(2025, 2, 20)

    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        rows = streams.purchase_stream(spark, source, schema, 1)
        streams.start_daily_pairs(rows, out, state, trigger_once=True).awaitTermination()

    _load(spark, source, [first, second])
    _load(spark, source, [third])
    run()
    emitted = spark.read.parquet(f"{out}/pairs").select("batch_id", "t_dat", "items", "support")
    assert _rows(emitted) == [(1, first, [1, 2], 3)]
    assert {r[0] for r in spark.read.parquet(f"{out}/open").where(F.col("t_dat") > first).select("t_dat").collect()} == {
        second, third}

    # A restarted query closes the days that the first run left open, without the late rows.
    _load(spark, source, [fourth])
    _load(spark, source, [third], loaded=40)
    run()
    emitted = spark.read.parquet(f"{out}/pairs").select("batch_id", "t_dat", "items", "support")
    assert _rows(emitted) == [(1, first, [1, 2], 3), (2, second, [1, 2], 3), (2, third, [1, 2], 3)]
    final = streams.finish_daily_pairs(spark, out, streams.purchase_files(spark, source, schema))
    assert _rows(final) == [(day, [1, 2], 3) for day in (first, second, third, fourth)]


def test_rows_of_closed_days_are_dropped(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    days = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)]
    for day in days:
        _load(spark, source, [day])
    rows = streams.purchase_stream(spark, source, spark.read.parquet(source).schema, 1)
    for query in streams.start_day_baskets(rows, out, f"{scratch}/state", trigger_once=True):
        query.awaitTermination()
    assert {r[0] for r in spark.read.parquet(f"{out}/open").select("t_dat").collect()} == {days[-1]}
    baskets = spark.read.parquet(f"{out}/baskets").select("t_dat", "customer_id", "items")
    assert _rows(baskets) == [(day, customer, [1, 1, 2]) for day in days[:2] for customer in "abc"]
