"""Shopping spells on made-up purchases, read as a stream file by file."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from basketry.session import scratch_path
from basketry.streaming.purchases import purchase_files, purchase_stream
from basketry.streaming.spells import finish_shopping_spells, start_shopping_spells

SCHEMA = "customer_id string, article_id bigint, t_dat date, ingested_at timestamp"


def _row(customer, article, day, loaded_after=1):
    bought = date(2024, 1, 1) + timedelta(days=day)
    return customer, article, bought, datetime(2024, 1, 1) + timedelta(days=day + loaded_after)


def test_spells_join_by_rows_that_come_in_time_and_close_once_none_can(spark):
    deliveries = [
        [_row("a", 3, 0), _row("a", 3, 0), _row("a", 1, 12), _row("b", 5, 2), _row(None, 1, 3), _row("c", None, 3)],
        [_row("a", 2, 6, loaded_after=10), _row("b", 6, 10)],  # links a's two visits; b's are eight days apart
        [_row("b", 7, 6, loaded_after=15)],  # late: it would have linked b's visits
        [_row("a", 4, 60), _row("b", 5, 61)],
        [_row("a", 9, 67)],
    ]
    folder, out, state = (scratch_path(spark, name) for name in ("purchases", "spells", "state"))
    closed = []
    for rows in deliveries:  # the query starts anew for each delivery
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        schema = spark.read.parquet(folder).schema
        for query in start_shopping_spells(purchase_stream(spark, folder, schema), out, state, trigger_once=True):
            query.awaitTermination()
        closed.append(spark.read.schema("customer_id string").parquet(f"{out}/spells").count())
    day = lambda n: date(2024, 1, 1) + timedelta(days=n)
    spells = finish_shopping_spells(spark, out, purchase_files(spark, folder, schema))
    assert sorted(map(tuple, spells.collect())) == [
        ("a", day(0), day(12), 3, [1, 2, 3]), ("a", day(60), day(67), 2, [4, 9]),
        ("b", day(2), day(2), 1, [5]), ("b", day(10), day(10), 1, [6]), ("b", day(61), day(61), 1, [5])]
    assert closed == [0, 0, 0, 3, 3]
    assert [tuple(x)[:2] for x in spark.read.parquet(f"{out}/late").collect()] == [("b", 7)]
