"""Export files read as a stream: deliveries that come twice, and batches that are repeated."""

from __future__ import annotations

from basketry.session import scratch_path
from basketry.streaming.exports import (
    EXPORT_SCHEMA, current_baskets, export_stream, quarantined_lines, start_export_ingest)


def _deliver(spark, folder, name, *lines):
    rows = [(name, i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _ingest(spark, folder, out, state):
    start_export_ingest(export_stream(spark, folder), out, state, trigger_once=True).awaitTermination()


def test_an_export_counts_once_and_baskets_grow_over_exports(spark):
    folder, out, state = (scratch_path(spark, name) for name in ("exports", "out", "state"))
    _deliver(spark, folder, "one.csv", "t_dat,customer_id,article_id", "d1,a,2", "d1,a,2", "d1,a,x")
    _ingest(spark, folder, out, state)
    _deliver(spark, folder, "two.csv", "d1,a,1", "d1,a,2", "d2,b,7", "d2")
    _deliver(spark, folder, "one.csv", "t_dat,customer_id,article_id", "d1,a,2", "d1,a,2", "d1,a,x")
    _ingest(spark, folder, out, state)
    want = [("d1", "a", [1, 2, 2, 2]), ("d2", "b", [7])]
    bad = [("one.csv", 3, "d1,a,x", "not_integer"), ("two.csv", 3, "d2", "short")]
    assert sorted(map(tuple, current_baskets(spark, out).collect())) == want
    assert sorted(map(tuple, quarantined_lines(spark, out).collect())) == bad
    # A stream that lost its progress after writing takes the first batch again: both deliveries at
    # once now, into folders that are complete already.
    _ingest(spark, folder, out, scratch_path(spark, "state"))
    assert sorted(map(tuple, current_baskets(spark, out).collect())) == want


def test_a_batch_written_in_part_may_be_written_again(spark):
    folder, out, state = (scratch_path(spark, name) for name in ("exports", "out", "state"))
    _deliver(spark, folder, "one.csv", "d1,a,2", "d1,a,3", "d1,a")
    # What a failure in the middle of writing the first batch leaves: rows, but no mark of success.
    left = spark.createDataFrame([("d1", "a", 2, 1)], "day string, customer_id string, item long, n long")
    left.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/baskets/batch_id=0")
    _ingest(spark, folder, out, state)
    assert [tuple(x) for x in current_baskets(spark, out).collect()] == [("d1", "a", [2, 3])]
    assert quarantined_lines(spark, out).count() == 1
