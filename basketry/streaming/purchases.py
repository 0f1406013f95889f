"""Structured Streaming jobs over the purchase log, read in loading order.

The stream is a folder of Parquet files with the columns of the ``purchases`` table, new
files arriving in ``ingested_at`` order. Rows with a null customer or article are ignored.

Lateness is a rule on each row: a row is *late* when it is loaded at or after midnight of
its day plus :data:`LATE_AFTER_DAYS` days; late rows go to a side output and change no
result.

Day baskets and daily pairs close a day once the newest purchase day and the newest loading
day are both :data:`LATE_AFTER_DAYS` days past it: whatever is loaded for it from then on is
late. A batch closes its days itself (:func:`start_closing_days`), so only the rows of days
that are still open after it are kept, as files. The other queries deduplicate with a
watermark of the same length on the purchase day. Because a row is never loaded before its
own day, that watermark never drops an on-time row.

Every query keeps its progress and state in its checkpoint folder, so a query restarted
after a stop resumes from the last committed micro-batch without losing or doubling rows.
Sinks written with ``foreachBatch`` write one folder per batch id and skip a batch whose
folder is already committed, so a batch replayed after a failure is not written twice;
the readers of those folders also tolerate a repeated batch.

A finite replay leaves the newest days open when its input ends; the ``finish_*``
functions close them in batch from the same source files, which the stream has by then
read in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.baskets import build_baskets, expand_subsets, filter_basket_size
from basketry.operators.support import item_support, keep_frequent_members
from basketry.plans.purchases import BASKET_KEY, day_threshold, mine_day_baskets
from basketry.session import scratch_path
from basketry.sources.tables import file_system, path_exists

#: Files are read however old they are; by default the file source skips those a week older
#: than the newest.
ANY_AGE = "36500d"

#: Days after its purchase day from which a loaded row is late.
LATE_AFTER_DAYS = 15
#: Length of the recent window, in days of ``t_dat``, ending with the newest day seen.
RECENT_WINDOW_DAYS = 28
#: Minimum number of a day's baskets that must hold a pair for the daily pair report.
DAILY_PAIR_MIN_SUPPORT = 3


def purchase_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 8) -> DataFrame:
    """The purchase files below ``path`` as a stream, oldest file first."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge=ANY_AGE).parquet(path)


def purchase_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The same files as a batch table (for closing the open days at the end of a replay)."""
    return spark.read.schema(schema).parquet(path)


def _usable(rows: DataFrame) -> Column:
    return F.col("customer_id").isNotNull() & F.col("article_id").isNotNull()


def is_late(rows: DataFrame) -> Column:
    """True when ``ingested_at`` is at or after midnight of ``t_dat`` + 15 days."""
    due = F.date_add(F.col("t_dat"), LATE_AFTER_DAYS).cast(rows.schema["ingested_at"].dataType)
    return F.col("ingested_at") >= due


def on_time_rows(rows: DataFrame) -> DataFrame:
    """Usable rows loaded in time, with the event-time column ``day_ts`` (midnight of ``t_dat``)."""
    kept = rows.where(_usable(rows) & ~is_late(rows))
    return kept.select(*BASKET_KEY, "article_id", F.to_timestamp(F.col("t_dat")).alias("day_ts"))


def late_rows(rows: DataFrame) -> DataFrame:
    """Usable rows loaded too late to join their basket: the side output."""
    return rows.where(_usable(rows) & is_late(rows))


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="0 seconds")
    return writer.start()


def write_batch_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet to ``path`` unless a committed write is already there.

    A micro-batch replayed after a failure finds its committed output and skips it;
    nothing already written is deleted.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running query has written itself."""
    file_system(spark, path).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), True)


def _after(day: date | None) -> Column:
    return F.lit(True) if day is None else F.col("t_dat") > F.lit(day)


def _held_rows(spark: SparkSession, folder: str, before: int, last: date | None) -> dict[int, tuple[str, date]]:
    """The folders with rows of open days that the batches before ``before`` left, and their newest day."""
    if not path_exists(spark, folder):
        return {}
    kept = spark.read.schema("t_dat date, run string, batch_id int").parquet(folder).where(F.col("batch_id") < before)
    held = {}
    for row in kept.where(_after(last)).groupBy("run", "batch_id").agg(F.max("t_dat").alias("newest")).collect():
        path = f"{folder}/run={row['run']}/batch_id={row['batch_id']}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            held[row["batch_id"]] = (path, row["newest"])
    return held


def start_closing_days(rows: DataFrame, out: str, closed: str, emit: Callable[[DataFrame, int], None],
                       checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Hand the on-time rows of each day to ``emit(rows, batch_id)`` once, in the batch that closes the day.

    ``rows`` of ``emit`` are ``(t_dat, customer_id, article_id)``, repeats kept. It has to write
    to ``out/<closed>/batch_id=<id>`` last, with a row for each closed day: a restarted query
    reads there how far it came.

    Rows of days that stay open are written once, to ``out/open``, and read again by the batch
    that closes their day. Their folder is removed when all its days are closed; folders that
    an earlier run of the query left are not read again, but stay.
    """
    spark = rows.sparkSession
    run = uuid.uuid4().hex
    last: date | None = None
    held: dict[int, tuple[str, date]] | None = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal last, held
        if held is None:
            if path_exists(spark, f"{out}/{closed}"):
                done = spark.read.schema("t_dat date, batch_id int").parquet(f"{out}/{closed}")
                last = _last_closed_day(done.where(F.col("batch_id") < batch_id))
            held = _held_rows(spark, f"{out}/open", batch_id, last)
        newest, loaded = batch.agg(F.max("t_dat"), F.max(F.to_date("ingested_at"))).first()
        through = last
        if newest is not None:
            reached = min(newest, loaded) - timedelta(days=LATE_AFTER_DAYS)
            through = reached if last is None else max(last, reached)
        fresh = batch.select(*BASKET_KEY, "article_id").where(_after(last))
        closing = fresh
        if held and through != last:
            closing = fresh.unionByName(spark.read.schema(fresh.schema).parquet(*(path for path, _ in held.values())))
        emit(closing.where(_after(last) & ~_after(through)), batch_id)
        if newest is not None:
            path = f"{out}/open/run={run}/batch_id={batch_id}"
            fresh.where(_after(through)).write.parquet(path)
            held[batch_id] = (path, newest)
        last = through
        for key, (path, newest_held) in list(held.items()):
            if last is not None and newest_held <= last:
                del held[key]
                if f"/run={run}/" in path:
                    _remove(spark, path)

    on_time = rows.where(_usable(rows) & ~is_late(rows)).select(*BASKET_KEY, "article_id", "ingested_at")
    return _start(on_time.writeStream.foreachBatch(write), checkpoint, trigger_once)


def _per_batch_sink(folder: str, build: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function writing ``build(batch, id)`` to ``folder/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(build(batch, batch_id), f"{folder}/batch_id={batch_id}")

    return write


# Day baskets ---------------------------------------------------------------------------

def start_day_baskets(rows: DataFrame, out: str, checkpoint: str, trigger_once: bool = False) -> list[StreamingQuery]:
    """Write closed day baskets to ``out/baskets`` and late rows to ``out/late``.

    An item is an on-time row, repeats kept. The late rows go to a Parquet file sink.
    """

    def write(closed: DataFrame, batch_id: int) -> None:
        write_batch_once(build_baskets(closed, BASKET_KEY, item="article_id"), f"{out}/baskets/batch_id={batch_id}")

    late = late_rows(rows).writeStream.format("parquet").outputMode("append").option("path", f"{out}/late")
    return [start_closing_days(rows, out, "baskets", write, f"{checkpoint}/baskets", trigger_once),
            _start(late, f"{checkpoint}/late", trigger_once)]


def _last_closed_day(closed_days: DataFrame):
    return closed_days.agg(F.max("t_dat")).first()[0]


def _open_rows(source: DataFrame, last_closed) -> DataFrame:
    on_time = on_time_rows(source)
    return on_time if last_closed is None else on_time.where(F.col("t_dat") > F.lit(last_closed))


def finish_day_baskets(spark: SparkSession, out: str, source: DataFrame) -> DataFrame:
    """All day baskets of a finished replay: the emitted ones plus the days left open.

    Days close in order, so the open days are those after the last emitted day; only
    their rows are read from the source (a filter the Parquet scan pushes down).
    """
    emitted = spark.read.parquet(f"{out}/baskets").dropDuplicates(BASKET_KEY)
    rest = build_baskets(_open_rows(source, _last_closed_day(emitted)), BASKET_KEY, item="article_id")
    return emitted.select(*BASKET_KEY, "items").unionByName(rest.select(*BASKET_KEY, "items"))


# Running item support ---------------------------------------------------------------

def running_item_support(rows: DataFrame) -> DataFrame:
    """Basket counts per article, in update mode: each article's count as it grows.

    One on-time ``(day, customer, article)`` is counted once, however many rows repeat it
    and in whichever batch they arrive: a deduplication keyed by the day, whose state
    for a day is dropped when the day closes, feeds a count per article.
    """
    on_time = on_time_rows(rows).withWatermark("day_ts", f"{LATE_AFTER_DAYS} days")
    firsts = on_time.dropDuplicates(["day_ts", "customer_id", "article_id"])
    return firsts.groupBy("article_id").agg(F.count(F.lit(1)).alias("support"))


def start_item_support(rows: DataFrame, out: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Write every batch's changed counts to ``out/counts/batch_id=<id>``."""
    sink = _per_batch_sink(f"{out}/counts", lambda batch, _: batch)
    writer = running_item_support(rows).writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, trigger_once)


def current_item_support(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every article. Counts only grow, so the latest is the largest."""
    counts = spark.read.parquet(f"{out}/counts")
    return counts.groupBy("article_id").agg(F.max("support").cast("bigint").alias("support"))


# Daily pairs --------------------------------------------------------------------------

def _numbered_baskets(rows: DataFrame, work: str) -> DataFrame:
    """``(t_dat, basket, items)``: the distinct articles of each basket, which has a number for its customer.

    The table is written below ``work``, since it is read several times, and later steps move eight bytes a
    row instead of the customer's id.
    """
    baskets = build_baskets(rows, BASKET_KEY, item="article_id", distinct=True)
    return _written(baskets.select("t_dat", F.monotonically_increasing_id().alias("basket"), "items"), f"{work}/baskets")


def day_pairs(baskets: DataFrame, work: str, min_support: int = DAILY_PAIR_MIN_SUPPORT) -> DataFrame:
    """``(t_dat, items=[a, b], support)`` for pairs in at least ``min_support`` baskets of a day.

    ``baskets`` are ``(t_dat, basket, items)``. Only baskets of two and more articles hold pairs;
    articles in fewer than ``min_support`` of these on a day are dropped before any pair is formed.
    """
    several = filter_basket_size(baskets, 2)
    singles = item_support(several, by=["t_dat"]).where(F.col("support") >= min_support)
    kept = keep_frequent_members(several, singles, keep=["t_dat", "basket"], by=["t_dat"])
    # Written once, below ``work``: small and large baskets are expanded apart, and each would trim them anew.
    kept = _written(filter_basket_size(kept, 2).select("t_dat", "items"), f"{work}/members")
    pairs = expand_subsets(kept, 2, keep=["t_dat"])
    counts = pairs.groupBy("t_dat", "items").agg(F.count(F.lit(1)).alias("support"))
    return counts.where(F.col("support") >= min_support)


def start_daily_pairs(rows: DataFrame, out: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Emit each day's frequent pairs once, in the batch in which the day closes.

    Each batch writes its pairs to ``out/pairs`` and the days it closed, with their basket
    counts, to ``out/days``; the rows of those days are then dropped.
    """

    spark = rows.sparkSession

    def write(closed: DataFrame, batch_id: int) -> None:
        work = scratch_path(spark, "closed-days")
        baskets = _numbered_baskets(closed, work)
        write_batch_once(day_pairs(baskets, work), f"{out}/pairs/batch_id={batch_id}")
        days = baskets.groupBy("t_dat").agg(F.count(F.lit(1)).alias("n_baskets"))
        write_batch_once(days, f"{out}/days/batch_id={batch_id}")
        _remove(spark, work)

    return start_closing_days(rows, out, "days", write, checkpoint, trigger_once)


def finish_daily_pairs(spark: SparkSession, out: str, source: DataFrame) -> DataFrame:
    """The emitted daily pairs plus those of the days still open at the end of a replay."""
    emitted = spark.read.parquet(f"{out}/pairs").select("t_dat", "items", "support").dropDuplicates(["t_dat", "items"])
    last = _last_closed_day(spark.read.parquet(f"{out}/days"))
    work = scratch_path(spark, "open-days")
    open_baskets = _numbered_baskets(_open_rows(source, last), work)
    return emitted.unionByName(day_pairs(open_baskets, work).select("t_dat", "items", "support"))


# Recent window ------------------------------------------------------------------------

def recent_rows(rows: DataFrame) -> DataFrame:
    """Distinct on-time ``(t_dat, customer, article)`` rows of the recent window, append mode.

    The deduplication state is keyed by the day with a watermark of the window's length,
    so the state of a day is dropped as soon as the day leaves the window.
    """
    on_time = on_time_rows(rows).withWatermark("day_ts", f"{RECENT_WINDOW_DAYS} days")
    return on_time.dropDuplicates(["day_ts", "customer_id", "article_id"]).select(*BASKET_KEY, "article_id")


def window_itemsets(rows: DataFrame) -> DataFrame:
    """Frequent articles and pairs of the 28 days ending with the newest day in ``rows``.

    ``rows`` are ``(t_dat, customer_id, article_id)``; a basket is the distinct articles
    of one day and customer in the window, ``N`` their number, and the threshold is
    ``max(2, ceil(N / 1000))``.
    """
    newest = rows.agg(F.max("t_dat")).first()[0]
    if newest is None:
        return rows.select(F.lit(1).alias("k"), F.array("article_id").alias("items"),
                           F.lit(0).cast("bigint").alias("support")).where(F.lit(False))
    first = F.date_sub(F.lit(newest), RECENT_WINDOW_DAYS - 1)
    window = rows.where((F.col("t_dat") >= first) & (F.col("t_dat") <= F.lit(newest)))
    result = mine_day_baskets(window, "article_id", day_threshold, max_k=2)
    return result.itemsets.select("k", "items", "support")


def start_recent_pairs(rows: DataFrame, out: str, checkpoint: str, trigger_once: bool = False,
                       report_every_batch: bool = True) -> StreamingQuery:
    """Keep the window rows in ``out/rows`` and, after every batch, the window's itemsets
    in ``out/report/batch_id=<id>`` (the report of the latest batch is the current one).

    Rows are written partitioned by day, so the report reads only the window's days.
    """
    spark = rows.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # One file per day and batch: a batch's new rows of one day go to one task.
        write_batch_once(batch.repartition("t_dat"), f"{out}/rows/batch_id={batch_id}", partition_by=("t_dat",))
        if report_every_batch:
            current = spark.read.parquet(f"{out}/rows").select(*BASKET_KEY, "article_id")
            write_batch_once(window_itemsets(current), f"{out}/report/batch_id={batch_id}")

    writer = recent_rows(rows).writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, trigger_once)


def finish_recent_pairs(spark: SparkSession, out: str) -> DataFrame:
    """The window's itemsets over every row the stream has kept."""
    return window_itemsets(spark.read.parquet(f"{out}/rows").select(*BASKET_KEY, "article_id"))
