"""Shopping spells: runs of one customer's visits with at most a week between two of them.

A spell is a session window over the purchase days. It grows and joins others as on-time rows
arrive, and is emitted once no on-time row can reach it any more: the watermark of
:mod:`basketry.streaming.purchases` is older than the day of any on-time row still to come, and
a spell closes only when the watermark has passed its last day by more than the longest gap.
The state then forgets it. The lateness rule and the side output are those of the day baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.streaming.purchases import LATE_AFTER_DAYS, _start, late_rows, on_time_rows

#: Most days between two visits of one spell.
SPELL_GAP_DAYS = 7

SPELL_COLUMNS = ("customer_id", "first_day", "last_day", "n_visits", "items")


def shopping_spells(on_time: DataFrame) -> DataFrame:
    """Spells of the rows of ``on_time_rows``, for a stream (with a watermark) or a table.

    Returns ``customer_id``, ``first_day``, ``last_day``, ``n_visits`` (different days) and
    ``items`` (different articles, ascending). Repeated rows are dropped by day, customer and
    article first, which spreads a busy customer over tasks.
    """
    purchases = on_time.dropDuplicates(["day_ts", "customer_id", "article_id"])
    # Days begin at midnight, so half a day more than the gap joins neither a day too few nor,
    # when clocks change, one too many.
    spell = F.session_window("day_ts", f"{SPELL_GAP_DAYS * 24 + 12} hours")
    grouped = purchases.groupBy(spell, "customer_id").agg(
        F.min("t_dat").alias("first_day"), F.max("t_dat").alias("last_day"),
        F.collect_set("t_dat").alias("days"), F.collect_set("article_id").alias("articles"))
    return grouped.select("customer_id", "first_day", "last_day", F.size("days").cast("bigint").alias("n_visits"),
                          F.array_sort("articles").alias("items"))


def start_shopping_spells(rows: DataFrame, out: str, checkpoint: str, trigger_once: bool = False) -> list[StreamingQuery]:
    """Write closed spells to ``out/spells`` and late rows to ``out/late``, each exactly once."""
    on_time = on_time_rows(rows).withWatermark("day_ts", f"{LATE_AFTER_DAYS} days")
    spells = shopping_spells(on_time).writeStream.format("parquet").outputMode("append").option("path", f"{out}/spells")
    late = late_rows(rows).writeStream.format("parquet").outputMode("append").option("path", f"{out}/late")
    return [_start(spells, f"{checkpoint}/spells", trigger_once), _start(late, f"{checkpoint}/late", trigger_once)]


def finish_shopping_spells(spark: SparkSession, out: str, source: DataFrame) -> DataFrame:
    """All spells of a finished replay: the emitted ones and those still open.

    A customer's spells close in order, so the open ones are made of the days after the
    customer's last emitted spell.
    """
    emitted = spark.read.parquet(f"{out}/spells").select(*SPELL_COLUMNS)
    closed = emitted.groupBy("customer_id").agg(F.max("last_day").alias("closed_until"))
    rest = on_time_rows(source).join(closed, "customer_id", "left").where(
        F.col("closed_until").isNull() | (F.col("t_dat") > F.col("closed_until")))
    return emitted.unionByName(shopping_spells(rest.drop("closed_until")))
