"""Itemsets kept current as purchases arrive, without mining the old baskets again.

The state between two loads is a set of Parquet folders, named by :class:`Stored`. Baskets are
kept as an append-only log: a basket that gains articles is added with weight 1 in its new form
and with weight -1 in its old one. The support of a set is then the sum of the weights of the
rows that hold it, and nothing is ever rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets
from basketry.operators.candidates import generate_candidates
from basketry.operators.support import candidate_support, item_support, largest_basket, pair_support
from basketry.plans.miner import trim_baskets
from basketry.plans.purchases import BASKET_KEY, day_threshold, purchases
from basketry.session import materialize, scratch_path, sized_broadcast

MAX_ITEMS = 3
#: Loading times at which a new batch of purchases begins.
BATCH_STARTS = ["2026-06-01 00:00:00", "2026-07-01 00:00:00", "2026-08-01 00:00:00"]


@dataclass(frozen=True)
class Stored:
    """What one load leaves for the next: folders, the number of baskets, and the threshold."""

    baskets: tuple[str, ...] = ()
    itemsets: str | None = None
    n_baskets: int = 0
    min_support: int = 1


def _basket_changes(spark: SparkSession, stored: Stored, rows: DataFrame, turn: int) -> DataFrame:
    """The log rows for new purchases: ``(t_dat, customer_id, items, w, turn)``.

    Only baskets that the purchases belong to are looked up in the log.
    """
    new = materialize(build_baskets(rows, BASKET_KEY, item="article_id", distinct=True), "new-baskets")
    number = F.lit(turn).alias("turn")
    if not stored.baskets:
        return new.select(*BASKET_KEY, "items", F.lit(1).alias("w"), number)
    keys = sized_broadcast(new.select(*BASKET_KEY), new.count())
    old = spark.read.parquet(*stored.baskets).where("w > 0").join(keys, BASKET_KEY, "left_semi")
    old = old.groupBy(*BASKET_KEY).agg(F.max_by("items", "turn").alias("old"))
    both = new.join(old, BASKET_KEY, "left").withColumn(
        "merged", F.array_sort(F.array_union("items", F.coalesce("old", F.array().cast("array<bigint>")))))
    both = both.where(F.col("old").isNull() | (F.size("merged") > F.size("old")))
    forms = F.array(F.struct(F.col("merged").alias("items"), F.lit(1).alias("w")),
                    F.struct(F.col("old").alias("items"), F.lit(-1).alias("w")))
    return both.select(*BASKET_KEY, F.inline(forms)).where(F.col("items").isNotNull()).select(
        *BASKET_KEY, "items", "w", number)


def _folded(log: DataFrame) -> DataFrame:
    """Rows with equal items as one; forms that cancel each other out disappear."""
    return log.groupBy("items").agg(F.sum("w").alias("w")).where("w <> 0")


def load_batch(spark: SparkSession, stored: Stored, rows: DataFrame, min_support) -> Stored:
    """Add purchases to the stored baskets and bring the stored itemsets up to date.

    ``min_support`` is a function of the number of baskets that does not fall as it grows. Stored
    sets gain what the changed baskets add. Any other set was below the old threshold, so it can
    only be frequent now if the changed baskets add at least the difference to the new one. Such
    sets are few, and they alone are counted in the old baskets. Sizes are done in turn, and each
    is built from the one before, which keeps large baskets from being expanded in full.

    A load that fails leaves ``stored`` as it was, so it can simply be repeated.
    """
    turn = len(stored.baskets)
    path = scratch_path(spark, f"baskets-{turn}")
    _basket_changes(spark, stored, rows, turn).write.parquet(path)
    change = materialize(_folded(spark.read.parquet(path)), "change")
    n_baskets = stored.n_baskets + int(spark.read.parquet(path).agg(F.sum("w")).first()[0] or 0)
    least = int(spark.range(1).select(min_support(F.lit(n_baskets).cast("bigint"))).first()[0])
    missing = least - stored.min_support + 1

    old = _folded(spark.read.parquet(*stored.baskets).select("items", "w")) if stored.baskets else change.limit(0)
    known = spark.read.parquet(stored.itemsets) if stored.itemsets else spark.createDataFrame([], "items array<bigint>, support bigint")
    known = materialize(known.select("items", "support"), "known")
    levels = []
    for k in range(1, MAX_ITEMS + 1):
        if k == 1:
            gained = item_support(change, weight="w").select(F.array("item").alias("items"), F.col("support").alias("gain"))
        elif k == 2:
            items = levels[0].select(F.element_at("items", 1).alias("item"))
            change, old = (materialize(_folded(trim_baskets(x, items, n_level)), "trimmed") for x in (change, old))
            largest = max(largest_basket(change), largest_basket(old))
            gained = pair_support(change, weight="w", largest=largest).withColumnRenamed("support", "gain")
        else:
            candidates = materialize(generate_candidates(levels[-1].select("items"), level_rows=n_level), "candidates")
            gained = candidate_support(change, candidates, k, weight="w", largest=largest).withColumnRenamed("support", "gain")
        gained = materialize(gained.where("gain <> 0"), "gained")
        before = known.where(F.size("items") == k)
        kept = before.join(gained, "items", "left").select("items", (F.col("support") + F.coalesce("gain", F.lit(0))).alias("support"))
        new = materialize(gained.where(F.col("gain") >= missing).join(before, "items", "left_anti"), "new-sets")
        if stored.baskets:
            again = candidate_support(old, new.select("items"), k, weight="w", largest=largest if k > 1 else None)
            new = new.join(again, "items", "left").select("items", (F.col("gain") + F.coalesce("support", F.lit(0))).alias("support"))
        else:
            new = new.withColumnRenamed("gain", "support")
        level = materialize(kept.unionByName(new).where(F.col("support") >= least), f"level{k}")
        n_level = level.count()
        levels.append(level)
        if not n_level:
            break
    itemsets = scratch_path(spark, f"itemsets-{turn}")
    reduce(DataFrame.unionByName, levels).write.parquet(itemsets)
    return Stored((*stored.baskets, path), itemsets, n_baskets, least)


def batch_of(loaded: Column) -> Column:
    """The number of the batch that a loading time belongs to."""
    return sum(((loaded >= F.lit(start).cast("timestamp_ntz")).cast("int") for start in BATCH_STARTS), F.lit(0))


def refresh_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The sets of up to three articles bought together as they stand after each of four loads."""
    rows = purchases(spark, folder)
    stored, results = Stored(), []
    for turn in range(len(BATCH_STARTS) + 1):
        stored = load_batch(spark, stored, rows.where(batch_of(F.col("ingested_at").cast("timestamp_ntz")) == turn), day_threshold)
        results.append(spark.read.parquet(stored.itemsets).select(
            F.lit(turn).alias("batch"), F.size("items").cast("int").alias("k"), "items", "support"))
    return reduce(DataFrame.unionByName, results)
