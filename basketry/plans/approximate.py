"""Approximate jobs over the purchase log, for quick answers on very large logs.

A day basket is the set of distinct articles of one ``(t_dat, customer_id)``; rows with a
null customer or article are ignored, as in the exact jobs. ``N`` is the number of baskets
and ``s = max(2, ceil(N / 1000))`` the day-basket threshold.

* :func:`approx_basket_count` estimates the distinct counts with HyperLogLog sketches.
* :func:`approx_item_support` counts articles against an estimated basket total.
* :func:`approx_frequent_pairs` counts pairs in a hash sample of the baskets, with a
  sampling rate chosen so that a pair at the threshold is expected in about
  :data:`PAIR_SAMPLE_HITS` sampled baskets; a small log is sampled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets
from basketry.operators.sketches import sample_by_key
from basketry.plans.miner import mine_itemsets
from basketry.plans.purchases import BASKET_KEY, DAY_BASKET_DIVISOR, purchases

#: Size of the HyperLogLog sketches, as a power of two. The standard error is about 0.4%, so a
#: 2% error is five of them away.
SKETCH_BITS = 16
#: Articles are kept from this share of the threshold ``s`` on: halfway between those that must
#: be returned (support >= s) and those that must not (< s - N / 5000, which is 0.8 s).
ITEM_KEEP_SHARE = 0.9
#: Expected number of sampled baskets holding a pair of support ``s``. At 5000 hits the
#: relative standard error of a pair at ``s / 2`` is 2%, a fifth of the 10% allowed.
PAIR_SAMPLE_HITS = 5000
#: Sampled pairs are kept when their estimate reaches this share of ``s``: halfway between
#: the pairs that must be returned (support >= s) and those that must not (< s / 2).
PAIR_KEEP_SHARE = 0.75


def kept_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return purchases(spark, folder).select(*BASKET_KEY, "article_id")


def _distinct(*columns: str) -> Column:
    """Estimated number of distinct values of the columns taken together."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS))


def _basket_total(rows: DataFrame) -> tuple[int, int]:
    """The estimated number of baskets, and the threshold ``s`` that follows from it."""
    n = rows.agg(_distinct(*BASKET_KEY)).first()[0] or 0
    return n, max(2, -(-n // DAY_BASKET_DIVISOR))


def approx_basket_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: estimated numbers of baskets, buying customers and articles sold.

    A single aggregation whose partial step builds fixed-size sketches per task; repeated
    rows hash to the same register and change nothing.
    """
    return kept_purchases(spark, folder).agg(
        _distinct(*BASKET_KEY).cast("double").alias("n_baskets"),
        _distinct("customer_id").cast("double").alias("n_customers"),
        _distinct("article_id").cast("double").alias("n_articles"),
    )


def approx_item_support(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose support comes near or reaches ``s``, without an exact count of the baskets.

    Every article of support ``>= s`` is returned and none below ``s - N / 5000``; the supports
    themselves are exact. Repeated rows are removed before the shuffle, which goes by basket
    and article, so a hot article spreads over all tasks.
    """
    rows = kept_purchases(spark, folder)
    _, threshold = _basket_total(rows)
    counts = rows.distinct().groupBy("article_id").agg(F.count(F.lit(1)).alias("support"))
    return counts.where(F.col("support") >= ITEM_KEEP_SHARE * threshold)


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Article pairs with estimated support near or above ``s``; support as a double.

    A sketch estimates ``N``, which gives ``s`` and the sampling rate. Baskets are sampled by a
    hash of their key at the scan, so all rows of a sampled basket are kept and nothing else is
    shuffled. Pairs are counted in the sample, scaled by its realised share and kept from
    ``0.75 * s`` on.
    """
    rows = kept_purchases(spark, folder)
    n_baskets, threshold = _basket_total(rows)
    rate = min(1.0, PAIR_SAMPLE_HITS / threshold)
    return sampled_pair_support(rows, BASKET_KEY, "article_id", rate, n_baskets, PAIR_KEEP_SHARE * threshold)


def sampled_pair_support(rows: DataFrame, keys: list[str], item: str, rate: float, n_baskets: float,
                         keep_from: float) -> DataFrame:
    """Estimated support of item pairs from a hash sample of the baskets, kept from ``keep_from``.

    ``rows`` hold ``keys`` (one basket per key) and ``item``. Baskets whose key hashes into
    a ``rate`` share are mined for pairs; a pair's estimate is its sample count divided by
    the realised share (sampled baskets / ``n_baskets``). The sample is mined with the
    threshold ``keep_from`` scaled by that share, so only pairs whose estimate can reach
    ``keep_from`` are counted.
    """
    sample = sample_by_key(rows, keys, rate)
    baskets = build_baskets(sample, keys, item=item, distinct=True)
    result = mine_itemsets(baskets.select("items"), lambda n: F.greatest(
        F.lit(1).cast("bigint"), F.ceil(F.lit(keep_from) * n / F.lit(float(n_baskets)) - F.lit(1e-6)).cast("bigint")), max_k=2)
    share = (result.n_baskets or 0) / n_baskets if n_baskets else 0.0
    pairs = result.itemsets.where(F.col("k") == 2)
    if share == 0:
        return pairs.select("items", F.col("support").cast("double").alias("support")).where(F.lit(False))
    estimate = F.col("support").cast("double") / F.lit(share)
    return pairs.select("items", estimate.alias("support")).where(F.col("support") >= F.lit(keep_from * (1 - 1e-6)))
