"""Support counting: thresholds, items, pairs and the set-containment join.

Baskets handed to the counters are canonical (distinct, ascending items) and may carry a
``weight``: the miner folds identical baskets into one row whose weight is their number,
so each distinct basket is expanded once. All counts are partial + final aggregates, and a
threshold is applied to final totals only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.baskets import _pick_next
from basketry.operators.candidates import split_prefix
from basketry.session import sized_broadcast

Threshold = int | Callable[[Column], Column]


def _weight(weight: str | None) -> Column:
    return F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")


def _total(weight: str | None) -> Column:
    return F.sum(_weight(weight)).alias("support")


def filter_support(counts: DataFrame, min_support: int | DataFrame, by: Sequence[str] = (),
                   support: str = "support", groups: int | None = None) -> DataFrame:
    """Keep rows whose support reaches the threshold (inclusive)."""
    if isinstance(min_support, DataFrame):
        thresholds = min_support if groups is None else sized_broadcast(min_support, groups)
        return counts.join(thresholds, on=list(by)).where(F.col(support) >= F.col("min_support")).drop("min_support")
    return counts.where(F.col(support) >= F.lit(min_support))


def item_support(baskets: DataFrame, by: Sequence[str] = (), items: str = "items", weight: str | None = None,
                 count: str = "baskets", item: str = "item") -> DataFrame:
    """Support of each item per ``by`` group.

    ``count='baskets'`` counts an item once per basket; ``count='occurrences'`` counts every
    occurrence, so an item twice in a basket counts twice.
    """
    by = list(by)
    source = F.col(items) if count == "occurrences" else F.array_distinct(F.col(items))
    exploded = baskets.select(*by, *([weight] if weight else []), F.explode(source).alias(item))
    return exploded.where(F.col(item).isNotNull()).groupBy(*by, item).agg(_total(weight))


#: Baskets with more items than this are expanded across tasks: after the first item is
#: picked, the rows are spread by group and first item before the next items are
#: expanded, so one huge basket (n * (n - 1) / 2 pairs and more) is not left to one task.
SPREAD_BASKETS_ABOVE = 1000


def largest_basket(baskets: DataFrame, items: str = "items") -> int:
    """The number of items of the largest basket (one scalar aggregate)."""
    return int(baskets.agg(F.max(F.size(items))).first()[0] or 0)


def pair_support(baskets: DataFrame, by: Sequence[str] = (), items: str = "items", weight: str | None = None,
                 largest: int | None = None) -> DataFrame:
    """Support of every pair of items of canonical baskets: ``(by..., items=[a, b], support)``.

    ``largest`` is the size of the largest basket when known; it decides whether baskets
    above :data:`SPREAD_BASKETS_ABOVE` items need the spread plan.
    """
    by = list(by)
    keep = [*by, *([weight] if weight else [])]
    rows = baskets.select(*keep, F.col(items).alias("_rest")).where(F.size("_rest") >= 2)
    element = baskets.schema[items].dataType.elementType
    rows = rows.withColumn("_pick", F.array().cast(T.ArrayType(element)))
    if largest is None:
        largest = largest_basket(baskets, items)
    if largest <= SPREAD_BASKETS_ABOVE:
        rows = _pick_next(rows, keep, remaining_after=1)
    else:
        small = _pick_next(rows.where(F.size("_rest") <= SPREAD_BASKETS_ABOVE), keep, remaining_after=1)
        large = _pick_next(rows.where(F.size("_rest") > SPREAD_BASKETS_ABOVE), keep, remaining_after=1)
        partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = small.unionByName(large.repartition(partitions, *keep, "_pick"))
    rows = rows.select(*keep, "_pick", F.explode("_rest").alias("_x"))
    rows = rows.select(*keep, F.concat("_pick", F.array("_x")).alias(items))
    return rows.groupBy(*by, items).agg(_total(weight))


def contained_candidates(baskets: DataFrame, candidates: DataFrame, k: int, by: Sequence[str] = (),
                         carry: Sequence[str] = (), items: str = "items", n_candidates: int | None = None,
                         largest: int | None = None) -> DataFrame:
    """Set-containment join: one row per basket and candidate ``k``-set it contains.

    ``baskets`` hold canonical ``items`` plus the ``by`` and ``carry`` columns; ``candidates``
    hold distinct canonical ``k``-sets per ``by`` group. The candidates are indexed by
    prefix (``prefix -> sorted last items``). Each basket picks its first ``k - 1`` items by
    chained ``posexplode``; after every pick the partial prefix must be a prefix of some
    candidate (a broadcast semi join when the candidates are few), so only baskets that
    can still match expand further. The final prefix joins the index, and the basket's
    remaining items intersected with the index's last items give the contained candidates.
    Work follows the matches instead of all ``C(n, k)`` subsets of a basket. Baskets with
    more than :data:`SPREAD_BASKETS_ABOVE` items are spread over tasks after the first pick.
    """
    by, carry = list(by), list(carry)
    keep = [*by, *carry]
    if n_candidates is None:
        n_candidates = candidates.count()
    cands = candidates.select(*by, items)
    rows = baskets.select(*keep, F.col(items).alias("_rest")).where(F.size("_rest") >= k)
    if k == 1:
        singles = sized_broadcast(cands.select(*by, F.element_at(items, 1).alias("_x")), n_candidates)
        rows = rows.select(*keep, F.explode("_rest").alias("_x")).join(singles, on=[*by, "_x"], how="left_semi")
        return rows.select(*keep, F.array("_x").alias(items))
    element = baskets.schema[items].dataType.elementType
    rows = rows.withColumn("_pick", F.array().cast(T.ArrayType(element)))
    partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if largest is None:
        largest = largest_basket(baskets, items)
    if largest <= SPREAD_BASKETS_ABOVE:
        parts = [(rows, False)]
    else:
        parts = [(rows.where(F.size("_rest") <= SPREAD_BASKETS_ABOVE), False),
                 (rows.where(F.size("_rest") > SPREAD_BASKETS_ABOVE), True)]
    expanded = []
    for part, spread in parts:
        for step in range(1, k):
            part = _pick_next(part, keep, remaining_after=k - step)
            if step < k - 1:
                prefixes = cands.select(*by, F.slice(items, 1, step).alias("_pick")).distinct()
                part = part.join(sized_broadcast(prefixes, n_candidates), on=[*by, "_pick"], how="left_semi")
            if spread and step == 1:
                # One very large basket's prefixes are spread over tasks before they grow.
                part = part.repartition(partitions, *keep, "_pick")
        expanded.append(part)
    rows = expanded[0] if len(expanded) == 1 else expanded[0].unionByName(expanded[1])
    index = split_prefix(cands, items).groupBy(*by, F.col("prefix").alias("_pick")).agg(
        F.array_sort(F.collect_list("last")).alias("_lasts")
    )
    rows = rows.join(sized_broadcast(index, n_candidates), on=[*by, "_pick"])
    rows = rows.select(*keep, "_pick", F.explode(F.array_intersect("_rest", "_lasts")).alias("_x"))
    return rows.select(*keep, F.concat("_pick", F.array("_x")).alias(items))


def candidate_support(baskets: DataFrame, candidates: DataFrame, k: int, by: Sequence[str] = (),
                      items: str = "items", weight: str | None = None, n_candidates: int | None = None,
                      largest: int | None = None) -> DataFrame:
    """Support of each candidate found in at least one basket; unseen candidates give no row."""
    by = list(by)
    carry = [weight] if weight else []
    hits = contained_candidates(baskets, candidates, k, by=by, carry=carry, items=items, n_candidates=n_candidates,
                                largest=largest)
    return hits.groupBy(*by, items).agg(_total(weight))


def keep_frequent_members(baskets: DataFrame, frequent: DataFrame, keep: Sequence[str], by: Sequence[str] = (),
                          items: str = "items", item: str = "item", n_frequent: int | None = None) -> DataFrame:
    """Each basket's distinct items restricted to the frequent ones (a semi join per item).

    Returns ``(keep..., items)`` with the kept items ascending; the basket is exploded,
    semi-joined with the frequent items and regrouped on its key.
    """
    by, keep = list(by), list(keep)
    cols = list(dict.fromkeys([*keep, *by]))
    exploded = baskets.select(*cols, F.explode(F.array_distinct(items)).alias(item))
    freq = frequent.select(*by, item)
    if n_frequent is not None:
        freq = sized_broadcast(freq, n_frequent)
    kept = exploded.join(freq, on=[*by, item], how="left_semi")
    return kept.groupBy(*cols).agg(F.array_sort(F.collect_list(item)).alias(items))
