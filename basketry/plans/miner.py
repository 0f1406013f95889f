"""The level-wise frequent-itemset miner (Apriori) on Spark.

Plan, for baskets given as rows with an ``items`` array (and optional grouping columns
``by`` that are mined separately, such as a sales channel or a month):

1. Canonicalize every basket and fold identical baskets into one row with a weight.
   This is one aggregation whose partial step runs before the shuffle.
2. Level 1: explode and count items (partial + final aggregate), keep the frequent ones.
3. Trim every basket to its frequent items (a semi join, broadcast when level 1 is small),
   fold identical trimmed baskets again and keep those with two or more items. Items
   that are not frequent can be in no frequent set, so every later level reads this
   smaller table.
4. Level 2: expand the pairs of the trimmed baskets and count them. The quadratic set of
   candidate pairs is never built.
5. Level k >= 3: candidates are the prefix self-join of level k-1, pruned by the
   downward-closure test; their supports come from the prefix-index containment join
   (:func:`basketry.operators.support.contained_candidates`).

Every level and the basket tables are written below ``spark.checkpoint.dir`` and read
back, which cuts the lineage between levels and makes a lost executor cost one level, not
the whole run. Only per-level row counts reach the Python driver; they decide when to stop
and whether a side is small enough to broadcast. The loop stops at the first empty level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions import canonical
from basketry.operators.candidates import generate_candidates
from basketry.operators.support import (
    Threshold,
    candidate_support,
    filter_support,
    item_support,
    largest_basket,
    pair_support,
)
from basketry.session import materialize, sized_broadcast


@dataclass
class MiningResult:
    """The levels found by :func:`mine_itemsets`.

    ``itemsets`` has ``(by..., k, items, support)``; ``candidates`` has ``(by..., k, items)``
    for the generated levels k >= 3. ``level_rows`` and ``candidate_rows`` give the row count
    of each level, which also tells which levels are empty.
    """

    itemsets: DataFrame
    candidates: DataFrame
    levels: dict[int, DataFrame] = field(default_factory=dict)
    candidate_levels: dict[int, DataFrame] = field(default_factory=dict)
    level_rows: dict[int, int] = field(default_factory=dict)
    candidate_rows: dict[int, int] = field(default_factory=dict)
    min_support: int | DataFrame | None = None
    baskets: DataFrame | None = None
    n_baskets: int | None = None
    basket_counts: DataFrame | None = None


def _level_schema(by_fields: list[T.StructField], element: T.DataType, with_support: bool) -> T.StructType:
    fields = [*by_fields, T.StructField("k", T.IntegerType(), False), T.StructField("items", T.ArrayType(element), False)]
    if with_support:
        fields.append(T.StructField("support", T.LongType(), False))
    return T.StructType(fields)


def _union(frames: list[DataFrame], schema: T.StructType, spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def fold_baskets(baskets: DataFrame, by: Sequence[str] = (), items: str = "items") -> DataFrame:
    """Canonical baskets folded into ``(by..., items, w)``: ``w`` baskets have these items."""
    canon = baskets.select(*by, canonical(F.col(items)).alias("items"))
    return canon.groupBy(*by, "items").agg(F.count(F.lit(1)).alias("w"))


def trim_baskets(folded: DataFrame, frequent_items: DataFrame, n_frequent: int, by: Sequence[str] = (),
                 min_size: int = 2) -> DataFrame:
    """Drop every item that is not in ``frequent_items`` (``by..., item``) from folded baskets.

    Each folded basket gets a row id (stable, since the input is a written table), is exploded,
    semi-joined with the frequent items and regrouped on its id. Baskets left with fewer than
    ``min_size`` items are dropped and equal results are folded again. ``n_frequent``, the
    counted number of frequent items, decides only whether they may be broadcast.
    """
    by = list(by)
    ided = folded.withColumn("_bid", F.monotonically_increasing_id())
    exploded = ided.select(*by, "_bid", "w", F.explode("items").alias("item"))
    kept = exploded.join(sized_broadcast(frequent_items.select(*by, "item"), n_frequent), on=[*by, "item"],
                         how="left_semi")
    regrouped = kept.groupBy(*by, "_bid").agg(F.array_sort(F.collect_list("item")).alias("items"),
                                              F.max("w").alias("w"))
    regrouped = regrouped.where(F.size("items") >= min_size)
    return regrouped.groupBy(*by, "items").agg(F.sum("w").alias("w"))


def mine_itemsets(baskets: DataFrame, min_support: Threshold, max_k: int | None = None, by: Sequence[str] = (),
                  items: str = "items", level_one: str = "baskets", apart: DataFrame | None = None) -> MiningResult:
    """All itemsets of 1..``max_k`` items (no limit when None) with support >= ``min_support``.

    ``baskets`` has one row per basket (repeats and any order allowed; an empty basket still
    counts towards the basket total). ``min_support`` is a count or a function of the
    basket count ``n`` per ``by`` group. ``level_one='occurrences'`` counts level one per
    occurrence, as the old text miner did; higher levels always count baskets. No set holds both
    items of a pair in ``apart`` (``items``, ascending).
    """
    if max_k is not None and max_k < 1:
        raise ValueError("max_k must be at least 1")
    by = list(by)
    spark = baskets.sparkSession
    element = baskets.schema[items].dataType.elementType
    by_fields = [baskets.schema[c] for c in by]
    level_schema = _level_schema(by_fields, element, True)
    cand_schema = _level_schema(by_fields, element, False)

    raw = baskets.select(*by, F.col(items).alias("items"))
    folded = materialize(fold_baskets(raw, by), "baskets")
    counts_by = folded.groupBy(*by).agg(F.sum("w").cast("bigint").alias("n"))
    groups = None
    if by:
        counts_by = materialize(counts_by, "basket_counts")
        groups = counts_by.count()
        n_baskets = None
    else:
        row = counts_by.first()
        n_baskets = int(row["n"]) if row is not None and row["n"] is not None else 0
    if not callable(min_support):
        threshold: int | DataFrame = int(min_support)
    elif by:
        threshold = counts_by.select(*by, min_support(F.col("n")).cast("bigint").alias("min_support"))
    else:
        threshold = int(spark.range(1).select(min_support(F.lit(n_baskets).cast("bigint"))).first()[0])
    if level_one == "occurrences":
        counts = item_support(raw, by, count="occurrences")
    else:
        counts = item_support(folded, by, weight="w")
    level1 = filter_support(counts, threshold, by, groups=groups)
    level1 = level1.select(*by, F.lit(1).alias("k"), F.array("item").alias("items"), "support")
    level1 = materialize(level1, "level1")
    result = MiningResult(itemsets=level1, candidates=spark.createDataFrame([], cand_schema), min_support=threshold,
                          n_baskets=n_baskets, basket_counts=counts_by)
    result.levels[1] = level1
    result.level_rows[1] = level1.count()

    if result.level_rows[1] and (max_k is None or max_k >= 2):
        frequent = level1.select(*by, F.element_at("items", 1).alias("item"))
        trimmed = materialize(trim_baskets(folded, frequent, result.level_rows[1], by), "trimmed")
        result.baskets = trimmed
        largest = largest_basket(trimmed)
        pairs = filter_support(pair_support(trimmed, by, weight="w", largest=largest), threshold, by, groups=groups)
        if apart is not None:  # larger sets follow, since they are built from these pairs
            pairs = pairs.join(apart, "items", "left_anti")
        level = materialize(pairs.select(*by, F.lit(2).alias("k"), "items", "support"), "level2")
        result.levels[2], result.level_rows[2] = level, level.count()
        k = 3
        while result.level_rows[k - 1] and (max_k is None or k <= max_k):
            cands = generate_candidates(level.select(*by, "items"), by, level_rows=result.level_rows[k - 1])
            cands = materialize(cands.select(*by, F.lit(k).alias("k"), "items"), f"candidates{k}")
            n_cands = cands.count()
            result.candidate_levels[k], result.candidate_rows[k] = cands, n_cands
            if not n_cands:
                break
            counted = candidate_support(trimmed, cands, k, by=by, weight="w", n_candidates=n_cands, largest=largest)
            found = filter_support(counted, threshold, by, groups=groups)
            level = materialize(found.select(*by, F.lit(k).alias("k"), "items", "support"), f"level{k}")
            result.levels[k], result.level_rows[k] = level, level.count()
            k += 1

    result.itemsets = _union([df for k, df in sorted(result.levels.items()) if result.level_rows[k]], level_schema, spark)
    result.candidates = _union(
        [df for k, df in sorted(result.candidate_levels.items()) if result.candidate_rows[k]], cand_schema, spark
    )
    return result
