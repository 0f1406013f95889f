"""Closed and best itemsets: few sets that stand for very many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.candidates import generate_candidates
from basketry.operators.support import candidate_support, item_support, largest_basket, pair_support
from basketry.plans.miner import fold_baskets, trim_baskets
from basketry.session import materialize, sized_broadcast

#: Articles whose pairs are counted first, to learn how often the best sets occur at least.
FIRST_ITEMS = 200


def mine_closed(baskets: DataFrame, min_support, items: str = "items") -> DataFrame:
    """The frequent itemsets of any size that no further item joins without losing support.

    Returns ``(k, items, support, is_maximal)``; a maximal set has no frequent superset.
    ``min_support`` is a count or a function of the number of baskets.

    The search goes from closed set to closed set: a set is extended by one item, and every
    item that all its baskets share joins at once. So two equal baskets of forty items are one
    step and not 2**40 sets. Each closed set is reached from one other only, because an extension
    may add no item before the one that it was made with. Each step counts the items beside every set in
    one aggregation and deals the baskets out to the next sets; nothing is collected per set but
    its own items.
    """
    spark = baskets.sparkSession
    element = baskets.schema[items].dataType
    folded = materialize(fold_baskets(baskets, items=items), "baskets")
    total = int(folded.agg(F.sum("w")).first()[0] or 0)
    if callable(min_support):
        min_support = int(spark.range(1).select(min_support(F.lit(total).cast("bigint"))).first()[0])
    frequent = materialize(item_support(folded, weight="w").where(F.col("support") >= min_support), "frequent")
    cover = trim_baskets(folded, frequent, frequent.count(), min_size=1)
    cover = materialize(cover.select(F.lit(0).cast("bigint").alias("set"), "items", "w"), "cover")
    # A set to be closed: its baskets are in ``cover``; ``parent`` was extended by ``core``.
    sets = spark.range(1).select(
        F.col("id").alias("set"), F.lit(total).cast("bigint").alias("support"),
        F.array().cast(element).alias("parent"), F.lit(None).cast(element.elementType).alias("core"))
    n_sets, found = 1, []
    while n_sets:
        counts = cover.select("set", "w", F.explode("items").alias("item")).groupBy("set", "item").agg(F.sum("w").alias("n"))
        counts = materialize(counts.where(F.col("n") >= min_support).join(sized_broadcast(sets, n_sets), "set"), "counts")
        shared = F.array_sort(F.collect_list(F.when(F.col("n") == F.col("support"), F.col("item"))))
        closed = counts.groupBy("set").agg(
            shared.alias("items"), F.first("support").alias("support"), F.first("parent").alias("parent"),
            F.first("core").alias("core"), F.min(F.col("n") == F.col("support")).alias("is_maximal"))
        before = F.filter("items", lambda x: x < F.col("core"))
        closed = materialize(closed.where(F.col("core").isNull() | (F.size(F.array_except(before, "parent")) == 0)), "closed")
        found.append(closed.where(F.size("items") > 0))
        grown = counts.select("set", "item", "n").join(
            sized_broadcast(closed.select("set", "items", "support", "core"), n_sets), "set")
        grown = grown.where((F.col("n") < F.col("support")) & (F.col("core").isNull() | (F.col("item") > F.col("core"))))
        grown = materialize(grown.select(F.monotonically_increasing_id().alias("next"), "set", "item", "n",
                                         F.col("items").alias("parent")), "grown")
        n_sets = grown.count()
        steps = sized_broadcast(grown.select("next", "set", "item"), n_sets)
        if n_sets:
            cover = materialize(cover.select("set", "items", "w", F.explode("items").alias("item"))
                                .join(steps, ["set", "item"]).select(F.col("next").alias("set"), "items", "w"), "cover")
        sets = grown.select(F.col("next").alias("set"), F.col("n").alias("support"), "parent", F.col("item").alias("core"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.size("items").cast("int").alias("k"), "items", "support", "is_maximal")


def best_itemsets(baskets: DataFrame, n: int, items: str = "items") -> DataFrame:
    """The ``n`` sets of two or more items that most baskets hold, without a minimum support.

    Returns ``(rank, k, items, support)``. Sets with equal support are ranked by fewer items,
    then by the items from left to right.

    The support that a set needs rises with the sets found. The pairs of the most frequent items
    give a first bound, below which no item matters. After each size, the last of the best ``n``
    sets is the next bound: larger sets have to beat it, since they come after smaller ones with
    the same support, and so do all their subsets. Each size therefore starts from fewer than
    ``n`` sets.
    """
    order = [F.desc("support"), F.size("items"), F.col("items")]
    folded = materialize(fold_baskets(baskets, items=items), "baskets")
    single = materialize(item_support(folded, weight="w"), "items")

    def trimmed(frequent: DataFrame, name: str) -> DataFrame:
        return materialize(trim_baskets(folded, frequent, frequent.count()), name)

    def bound(best: DataFrame) -> int:
        """The support of the last of ``n`` sets, or 0 if there are fewer."""
        last = best.agg(F.count(F.lit(1)), F.min("support")).first()
        return last[1] if last[0] == n else 0

    first = trimmed(single.orderBy(F.desc("support"), "item").limit(FIRST_ITEMS), "first")
    least = max(1, bound(pair_support(first, weight="w").orderBy(*order).limit(n)))
    rows = trimmed(single.where(F.col("support") >= least), "trimmed")
    largest = largest_basket(rows)
    best = materialize(pair_support(rows, weight="w", largest=largest).orderBy(*order).limit(n), "best")
    k = 2
    while True:
        level = best.where((F.size("items") == k) & (F.col("support") > bound(best)))
        n_level = level.count()
        if n_level <= k:  # a larger set needs all its k + 1 subsets
            break
        k += 1
        candidates = materialize(generate_candidates(level.select("items"), level_rows=n_level), "candidates")
        more = candidate_support(rows, candidates, k, weight="w", largest=largest)
        best = materialize(best.unionByName(more).orderBy(*order).limit(n), "best")
    rank = F.row_number().over(Window.orderBy(*order))  # over n rows
    return best.select(rank.cast("int").alias("rank"), F.size("items").cast("int").alias("k"), "items", "support")
