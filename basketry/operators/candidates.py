"""Candidate generation (Apriori-gen) as joins: split, index, join on prefixes, prune.

An itemset table has ``items`` arrays of one size, plus optional grouping columns ``by``
(a run, a segment) that keep groups apart. Itemsets are lists as stored; the miner keeps
them ascending and distinct, which makes the prefix join complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize, sized_broadcast


def split_prefix(itemsets: DataFrame, items: str = "items", prefix: str = "prefix", last: str = "last") -> DataFrame:
    """Add ``prefix`` (all but the last item) and ``last``; level one has an empty prefix."""
    return itemsets.withColumn(prefix, F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0)))).withColumn(
        last, F.element_at(items, -1)
    )


def group_by_prefix(itemsets: DataFrame, by: Sequence[str] = (), items: str = "items") -> DataFrame:
    """One row per ``by`` group and prefix with the distinct last items, ascending.

    The list under one prefix is bounded by the number of distinct items, not by the data.
    """
    split = split_prefix(itemsets.select(*by, items), items)
    return split.groupBy(*by, "prefix").agg(F.array_sort(F.collect_set("last")).alias("lasts"))


def join_prefixes(level: DataFrame, by: Sequence[str] = (), items: str = "items") -> DataFrame:
    """Self-join a level on its prefix: ``prefix + [last(a), last(b)]`` for ``last(a) < last(b)``.

    An equi-join on ``by`` and the prefix array with a theta condition on the last items. A
    popular prefix makes this quadratic in its number of last items, which is the size of
    the output; adaptive execution splits such a skewed join key across tasks.
    """
    by = list(by)
    base = split_prefix(level.select(*by, items).distinct(), items)
    a = base.select(*by, "prefix", F.col("last").alias("_a"))
    b = base.select(*by, "prefix", F.col("last").alias("_b"))
    joined = a.join(b, on=[*by, "prefix"]).where(F.col("_a") < F.col("_b"))
    return joined.select(*by, F.concat("prefix", F.array("_a", "_b")).alias(items))


def prune_candidates(candidates: DataFrame, level: DataFrame, by: Sequence[str] = (), items: str = "items",
                     check: str = "all", level_rows: int | None = None) -> DataFrame:
    """Keep the candidates all of whose one-smaller subsets are in ``level`` (a division).

    ``check='all'`` tests every position, as arbitrary candidates need; ``check='prefix'``
    tests only the first ``k - 2`` positions, which is enough right after
    :func:`join_prefixes`, whose two parents are the subsets without one of the last two
    items. Done as two anti joins: subsets missing from the level, then candidates with a
    missing subset. Works for tables that mix candidate sizes.
    """
    by = list(by)
    size = F.size(items)
    last_drop = size - 1 if check == "all" else size - 3
    drops = F.when(last_drop >= 0, F.sequence(F.lit(0), last_drop)).otherwise(F.array().cast("array<int>"))
    subsets = candidates.select(*by, items, F.explode(drops).alias("_d")).select(
        *by, items, F.filter(items, lambda x, i: i != F.col("_d")).alias("_sub")
    )
    known = level.select(*by, F.col(items).alias("_sub"))
    if level_rows is not None:
        known = sized_broadcast(known, level_rows)
    missing = subsets.join(known, on=[*by, "_sub"], how="left_anti").select(*by, items)
    return candidates.join(missing, on=[*by, items], how="left_anti")


def generate_candidates(level: DataFrame, by: Sequence[str] = (), items: str = "items",
                        level_rows: int | None = None) -> DataFrame:
    """Apriori-gen: the (k+1)-sets all of whose k-subsets are in ``level``. Supports are ignored."""
    joined = materialize(join_prefixes(level, by, items), "joined")
    return prune_candidates(joined, level.select(*by, items).distinct(), by, items, check="prefix",
                            level_rows=level_rows)
