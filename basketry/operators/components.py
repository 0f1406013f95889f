"""Connected components of a table of links, by contraction in random order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (64-bit ``a``, ``b``): ``node`` and ``root``, one per component.

    In each round every node joins the neighbour (or itself) that comes first in an order
    drawn anew from a hash, and the joined nodes become one. The number of nodes left shrinks
    by a constant factor on average, whatever the shape of the links, so the rounds are
    logarithmic. Neighbours are reduced by a minimum, never collected.
    """
    both = lambda x: x.select("a", "b").unionByName(x.select(F.col("b").alias("a"), F.col("a").alias("b")))
    steps = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        joins = both(links).groupBy("a").agg(F.min(rank("b")).alias("near")).select(
            F.col("a").alias("node"), F.least("near", rank("a"))["node"].alias("root"))
        joins = materialize(joins, "joins")
        if steps is None:
            steps = joins
        else:
            moved = joins.select(F.col("node").alias("root"), F.col("root").alias("next"))
            steps = materialize(steps.join(moved, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "roots")
        to = lambda c: joins.select(F.col("node").alias(c), F.col("root").alias(f"to_{c}"))
        links = materialize(
            links.join(to("a"), "a").join(to("b"), "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if steps is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return steps
