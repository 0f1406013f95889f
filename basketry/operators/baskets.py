"""Basket-level operators: build baskets from rows, canonicalize, explode, expand subsets.

A basket is a row with an ``items`` array. Baskets built from a purchase log keep repeats
(a second unit is a second element); mining works on the *canonical* form, the distinct
items in ascending order, which :func:`dedupe_baskets` produces without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions import canonical


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def build_baskets(rows: DataFrame, keys: Sequence[str], item: str = "item", items: str = "items",
                  distinct: bool = False) -> DataFrame:
    """One row per basket key with its items in ascending order.

    Rows with a null key or item are dropped. With ``distinct=True`` the list is canonical
    and the partial aggregate already removes repeats on the map side, before the shuffle.

    With ``distinct=False`` every row counts, so an item bought twice appears twice. The
    rows are first counted per ``(key, item)``, a shuffle that spreads even a basket holding
    a large share of all rows over many tasks by item; only the distinct ``(item, count)``
    pairs of a basket then meet in one task, and the repeats are rebuilt in the final
    projection.
    """
    keys = _cols(keys)
    cond = F.col(item).isNotNull()
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    kept = rows.where(cond)
    if distinct:
        return kept.groupBy(*keys).agg(F.array_sort(F.collect_set(item)).alias(items))
    counted = kept.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_n"))
    pairs = counted.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(item, "_n"))).alias("_c"))
    repeated = F.flatten(F.transform("_c", lambda p: F.array_repeat(p[item], p["_n"].cast("int"))))
    return pairs.select(*keys, repeated.alias(items))


def number_groups(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a whole number ``name`` for each combination of ``keys``, in place of these.

    For keys that are long texts: what follows then moves eight bytes a row instead. Rows that
    are already dealt out by ``keys`` are not moved. The numbers differ from run to run, so the
    result has to be written before it is used twice.
    """
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    return numbered.withColumn(name, F.min("_row").over(Window.partitionBy(*keys))).drop("_row", *keys)


def dedupe_baskets(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Per-basket DISTINCT in ascending order; a row-local step with no shuffle."""
    return baskets.withColumn(items, canonical(F.col(items)))


def sort_basket_items(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Items in ascending numeric order, repeats kept."""
    return baskets.withColumn(items, F.array_sort(F.col(items)))


def explode_items(baskets: DataFrame, keep: Sequence[str], items: str = "items",
                  pos: str = "pos", item: str = "item") -> DataFrame:
    """One row per item occurrence, with its 1-based position in the basket."""
    exploded = baskets.select(*_cols(keep), F.posexplode(items).alias("_p", item))
    return exploded.select(*_cols(keep), (F.col("_p") + 1).cast("int").alias(pos), item)


def filter_basket_size(baskets: DataFrame, k: int, items: str = "items") -> DataFrame:
    """Baskets with at least ``k`` items, repeats counted."""
    return baskets.where(F.size(items) >= k)


def _empty_like(items: Column, element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


#: Baskets with more distinct items than this are spread over tasks by their first
#: picked item before the rest of each subset is expanded, so that the subsets of one
#: very large basket are not all produced by one task.
SPREAD_SUBSETS_ABOVE = 200


def expand_subsets(baskets: DataFrame, k: int, keep: Sequence[str] = (), items: str = "items",
                   out: str = "items") -> DataFrame:
    """One row per basket and ``k``-subset of its distinct items, each subset ascending.

    The subsets are built by ``k`` chained ``posexplode`` steps, each over the part of the
    basket after the previous pick, so no row ever holds the whole list of subsets and a
    basket's subsets stream through the task instead of sitting in memory. Baskets are
    expanded in full; none is cut short. Baskets with more than
    :data:`SPREAD_SUBSETS_ABOVE` items are spread over tasks after the first pick.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keep = _cols(keep)
    element = baskets.schema[items].dataType.elementType
    rows = baskets.select(*keep, canonical(F.col(items)).alias("_rest"))
    rows = rows.where(F.size("_rest") >= k).withColumn("_pick", _empty_like(F.col("_rest"), element))
    partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def expand(part: DataFrame, spread: bool) -> DataFrame:
        for step in range(1, k + 1):
            part = _pick_next(part, keep, remaining_after=k - step)
            if spread and step == 1 and k > 1:
                part = part.repartition(partitions, *keep, "_pick")
        return part

    # Both branches read the same input; an input exchange is shared by the two.
    small = expand(rows.where(F.size("_rest") <= SPREAD_SUBSETS_ABOVE), spread=False)
    large = expand(rows.where(F.size("_rest") > SPREAD_SUBSETS_ABOVE), spread=True)
    return small.unionByName(large).select(*keep, F.col("_pick").alias(out))


def _pick_next(rows: DataFrame, keep: list[str], remaining_after: int) -> DataFrame:
    """Append one more item to ``_pick``, leaving at least ``remaining_after`` items to pick."""
    choices = F.slice("_rest", 1, F.greatest(F.size("_rest") - remaining_after, F.lit(0)))
    rows = rows.select(*keep, "_pick", "_rest", F.posexplode(choices).alias("_p", "_x"))
    rest = F.slice("_rest", F.col("_p") + 2, F.size("_rest") - F.col("_p") - 1)
    return rows.select(*keep, F.concat("_pick", F.array("_x")).alias("_pick"), rest.alias("_rest"))


def basket_pairs(baskets: DataFrame, keep: Sequence[str], items: str = "items") -> DataFrame:
    """Every unordered pair of different items of each basket, as ``[a, b]`` with ``a < b``."""
    return expand_subsets(baskets, 2, keep=keep, items=items)


def with_ordinal(df: DataFrame, sort_key: Column, name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in ascending ``sort_key`` order (keys unique).

    A global row number would funnel every row through one task. Instead the rows are
    range-partitioned on the key, each partition's size is counted (one small row per
    partition), and a row's rank is the size of all earlier partitions plus its row number
    inside its own partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_key", sort_key).repartitionByRange(n, "_key").withColumn(
        "_part", F.spark_partition_id()
    )
    from basketry.session import materialize

    ranged = materialize(ranged, "ranked")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_part").orderBy("_key")
    ranked = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return ranked.drop("_key", "_part", "_offset")


def day_customer_key(day: str = "t_dat", customer: str = "customer_id") -> Column:
    """The text key ``YYYY-MM-DD,customer`` by which prepared baskets are ordered."""
    return F.concat(F.date_format(F.col(day), "yyyy-MM-dd"), F.lit(","), F.col(customer))


def order_baskets(baskets: DataFrame, sort_key: Column, name: str = "ordinal") -> DataFrame:
    """Baskets with their rank in ascending text-key order (range-partitioned, not one task)."""
    return with_ordinal(baskets, sort_key, name=name)
