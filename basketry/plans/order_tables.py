"""Mining jobs over the order tables ``lineitem``, ``orders`` and ``part``.

Three basket definitions: brands or parts that one customer orders on one calendar day, and
skewed item codes per order. Line items are joined to their order and part by equi-joins
that Catalyst plans as broadcast or sort-merge joins from the table sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import digits_only
from basketry.plans.miner import mine_itemsets
from basketry.sources.tables import read_table

#: Brand threshold: floor((35 N + 9999) / 10000), i.e. ceil(0.35% of N).
BRAND_PER_10000 = 35
#: Skewed-code threshold: floor((25 N + 999) / 1000), i.e. ceil(2.5% of N).
ZIPF_PER_1000 = 25
#: Number of item codes of the skewed workload: floor(200 / (partkey mod 200 + 1)).
ZIPF_CODES = 200


def _ceil_share(n: Column, per: int, scale: int) -> Column:
    return F.call_function("div", n * F.lit(per) + F.lit(scale - 1), F.lit(scale).cast("bigint"))


def brand_threshold(n: Column) -> Column:
    return _ceil_share(n, BRAND_PER_10000, 10000)


def zipf_threshold(n: Column) -> Column:
    return _ceil_share(n, ZIPF_PER_1000, 1000)


def _order_lines(spark: SparkSession, folder: str) -> DataFrame:
    lineitem = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    joined = lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey)
    joined = joined.where(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())
    return joined.select("l_partkey", "o_custkey", F.to_date("o_orderdate").alias("day"))


def brand_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct brand numbers (``Brand#13`` gives 13) per customer and order day."""
    part = read_table(spark, folder, "part").select("p_partkey", "p_brand")
    number = F.expr("substring(p_brand, 7)")
    part = part.where(digits_only(number)).select("p_partkey", number.try_cast("bigint").alias("item"))
    part = part.where(F.col("item").isNotNull())
    rows = _order_lines(spark, folder).join(part, F.col("l_partkey") == F.col("p_partkey"))
    return rows.groupBy("day", "o_custkey").agg(F.collect_set("item").alias("items"))


def brand_pairs_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of brands one customer buys on one day, at ceil(0.35% of the baskets)."""
    result = mine_itemsets(brand_baskets(spark, folder), brand_threshold, max_k=2)
    return result.itemsets.where(F.col("k") == 2).select("items", "support")


def brand_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three brands bought by one customer on one day."""
    result = mine_itemsets(brand_baskets(spark, folder), brand_threshold, max_k=3)
    return result.itemsets.select("k", "items", "support")


def part_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three parts bought by one customer on one day, in at least 2 baskets."""
    rows = _order_lines(spark, folder).where(F.col("l_partkey").isNotNull())
    baskets = rows.groupBy("day", "o_custkey").agg(F.collect_set("l_partkey").alias("items"))
    result = mine_itemsets(baskets, 2, max_k=3)
    return result.itemsets.select("k", "items", "support")


def zipf_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to four skewed item codes per order, at ceil(2.5% of the orders)."""
    lineitem = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    rows = lineitem.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull() & (F.col("l_partkey") >= 0))
    code = F.call_function("div", F.lit(ZIPF_CODES).cast("bigint"), F.pmod("l_partkey", F.lit(ZIPF_CODES)) + 1)
    baskets = rows.groupBy("l_orderkey").agg(F.collect_set(code.cast("bigint")).alias("items"))
    result = mine_itemsets(baskets, zipf_threshold, max_k=4)
    return result.itemsets.select("k", "items", "support")
