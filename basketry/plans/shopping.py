"""Reports on how customers shop: basket sizes, weekly baskets, rules, groups and repeat visits.

A day basket is the set of distinct articles of one ``(t_dat, customer_id)``. Rows with a null
customer or article are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets
from basketry.plans.miner import mine_itemsets
from basketry.plans.purchases import BASKET_KEY, day_threshold, mine_day_baskets, purchases

#: Names of the basket size bands with their largest number of articles.
SIZE_BANDS = [("1", 1), ("2", 2), ("3-5", 5), ("6-10", 10), ("11-40", 40)]
LARGEST_BAND = "over 40"


def basket_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and size band: the baskets, the article triples they hold, and the largest basket.

    Shows which itemset size is affordable and which buyers dominate the expansion of subsets.
    Rows are made distinct first, which spreads a very large basket over tasks by article.
    """
    rows = purchases(spark, folder).select(*BASKET_KEY, "article_id").distinct()
    sizes = rows.groupBy(*BASKET_KEY).agg(F.count(F.lit(1)).alias("n"))
    band = F.coalesce(*[F.when(F.col("n") <= most, F.lit(name)) for name, most in SIZE_BANDS], F.lit(LARGEST_BAND))
    return sizes.groupBy("t_dat", band.alias("size_band")).agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.sum(F.expr("n * (n - 1) * (n - 2) div 6")).cast("bigint").alias("n_triples"),
        F.max("n").cast("int").alias("max_size"),
        F.min_by("customer_id", F.struct(-F.col("n"), "customer_id")).alias("top_customer_id"),
    )


def weekly_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three articles that customers buy within one week, Monday to Sunday.

    Finds what belongs together for shoppers who split one purchase over several visits.
    """
    rows = purchases(spark, folder).withColumn("week", F.trunc("t_dat", "week"))
    baskets = build_baskets(rows, ["week", "customer_id"], item="article_id", distinct=True)
    return mine_itemsets(baskets, day_threshold, max_k=3).itemsets.select("k", "items", "support")


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules from the frequent sets of two or three articles: who buys the rest also buys one of them.

    ``confidence`` is the share of baskets with the antecedent that hold the consequent too,
    ``lift`` is how much more often that is than by chance. Every subset of a frequent set is
    frequent, so the supports needed are all among the mined sets.
    """
    result = mine_day_baskets(purchases(spark, folder), "article_id", day_threshold, max_k=3)
    sets = result.itemsets
    rules = sets.where("k >= 2").select("items", "support", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    of_antecedent = sets.where("k <= 2").select(F.col("items").alias("antecedent"), F.col("support").alias("n_before"))
    of_consequent = sets.where("k = 1").select(F.element_at("items", 1).alias("consequent"), F.col("support").alias("n_after"))
    confidence = F.col("support") / F.col("n_before")
    return rules.join(of_antecedent, "antecedent").join(of_consequent, "consequent").select(
        "antecedent", "consequent", "support", confidence.alias("confidence"),
        (confidence * F.lit(float(result.n_baskets or 0)) / F.col("n_after")).alias("lift"))
