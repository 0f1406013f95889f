"""What is bought together, in few rows: closed sets, the most frequent sets, and mixed levels.

A day basket is the set of distinct articles of one ``(t_dat, customer_id)``. Rows with a null
customer or article are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets
from basketry.operators.closed import best_itemsets, mine_closed
from basketry.plans.miner import mine_itemsets
from basketry.plans.purchases import BASKET_KEY, day_threshold, purchases
from basketry.session import materialize, sized_broadcast
from basketry.sources.tables import read_table

#: Sets in the list of those bought together most often.
BEST_SETS = 500


def _day_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id", distinct=True)


def closed_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The sets of any size bought together from which the support of every other set follows.

    The support of a frequent set is the largest one among the returned sets that contain it.
    """
    return mine_closed(_day_baskets(spark, folder), day_threshold)


def top_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 sets of articles most often bought together, for want of a good minimum support."""
    return best_itemsets(_day_baskets(spark, folder), BEST_SETS)


def catalogue_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """What is bought together across catalogue levels, such as an article with a department.

    Every article puts itself (A and its number), its product (P) and its department (D) into the
    basket. Items of one catalogue row always come together, so no set holds two of them.
    """
    articles = read_table(spark, folder, "articles")
    levels = [F.concat(F.lit(letter), F.col(column).cast("string")) for letter, column in
              (("A", "article_id"), ("P", "product_code"), ("D", "department_no"))]
    items = articles.select("article_id", F.array_sort(F.array_compact(F.array(*levels))).alias("levels"))
    items = materialize(items, "catalogue")
    rows = purchases(spark, folder).join(sized_broadcast(items, items.count()), "article_id")
    baskets = build_baskets(rows.select(*BASKET_KEY, F.explode("levels").alias("item")), BASKET_KEY, distinct=True)
    pair = lambda a, b: F.array(F.element_at("levels", a), F.element_at("levels", b))
    pairs = F.when(F.size("levels") == 3, F.array(pair(1, 2), pair(1, 3), pair(2, 3))).otherwise(F.array(pair(1, 2)))
    related = materialize(items.select(F.explode(pairs).alias("items")).distinct(), "related")
    return mine_itemsets(baskets, day_threshold, max_k=3, apart=related).itemsets.select("k", "items", "support")
