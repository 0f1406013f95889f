"""Jobs over the purchase log: baskets per customer and day, and what is bought together.

Rows with a null ``customer_id`` or ``article_id`` are ignored throughout. A basket is the
set of rows of one ``(t_dat, customer_id)``; for mining, its distinct articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import relative_support
from basketry.operators.baskets import build_baskets, day_customer_key, expand_subsets, order_baskets
from basketry.plans.miner import MiningResult, mine_itemsets
from basketry.plans.prepared import write_mining_folders
from basketry.session import BROADCAST_ROW_LIMIT, materialize, scratch_path, sized_broadcast
from basketry.sources.basket_text import day_customer_id, read_basket_folder, write_basket_folder
from basketry.sources.tables import read_table, require_new_folder

BASKET_KEY = ["t_dat", "customer_id"]
#: Relative threshold of the day-basket reports: ceil(N / 1000), at least 2.
DAY_BASKET_DIVISOR = 1000
#: Relative threshold of the per-segment reports (month, age band): ceil(N / 500), at least 2.
SEGMENT_DIVISOR = 500
#: Relative threshold over whole customer histories: ceil(N / 200), at least 2.
HISTORY_DIVISOR = 200
#: Loading time from which purchase rows count as arriving after the basket table was built.
LATE_CUTOFF = "2026-06-01 00:00:00"
#: Age bands of the member register: (label, lowest age, highest age); ages are 16 to 99.
AGE_BANDS = [("16-24", 16, 24), ("25-34", 25, 34), ("35-49", 35, 49), ("50+", 50, None)]
UNKNOWN_BAND = "unknown"


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase rows that can belong to a basket (customer and article known)."""
    log = read_table(spark, folder, "purchases")
    return log.where(F.col("customer_id").isNotNull() & F.col("article_id").isNotNull())


def day_threshold(n: Column) -> Column:
    return relative_support(n, DAY_BASKET_DIVISOR)


def purchase_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (t_dat, customer_id): every article ascending, repeats kept, and their number."""
    baskets = build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id")
    return baskets.withColumn("n_items", F.size("items").cast("int"))


def prepare_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Build the day baskets and write them as id-less text lines into a new folder."""
    baskets = materialize(purchase_baskets(spark, folder), "day-baskets")
    write_basket_folder(baskets, scratch_path(spark, "prepared"))
    return baskets


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of different articles of each day basket, ``[a, b]`` with ``a < b``."""
    baskets = build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id", distinct=True)
    return expand_subsets(baskets, 2, keep=BASKET_KEY)


def ordered_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Day baskets ranked by the text key ``YYYY-MM-DD,customer``; lines written in that order."""
    baskets = build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id")
    key = day_customer_key()
    ranked = order_baskets(baskets, key)
    write_basket_folder(ranked, scratch_path(spark, "ordered"), ordered_by=F.col("ordinal"))
    return ranked.select("ordinal", "t_dat", "customer_id", "items")


def customer_history_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket per customer over the whole span, with row and day counts.

    The article set is built by ``collect_set``, whose partial aggregate removes repeats
    before the shuffle, so a heavy buyer's row holds at most the catalogue, not their rows.
    """
    rows = purchases(spark, folder)
    return rows.groupBy("customer_id").agg(
        F.array_sort(F.collect_set("article_id")).alias("items"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("t_dat").alias("n_days"),
    )


def customer_history_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of one or two articles held by at least max(2, ceil(N / 200)) customer histories."""
    baskets = build_baskets(purchases(spark, folder), ["customer_id"], item="article_id", distinct=True)
    result = mine_itemsets(baskets, lambda n: relative_support(n, HISTORY_DIVISOR), max_k=2)
    return result.itemsets.select("k", "items", "support")


def write_basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the day baskets as ``YYYY-MM-DD_customer,item,...`` lines into a new folder.

    Returns the lines read back from the written folder.
    """
    baskets = build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id")
    path = scratch_path(spark, "basket-lines")
    write_basket_folder(baskets, path, id_col=day_customer_id())
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_prepared_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the baskets as id-less lines, then read them back with the id-less layout."""
    baskets = build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id")
    path = scratch_path(spark, "prepared")
    write_basket_folder(baskets, path)
    back = read_basket_folder(spark, path, has_id=False)
    return back.select("items", F.size("items").cast("int").alias("n"))


def changed_baskets(table: DataFrame, late_rows: DataFrame, keys: list[str], item: str) -> DataFrame:
    """The baskets of a table ``(keys..., items)`` that gain rows, as they are afterwards.

    Returns ``(keys..., items, is_new, n_late)``; ``n_late`` is the number of rows gained. Only
    baskets with late rows are looked up in the table.
    """
    late = build_baskets(late_rows, keys, item=item, items="_late").withColumn("n_late", F.size("_late"))
    joined = late.join(table.withColumnRenamed("items", "_old"), on=keys, how="left")
    return joined.select(
        *keys,
        F.array_sort(F.concat(F.coalesce("_old", F.array().cast(late.schema["_late"].dataType)), "_late")).alias("items"),
        F.col("_old").isNull().alias("is_new"),
        F.col("n_late").cast("bigint").alias("n_late"),
    )


def write_days(baskets: DataFrame, path: str, version: int = 0) -> None:
    """Add day baskets to the table at ``path`` as the given version of their days.

    Nothing is overwritten: an existing version is an error. Rows are rebalanced by day first,
    so small days share a task and a large one is split.
    """
    rows = baskets.select(*BASKET_KEY, "items").hint("rebalance", "t_dat")
    rows.write.partitionBy("t_dat").parquet(f"{path}/version={version}")


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The basket table at ``path``: every day in its latest version, which ``version`` names."""
    table = spark.read.schema("customer_id string, items array<bigint>, version int, t_dat date").parquet(path)
    latest = table.groupBy("t_dat").agg(F.max("version").alias("version"))
    return table.join(F.broadcast(latest), ["t_dat", "version"])  # one row per day


def merge_into_days(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Upsert purchase rows into the basket table at ``path``; returns the baskets changed.

    Only the days that gain rows are rewritten, as a new version.
    """
    table = read_days(spark, path)
    version = table.agg(F.max("version")).first()[0]
    changed = materialize(changed_baskets(table.drop("version"), rows, BASKET_KEY, "article_id"), "changed-baskets")
    days = F.broadcast(changed.select("t_dat").distinct())
    rest = table.join(days, "t_dat", "left_semi").join(changed, BASKET_KEY, "left_anti")
    merged = rest.select(*BASKET_KEY, "items").unionByName(changed.select(*BASKET_KEY, "items"))
    write_days(merged, path, 0 if version is None else version + 1)
    return changed


def merge_late_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Build the basket table from rows loaded before the cutoff, then merge the later rows.

    The table is written below the checkpoint folder; the baskets the merge inserted or
    changed are returned.
    """
    rows = purchases(spark, folder)
    cutoff = F.to_timestamp(F.lit(LATE_CUTOFF))
    path = scratch_path(spark, "basket-table")
    write_days(build_baskets(rows.where(F.col("ingested_at") < cutoff), BASKET_KEY, item="article_id"), path)
    return merge_into_days(spark, path, rows.where(F.col("ingested_at") >= cutoff))


def mine_day_baskets(rows: DataFrame, item: str, min_support, max_k: int | None, by: list[str] | None = None) -> MiningResult:
    """Mine the distinct items of each (by..., t_dat, customer_id) basket."""
    by = by or []
    baskets = build_baskets(rows, [*by, *BASKET_KEY], item=item, distinct=True)
    return mine_itemsets(baskets.select(*by, "items"), min_support, max_k=max_k, by=by)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three articles bought together on one day in at least max(2, ceil(N/1000)) baskets.

    Writes one text folder per level, K1 to K3, into a new output folder.
    """
    out = scratch_path(spark, "bought-together")
    require_new_folder(spark, out)
    result = mine_day_baskets(purchases(spark, folder), "article_id", day_threshold, max_k=3)
    write_mining_folders(result, out)
    return result.itemsets.select("k", "items", "support")


def frequent_article_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of articles bought together on one day in at least max(2, ceil(N/1000)) baskets."""
    result = mine_day_baskets(purchases(spark, folder), "article_id", day_threshold, max_k=2)
    return result.itemsets.where(F.col("k") == 2).select("items", "support")


def bought_together_report(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent article pairs with catalogue names and the share of baskets holding them."""
    result = mine_day_baskets(purchases(spark, folder), "article_id", day_threshold, max_k=2)
    pairs = result.itemsets.where(F.col("k") == 2).select(
        F.element_at("items", 1).alias("item_a"), F.element_at("items", 2).alias("item_b"), "support"
    )
    names = catalogue(spark, folder, "prod_name")
    name_a = names.select(F.col("article_id").alias("item_a"), F.col("prod_name").alias("name_a"))
    name_b = names.select(F.col("article_id").alias("item_b"), F.col("prod_name").alias("name_b"))
    report = pairs.join(name_a, "item_a", "left").join(name_b, "item_b", "left")
    share = (F.col("support").cast("double") / F.lit(float(result.n_baskets or 0)))
    return report.select("item_a", "item_b", "name_a", "name_b", "support", share.alias("share"))


def catalogue(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``articles`` projected to ``article_id`` and ``columns``, broadcast when it is small.

    The catalogue has one row per article; its row count is checked before a broadcast.
    """
    articles = read_table(spark, folder, "articles").select("article_id", *columns)
    return sized_broadcast(articles, articles.count(), BROADCAST_ROW_LIMIT)


def _mine_attribute(spark: SparkSession, folder: str, attribute: str, item_type: str | None = None) -> DataFrame:
    rows = purchases(spark, folder).join(catalogue(spark, folder, attribute), "article_id")
    rows = rows.where(F.col(attribute).isNotNull())
    item = F.col(attribute).cast(item_type) if item_type else F.col(attribute)
    rows = rows.withColumn("_item", item)
    result = mine_day_baskets(rows, "_item", day_threshold, max_k=3)
    return result.itemsets.select("k", "items", "support")


def product_code_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine at product level: the variants of one product are one item."""
    return _mine_attribute(spark, folder, "product_code", "bigint")


def product_type_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine product types (exact text) bought together on one day."""
    return _mine_attribute(spark, folder, "product_type_name")


def department_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the departments shopped together by one customer on one day."""
    return _mine_attribute(spark, folder, "department_no", "bigint")


def channel_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine store and online baskets separately, each channel with its own threshold."""
    rows = purchases(spark, folder).where(F.col("sales_channel_id").isNotNull())
    result = mine_day_baskets(rows, "article_id", day_threshold, max_k=3, by=["sales_channel_id"])
    return result.itemsets.select("sales_channel_id", "k", "items", "support")


def monthly_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent items and pairs of each calendar month, at max(2, ceil(N_m / 500))."""
    rows = purchases(spark, folder).withColumn("month", F.trunc("t_dat", "month"))
    result = mine_day_baskets(rows, "article_id", lambda n: relative_support(n, SEGMENT_DIVISOR), max_k=2, by=["month"])
    return result.itemsets.select("month", "k", "items", "support")


def age_band(age: Column) -> Column:
    """The age band label of an age; null ages are 'unknown'."""
    expr = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for label, low, high in AGE_BANDS:
        cond = age >= low if high is None else (age >= low) & (age <= high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_BAND))


def age_band_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the day baskets of each customer age band separately (sets of one or two).

    The band comes from a left join with the member register on the customer; buyers who
    are not members fall in 'unknown'.
    """
    members = read_table(spark, folder, "members").select("customer_id", "age")
    rows = purchases(spark, folder).join(members, "customer_id", "left").withColumn("band", age_band(F.col("age")))
    result = mine_day_baskets(rows, "article_id", lambda n: relative_support(n, SEGMENT_DIVISOR), max_k=2, by=["band"])
    return result.itemsets.select("band", "k", "items", "support")
