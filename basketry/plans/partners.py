"""What goes together for a shop or a shopper: article groups, repeat visits, lasting rules, advice.

All of it rests on the articles and pairs that enough day baskets hold. A day basket is the set
of distinct articles of one ``(t_dat, customer_id)``. Rows with a null customer or article are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions import relative_support
from basketry.operators.baskets import build_baskets, expand_subsets, number_groups
from basketry.operators.components import component_roots
from basketry.operators.support import candidate_support, item_support
from basketry.plans.miner import MiningResult, fold_baskets
from basketry.plans.purchases import BASKET_KEY, HISTORY_DIVISOR, day_threshold, mine_day_baskets, purchases
from basketry.session import materialize, sized_broadcast

#: Two articles are linked when they meet in a basket this many times as often as by chance.
MIN_LIFT = 2
#: A customer comes back for an article within this many days.
RETURN_DAYS = 28
#: Rules are learnt from the baskets before this day and tested on those from it on.
TEST_FROM = "2026-06-01"
#: Two articles sell well enough to be compared if chance alone would bring them together this often.
LEAST_EXPECTED = 20
#: Parts over which the partners of an article are dealt out.
PARTNER_PARTS = 16
#: Articles recommended to a customer, at most.
RECOMMENDED = 12
#: Articles of one customer and period that one task pairs with the rest.
ARTICLES_PER_TASK = 1000


def _pairs(result: MiningResult) -> DataFrame:
    """The frequent pairs with the supports of both articles: ``a, b, support, of_a, of_b``."""
    single = result.itemsets.where("k = 1")
    of = lambda c: single.select(F.element_at("items", 1).alias(c), F.col("support").alias(f"of_{c}"))
    pairs = result.itemsets.where("k = 2").select(
        F.element_at("items", 1).alias("a"), F.element_at("items", 2).alias("b"), "support")
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "support", "of_a", "of_b")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair as two rules, ``a -> b`` and ``b -> a``: ``antecedent, consequent, support, n_before``."""
    forth = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "support",
                         F.col("of_a").alias("n_before"))
    back = pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "support",
                        F.col("of_b").alias("n_before"))
    return forth.unionByName(back)


def article_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Articles linked by being bought together more than chance explains, over any number of links.

    For placing articles side by side or selling them as bundles. The comparison with chance is
    made in exact integers: counts are multiplied as decimals, which hold the products of
    64-bit numbers that occur.
    """
    result = mine_day_baskets(purchases(spark, folder), "article_id", day_threshold, max_k=2)
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    together = exact("support") * F.lit(result.n_baskets or 0).cast("decimal(18,0)")
    by_chance = exact("of_a") * exact("of_b")
    links = _pairs(result).where(together >= by_chance * F.lit(MIN_LIFT)).select("a", "b")
    members = materialize(component_roots(materialize(links, "article-links")), "article-groups")
    groups = members.groupBy("root").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, "root").select(F.col("node").alias("article_id"), "group_id", "group_size")


def bought_next(spark: SparkSession, folder: str) -> DataFrame:
    """Which article do customers come back for within four weeks of buying another one?

    The span is cut into periods of as many days. Of a customer's purchases of an article in
    one period only the first and the last day matter: two articles of one period follow each
    other if the first day of one is before the last day of the other, and an article of the
    next period follows if its first day is near enough to the other's last. So each customer
    and period has at most one row per article, and only articles with enough buyers take part.
    """
    rows = purchases(spark, folder).where(F.col("t_dat").isNotNull())
    day = F.datediff("t_dat", F.lit("1970-01-01").cast("date"))
    visits = (
        rows.select("customer_id", "article_id", day.alias("day")).repartition("customer_id")
        .groupBy("customer_id", "article_id", F.floor(F.col("day") / RETURN_DAYS).alias("period"))
        .agg(F.min("day").alias("first"), F.max("day").alias("last")))
    visits = materialize(number_groups(visits, ["customer_id"], "customer"), "visits")
    buyers = visits.groupBy("article_id").agg(F.count_distinct("customer").alias("buyers"))
    lowest = visits.agg(relative_support(F.count_distinct("customer"), HISTORY_DIVISOR)).first()[0]
    buyers = materialize(buyers.where(F.col("buyers") >= lowest), "buyers")
    known = sized_broadcast(buyers.select("article_id"), buyers.count())
    visits = visits.join(known, "article_id", "left_semi")

    # Customers with very many articles in a period are dealt out over several keys.
    period = Window.partitionBy("customer", "period")
    parts = F.ceil(F.count(F.lit(1)).over(period) / ARTICLES_PER_TASK).cast("int")
    later = visits.withColumn("parts", parts).select(
        "customer", F.col("article_id").alias("next_item"), F.col("first").alias("next_first"),
        F.col("last").alias("next_last"), F.col("period").alias("next_period"),
        F.pmod(F.hash("article_id"), "parts").alias("part"), "parts")
    spread = later.select("customer", F.col("next_period"), "parts").distinct()
    before = visits.select("customer", F.col("article_id").alias("first_item"), "first", "last", "period",
                           F.explode(F.array("period", F.col("period") + 1)).alias("next_period"))
    before = before.join(spread, ["customer", "next_period"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    same = F.col("period") == F.col("next_period")
    follows = F.when(same, F.col("first") < F.col("next_last")).otherwise(
        F.col("next_first") - F.col("last") <= RETURN_DAYS)
    pairs = before.join(later.drop("parts"), ["customer", "next_period", "part"]).where(
        follows & (F.col("first_item") != F.col("next_item")))
    counted = pairs.select("customer", "first_item", "next_item").distinct().groupBy("first_item", "next_item").agg(
        F.count(F.lit(1)).alias("support")).where(F.col("support") >= lowest)
    return counted.join(buyers.withColumnRenamed("article_id", "first_item"), "first_item").select(
        "first_item", "next_item", "support", (F.col("support") / F.col("buyers")).alias("confidence"))


def check_rules_later(spark: SparkSession, folder: str) -> DataFrame:
    """Does what was bought together still go together? Rules of older baskets beside newer ones.

    The newer baskets are only searched for the pairs that the older ones gave. ``n_new`` is the
    number of newer baskets with the antecedent; without any, ``new_confidence`` is null.
    """
    rows = purchases(spark, folder)
    start = F.lit(TEST_FROM).cast("date")
    found = materialize(_pairs(mine_day_baskets(rows.where(F.col("t_dat") < start), "article_id", day_threshold, max_k=2)),
                        "old-pairs")
    newer = build_baskets(rows.where(F.col("t_dat") >= start), BASKET_KEY, item="article_id", distinct=True)
    newer = materialize(fold_baskets(newer), "new-baskets")
    again = candidate_support(newer, found.select(F.array("a", "b").alias("items")), 2, weight="w").select(
        F.element_at("items", 1).alias("a"), F.element_at("items", 2).alias("b"), F.col("support").alias("again"))
    again = materialize(again, "new-pairs")
    either = again.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "again").unionByName(
        again.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "again"))
    single = item_support(newer, weight="w").select(F.col("item").alias("antecedent"), F.col("support").alias("n_new"))
    rules = _both_ways(found).join(single, "antecedent", "left").join(either, ["antecedent", "consequent"], "left")
    return rules.select(
        "antecedent", "consequent", (F.col("support") / F.col("n_before")).alias("old_confidence"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        F.when(F.col("n_new") > 0, F.coalesce("again", F.lit(0)) / F.col("n_new")).alias("new_confidence"))


def recommend_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Up to twelve new articles for each customer, from what is bought together with theirs.

    An article's score is the largest confidence of a rule that leads to it from an article the
    customer has. Equal scores are ordered by article. An article that the customer has leads to
    itself too, which marks it as bought. So a customer's articles are brought together once, and
    all that follows from them is found where they are.
    """
    rows = purchases(spark, folder)
    rules = _both_ways(_pairs(mine_day_baskets(rows, "article_id", day_threshold, max_k=2))).select(
        F.col("antecedent").alias("article_id"), "consequent", (F.col("support") / F.col("n_before")).alias("score"))
    rules = materialize(rules, "rules")
    # Rules lead both ways, so every article that can be recommended is an antecedent too.
    itself = rules.select("article_id", F.col("article_id").alias("consequent"), F.lit(0.0).alias("score"),
                          F.lit(True).alias("bought")).distinct()
    steps = materialize(rules.withColumn("bought", F.lit(False)).unionByName(itself), "steps")
    owned = rows.groupBy("customer_id").agg(F.collect_set("article_id").alias("items")).select(
        "customer_id", F.explode("items").alias("article_id"))
    scored = owned.join(sized_broadcast(steps, steps.count()), "article_id").groupBy(
        "customer_id", F.col("consequent").alias("article_id")).agg(
        F.max("score").alias("score"), F.max("bought").alias("bought"))
    new = scored.where(~F.col("bought"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "article_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= RECOMMENDED).select(
        "customer_id", "rank", "article_id", "score")


def seldom_together(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that both sell well but meet in half as many baskets as by chance, or fewer.

    Likely substitutes, which need not be promoted together. Pairs that no basket holds count too,
    so they cannot come from the baskets. Articles are sorted into bands by the binary length of
    their support, and joined only with those bands that can make up the expected support. In the
    baskets each article carries its support, so that only pairs that sell well enough are counted.
    """
    baskets = materialize(fold_baskets(build_baskets(purchases(spark, folder), BASKET_KEY, item="article_id", distinct=True)), "baskets")
    total = int(baskets.agg(F.sum("w")).first()[0] or 0)
    least = LEAST_EXPECTED * total
    single = item_support(baskets, weight="w").withColumn("band", F.length(F.bin("support")))
    single = materialize(single, "single")
    most, highest = single.agg(F.max("support"), F.max("band")).first()
    most, highest = most or 0, highest or 0
    part = F.pmod(F.xxhash64("item"), F.lit(PARTNER_PARTS)).cast("int")
    # Decimals are slow, and needed only if a product can exceed 64 bits.
    whole = "bigint" if 2 * total * total < 2**63 else "decimal(18,0)"
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast(whole)
    expected_enough = lambda product: product >= F.lit(least).cast("decimal(38,0)" if whole != "bigint" else whole)
    # A product of two supports has at most as many binary digits as both together.
    lowest = F.greatest(F.lit(1), F.lit(least.bit_length()) - F.col("band"))
    first = single.where(lowest <= highest).select(
        F.col("item").alias("a"), F.col("support").alias("of_a"), F.explode(F.sequence(lowest, F.lit(highest))).alias("band"))
    first = first.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTNER_PARTS - 1))))
    second = single.select(F.col("item").alias("b"), F.col("support").alias("of_b"), "band", part.alias("part"))
    product = exact("of_a") * exact("of_b")
    pairs = first.join(second, ["band", "part"]).where((F.col("a") < F.col("b")) & expected_enough(product)).select(
        "a", "b", product.alias("product"))

    likely = materialize(single.where(expected_enough(exact("support") * exact(F.lit(most)))).select("item", "support"), "likely")
    entries = baskets.withColumn("basket", F.monotonically_increasing_id()).select("basket", "w", F.explode("items").alias("item"))
    entries = entries.join(sized_broadcast(likely, likely.count()), "item").groupBy("basket").agg(
        F.collect_list(F.struct("item", "support")).alias("items"), F.max("w").alias("w"))
    of = lambda place, name: F.element_at("items", place)[name]
    met = expand_subsets(entries, 2, keep=["w"]).where(expected_enough(exact(of(1, "support")) * exact(of(2, "support"))))
    together = met.groupBy(of(1, "item").alias("a"), of(2, "item").alias("b")).agg(F.sum("w").alias("support"))

    support = F.coalesce("support", F.lit(0)).cast("bigint")
    found = pairs.join(together, ["a", "b"], "left").withColumn("support", support)
    return found.where(exact("support") * exact(F.lit(2 * total)) <= F.col("product")).select(
        F.col("a").alias("article_a"), F.col("b").alias("article_b"), "support",
        (F.col("product").cast("double") / F.lit(float(total))).alias("expected"))
