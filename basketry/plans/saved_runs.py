"""Jobs over the saved result folders of earlier mining runs.

Saved levels are the lines of ``part-*`` files in ``<run>/K<k>`` (``items...,support``) and
``<run>/C<k>`` (``items...``) folders. Runs are independent: every operator carries
``run_id`` as a grouping column, so all runs are handled by the same joins at once.
Supports of saved sets are recounted against the prepared baskets; a set shared by many
runs is counted once and the count is joined back to each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import canonical, digits_only, item_line, relative_support, tokens
from basketry.operators.baskets import expand_subsets
from basketry.operators.candidates import generate_candidates, group_by_prefix, join_prefixes, prune_candidates, split_prefix
from basketry.operators.support import candidate_support, contained_candidates
from basketry.plans.miner import fold_baskets
from basketry.plans.prepared import LEVEL_REPORT_DIVISOR, ORIGINAL_MIN_SUPPORT, prepared_baskets
from basketry.session import materialize, scratch_path
from basketry.sources import result_text
from basketry.sources.result_text import level_lines, write_run_tree
from basketry.sources.tables import read_table

#: Size up to which a stopped run is resumed.
RESUME_MAX_K = 4
RUN = ["run_id"]


def result_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_lines")


def read_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved itemset line with its run, level and support."""
    return result_text.read_itemsets(result_lines(spark, folder))


def read_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved candidate line with its run and level."""
    return result_text.read_candidates(result_lines(spark, folder))


def filter_saved_support(spark: SparkSession, folder: str, min_support: int = ORIGINAL_MIN_SUPPORT) -> DataFrame:
    """Saved itemset lines whose support reaches ``min_support`` (inclusive)."""
    return read_itemsets(spark, folder).where(F.col("support") >= F.lit(min_support))


def split_saved_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved itemset line split into prefix and last item."""
    split = split_prefix(read_itemsets(spark, folder))
    return split.select("path", "line_no", "run_id", "k", "prefix", "last")


def saved_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct saved itemsets ``(run_id, k, items)`` of every run and level."""
    return read_itemsets(spark, folder).select("run_id", "k", "items").distinct()


def group_saved_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """For every run, level and prefix, the sorted distinct last items that follow it."""
    return group_by_prefix(saved_sets(spark, folder), by=["run_id", "k"])


def join_saved_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix join of every saved level of every run (supports ignored)."""
    joined = join_prefixes(saved_sets(spark, folder), by=["run_id", "k"])
    return joined.select("run_id", (F.col("k") + 1).cast("int").alias("k"), "items")


def prune_saved_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Saved candidates of level k >= 2 all of whose (k-1)-subsets are in the run's K<k-1>."""
    cands = result_text.candidate_sets(result_lines(spark, folder)).where(F.col("k") >= 2)
    cands = cands.where(F.size("items") == F.col("k")).distinct()
    level = saved_sets(spark, folder).select("run_id", (F.col("k") + 1).alias("k"), "items")
    return prune_candidates(cands, level, by=["run_id", "k"], check="all")


def top_saved_level(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's highest saved level: ``(run_id, k, items)`` with ``k`` = its largest K folder."""
    sets = saved_sets(spark, folder)
    folders = result_text.level_folders(result_lines(spark, folder)).where("kind = 'K'")
    top = folders.groupBy("run_id").agg(F.max("k").alias("_top"))  # also a level that came out empty
    return sets.join(top, "run_id").where(F.col("k") == F.col("_top")).drop("_top")


def generate_saved_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """From each run's highest saved level j, the (j+1)-sets whose j-subsets are all saved.

    The candidates are written as folder ``C<j+1>`` of each run.
    """
    top = top_saved_level(spark, folder)
    cands = generate_candidates(top.select("run_id", "k", "items"), by=["run_id", "k"])
    cands = materialize(cands.select("run_id", (F.col("k") + 1).cast("int").alias("k"), "items"), "generated")
    write_run_tree(cands, scratch_path(spark, "generated"), "C", with_support=False)
    return cands


def generate_pairs_from_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of distinct saved level-one items of each run.

    A run's items are one list, no longer than the catalogue, whose pairs are spread over tasks.
    """
    singles = saved_sets(spark, folder).where(F.col("k") == 1)
    items = singles.groupBy("run_id").agg(F.collect_set(F.element_at("items", 1)).alias("items"))
    return expand_subsets(items, 2, keep=RUN)


def folded_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared baskets, canonical and folded (``items, w``), written once for reuse."""
    return materialize(fold_baskets(prepared_baskets(spark, folder).select("items")), "prepared")


def sets_in_baskets(baskets: DataFrame, sets: DataFrame, carry: list[str]) -> DataFrame:
    """``(carry..., items)``: one row per basket and distinct canonical set of ``sets`` it contains.

    Sets are grouped by size, one containment join per size (a handful of sizes); each
    distinct set is matched once whatever number of runs holds it.
    """
    distinct_sets = materialize(sets.select(canonical(F.col("items")).alias("items")).distinct(), "sets")
    sizes = sorted(r[0] for r in distinct_sets.select(F.size("items")).distinct().collect() if r[0] > 0)
    found = None
    for k in sizes:
        of_size = distinct_sets.where(F.size("items") == k)
        part = contained_candidates(baskets, of_size, k, carry=carry, n_candidates=of_size.count())
        found = part if found is None else found.unionByName(part)
    if found is None:
        return baskets.select(*carry, "items").where(F.lit(False))
    return found


def support_of_sets(folded: DataFrame, sets: DataFrame) -> DataFrame:
    """``(items, support)`` for the distinct canonical ``items`` of ``sets`` found in any basket."""
    hits = sets_in_baskets(folded, sets, carry=["w"])
    return hits.groupBy("items").agg(F.sum("w").cast("bigint").alias("support"))


def _prepared_threshold(spark: SparkSession, folder: str, folded: DataFrame) -> int:
    n = folded.agg(F.sum("w")).first()[0] or 0
    return int(spark.range(1).select(relative_support(F.lit(n).cast("bigint"), LEVEL_REPORT_DIVISOR)).first()[0])


def saved_candidate_sets(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The distinct candidate sets of each run's ``C<k>`` folder, ``(run_id, items)``."""
    cands = result_text.candidate_sets(result_lines(spark, folder)).where(F.col("k") == k)
    return cands.select("run_id", "items").where(F.size("items") > 0).distinct()


def saved_candidate_support(spark: SparkSession, folder: str) -> DataFrame:
    """Support of each run's saved candidate triples, kept at max(2, ceil(N / 200))."""
    folded = folded_prepared(spark, folder)
    threshold = _prepared_threshold(spark, folder, folded)
    cands = saved_candidate_sets(spark, folder)
    counts = support_of_sets(folded, cands).where(F.col("support") >= F.lit(threshold))
    return cands.join(counts, "items").select("run_id", "items", "support")


def match_saved_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run, saved C3 candidate set and prepared basket containing all its items."""
    baskets = prepared_baskets(spark, folder).select("file_name", "line_no", canonical(F.col("items")).alias("items"))
    cands = materialize(saved_candidate_sets(spark, folder), "candidates")
    hits = sets_in_baskets(baskets, cands, carry=["file_name", "line_no"])
    return cands.join(hits, "items").select("run_id", "items", "file_name", "line_no")


def recount_saved_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's saved itemsets beside their support recounted in the prepared baskets."""
    saved = read_itemsets(spark, folder).select("run_id", "k", canonical(F.col("items")).alias("items"), "support")
    saved = saved.groupBy("run_id", "k", "items").agg(F.max("support").alias("saved_support"))
    saved = materialize(saved, "saved")
    counts = support_of_sets(folded_prepared(spark, folder), saved)
    joined = saved.join(counts, "items", "left").withColumn("support", F.coalesce("support", F.lit(0).cast("bigint")))
    return joined.select("run_id", "k", "items", "saved_support", "support",
                         (F.col("support") == F.col("saved_support")).alias("matches"))


def check_saved_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and rule checks for every run and saved folder K<k> / C<k>.

    ``bad_lines``: lines that do not parse or whose items are not strictly ascending;
    ``not_closed``: distinct sets with a (k-1)-subset missing from the run's K<k-1>;
    ``not_candidate``: for K<k>, k >= 3, distinct sets missing from the run's C<k>.
    """
    lines = result_lines(spark, folder)
    tagged = level_lines(lines, "K").withColumn("kind", F.lit("K")).unionByName(
        level_lines(lines, "C").withColumn("kind", F.lit("C"))
    )
    toks = tokens(F.col("line"))
    n_items = F.col("k")
    expected = F.when(F.col("kind") == "K", n_items + 1).otherwise(n_items)
    all_int = F.forall(toks, lambda t: digits_only(t))
    parses = (F.size(toks) == expected) & all_int
    items = F.when(parses, F.transform(F.slice(toks, 1, n_items), lambda t: t.try_cast("bigint")))
    items = F.when(F.forall(items, lambda x: x.isNotNull()), items)
    ascending = F.forall(F.sequence(F.lit(1), F.greatest(F.size("items") - 1, F.lit(1))),
                         lambda i: (F.size("items") < 2) | (F.try_element_at("items", i) < F.try_element_at("items", i + 1)))
    parsed = tagged.select("run_id", "kind", "k", items.alias("items"))
    parsed = parsed.withColumn("good", F.col("items").isNotNull() & ascending)
    parsed = materialize(parsed, "checked")

    counts = parsed.groupBy("run_id", "kind", "k").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.array_sort("items")).alias("n_distinct"),
        F.sum(F.when(F.col("good"), 0).otherwise(1)).cast("bigint").alias("bad_lines"),
    )
    sets = parsed.where(F.col("items").isNotNull()).select("run_id", "kind", "k", F.array_sort("items").alias("items")).distinct()
    below = sets.where(F.col("kind") == "K").select("run_id", (F.col("k") + 1).alias("k"), F.col("items").alias("_sub"))
    subs = sets.where(F.col("k") > 1).select(
        "run_id", "kind", "k", "items", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("_d")
    ).select("run_id", "kind", "k", "items", F.filter("items", lambda x, i: i != F.col("_d")).alias("_sub"))
    open_sets = subs.join(below, ["run_id", "k", "_sub"], "left_anti").select("run_id", "kind", "k", "items").distinct()
    not_closed = open_sets.groupBy("run_id", "kind", "k").agg(F.count(F.lit(1)).alias("not_closed"))
    cand_sets = sets.where(F.col("kind") == "C").select("run_id", "k", "items")
    outside = sets.where((F.col("kind") == "K") & (F.col("k") >= 3)).join(cand_sets, ["run_id", "k", "items"], "left_anti")
    not_candidate = outside.groupBy("run_id", "kind", "k").agg(F.count(F.lit(1)).alias("not_candidate"))

    # A folder with only a marker file is an empty level.
    counts = result_text.level_folders(lines).join(counts, ["run_id", "kind", "k"], "left").na.fill(
        0, ["n_lines", "n_distinct", "bad_lines"])
    report = counts.join(not_closed, ["run_id", "kind", "k"], "left").join(not_candidate, ["run_id", "kind", "k"], "left")
    is_checked = (F.col("kind") == "K") & (F.col("k") >= 3)
    return report.select(
        "run_id", "kind", F.col("k").cast("int").alias("k"), "n_lines",
        F.col("n_distinct").cast("bigint").alias("n_distinct"), "bad_lines",
        F.coalesce("not_closed", F.lit(0)).cast("bigint").alias("not_closed"),
        F.when(is_checked, F.coalesce("not_candidate", F.lit(0))).cast("bigint").alias("not_candidate"),
    )


def count_run_candidates(folded: DataFrame, cands: DataFrame, k: int, min_support: int) -> DataFrame:
    """``(run_id, k, items, support)`` for each run's candidates reaching ``min_support``.

    Distinct candidate sets are counted once over all runs, then joined back to the runs.
    """
    distinct = materialize(cands.select("items").distinct(), f"distinct{k}")
    counts = candidate_support(folded, distinct, k, weight="w", n_candidates=distinct.count())
    counts = counts.where(F.col("support") >= F.lit(min_support))
    return cands.join(counts, "items").select("run_id", F.lit(k).cast("int").alias("k"), "items", "support")


def advance_one_level(spark: SparkSession, folder: str) -> DataFrame:
    """From each run's saved K2, build the candidate triples and count them at 100.

    Writes each run's C3 folder (item lines) and K3 folder (``items,support`` lines).
    """
    pairs = saved_sets(spark, folder).where(F.col("k") == 2).select("run_id", "items")
    cands = materialize(generate_candidates(pairs, by=RUN).select("run_id", "items"), "advance")
    found = materialize(count_run_candidates(folded_prepared(spark, folder), cands, 3, ORIGINAL_MIN_SUPPORT), "level3")
    root = scratch_path(spark, "advanced")
    runs = pairs.select("run_id", F.lit(3).alias("k"))
    write_run_tree(cands.withColumn("k", F.lit(3)), root, "C", with_support=False, levels=runs)
    write_run_tree(found, root, "K", with_support=True, levels=runs)
    return found.select("run_id", "items", "support")


def resume_stopped_run(spark: SparkSession, folder: str, max_k: int = RESUME_MAX_K,
                       min_support: int = ORIGINAL_MIN_SUPPORT) -> DataFrame:
    """Finish every saved run from its last complete level up to itemsets of ``max_k`` items.

    For the next size, a run's candidates come from its saved top level or from the level
    just found; every run advances in the same joins, and a run whose level comes out
    empty stops. New C<k> and K<k> folders are written per run; saved folders are not
    touched.
    """
    top = materialize(top_saved_level(spark, folder), "top")
    folded = folded_prepared(spark, folder)
    root = scratch_path(spark, "resumed")
    found_levels = []
    found_prev = None
    for k in range(2, max_k + 1):
        prev = top.where(F.col("k") == k - 1).select("run_id", "items")
        if found_prev is not None:
            prev = prev.unionByName(found_prev.select("run_id", "items"))
        cands = materialize(generate_candidates(prev, by=RUN).select("run_id", "items"), f"resume-c{k}")
        if cands.count() == 0:
            found_prev = None
            continue
        found = materialize(count_run_candidates(folded, cands, k, min_support), f"resume-l{k}")
        runs = prev.select("run_id", F.lit(k).alias("k"))
        write_run_tree(cands.withColumn("k", F.lit(k)), root, "C", with_support=False, levels=runs)
        write_run_tree(found, root, "K", with_support=True, levels=runs)
        found_levels.append(found)
        found_prev = found
    if not found_levels:
        return spark.createDataFrame([], "run_id string, k int, items array<bigint>, support bigint")
    result = found_levels[0]
    for df in found_levels[1:]:
        result = result.unionByName(df)
    return result


def load_result_folder(spark: SparkSession, root: str) -> DataFrame:
    """All sets saved below ``root``, a folder of ``<run>/K<k>`` and ``<run>/C<k>`` folders.

    Lines that do not fit their folder are written to a table of their own with their path, as
    are the level folders that hold no set.
    """
    sets, aside = result_text.load_result_tree(spark, root)
    sets = materialize(sets, "loaded-sets")
    materialize(aside, "lines-set-aside")
    materialize(result_text.folders_without_sets(spark, root, sets), "folders-without-sets")
    return sets
