"""Jobs over the log of mining runs, in which every run has its own threshold and largest size.

``mining_runs`` names the runs, the run that each one repeats and its settings;
``mining_lines`` holds the lines of their result folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import canonical
from basketry.operators.candidates import generate_candidates
from basketry.plans.saved_runs import RUN, count_run_candidates, folded_prepared
from basketry.session import materialize, scratch_path
from basketry.sources import result_text
from basketry.sources.result_text import write_run_tree
from basketry.sources.tables import read_table


def stopped_before_counting(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs whose largest ``C<k>`` folder has no ``K<k>`` beside it: ``run_id, k, max_k, min_support``."""
    folders = result_text.level_folders(lines)
    last = folders.where("kind = 'C'").groupBy("run_id").agg(F.max("k").alias("k"))
    stopped = last.join(folders.where("kind = 'K'"), ["run_id", "k"], "left_anti")
    return runs.join(stopped, "run_id").select("run_id", "k", "max_k", "min_support")


def resume_from_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the saved candidates of runs that stopped before counting them, then finish the runs.

    The saved candidates are taken as they are. Later levels are generated from the level just
    found, up to each run's largest size; a run ends with its first empty level. All runs
    advance in the same joins. The missing folders are written below a new root, which leaves
    the saved ones unchanged.
    """
    lines = read_table(spark, folder, "mining_lines")
    runs = materialize(stopped_before_counting(read_table(spark, folder, "mining_runs"), lines), "stopped-runs")
    first, largest, lowest = runs.agg(F.min("k"), F.max("max_k"), F.min("min_support")).first()
    if first is None:
        return spark.createDataFrame([], "run_id string, k int, items array<bigint>, support bigint")
    saved = result_text.candidate_sets(lines).where(F.size("items") == F.col("k"))
    saved = materialize(saved.join(runs, ["run_id", "k"], "left_semi").distinct(), "saved-candidates")
    folded = folded_prepared(spark, folder)
    root = scratch_path(spark, "resumed")
    levels: list[DataFrame] = []
    for k in range(first, max(first, largest) + 1):
        cands = saved.where(F.col("k") == k).select("run_id", "items")
        begun = runs.where(F.col("k") == k).select("run_id", "k")
        if levels:
            going = levels[-1].join(runs.where(F.col("max_k") >= k), "run_id", "left_semi").select("run_id", "items")
            new = materialize(generate_candidates(going, by=RUN).select("run_id", "items"), f"new-candidates{k}")
            reached = going.select("run_id", F.lit(k).alias("k"))
            write_run_tree(new.withColumn("k", F.lit(k)), root, "C", with_support=False, levels=reached)
            cands, begun = cands.unionByName(new), begun.unionByName(reached)
        counts = count_run_candidates(folded, cands, k, lowest).join(runs.select("run_id", "min_support"), "run_id")
        found = counts.where(F.col("support") >= F.col("min_support")).drop("min_support")
        levels.append(materialize(found, f"resumed{k}"))
        write_run_tree(levels[-1], root, "K", with_support=True, levels=begun)
    return reduce(DataFrame.unionByName, levels)


def _saved_levels(lines: DataFrame) -> DataFrame:
    return result_text.level_folders(lines).where("kind = 'K'").select("run_id", "k")


def levels_of_one_run(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Levels that only one of a run and the run it repeats has: ``run_id, previous_run_id, k, has_it``."""
    pairs = runs.where("previous_run_id IS NOT NULL").select("run_id", "previous_run_id")
    levels = _saved_levels(lines)
    new = pairs.join(levels, "run_id").select(*pairs.columns, "k", F.lit(True).alias("in_run"))
    old = pairs.join(levels.withColumnRenamed("run_id", "previous_run_id"), "previous_run_id").select(
        *pairs.columns, "k", F.lit(True).alias("in_previous"))
    both = new.join(old, [*pairs.columns, "k"], "full").where("in_run IS NULL OR in_previous IS NULL")
    return both.select(*pairs.columns, "k", F.when(F.col("in_run"), "run").otherwise("previous run").alias("has_it"))


def saved_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets gained, lost or changed in support between a run and the run it repeats.

    Only levels that both runs saved are compared, since the other run may have stopped
    earlier; the rest is written as a table of its own (:func:`levels_of_one_run`).
    """
    runs, lines = read_table(spark, folder, "mining_runs"), read_table(spark, folder, "mining_lines")
    materialize(levels_of_one_run(runs, lines), "levels-of-one-run")
    sets = result_text.read_itemsets(lines).groupBy("run_id", "k", canonical(F.col("items")).alias("items")).agg(
        F.max("support").alias("support"))
    sets = materialize(sets, "saved-sets")
    levels = _saved_levels(lines)
    pairs = runs.where("previous_run_id IS NOT NULL").select("run_id", "previous_run_id")
    compared = pairs.join(levels, "run_id").join(
        levels.withColumnRenamed("run_id", "previous_run_id"), ["previous_run_id", "k"])
    after = compared.join(sets, ["run_id", "k"]).withColumnRenamed("support", "support_after")
    before = compared.join(sets.withColumnRenamed("run_id", "previous_run_id"), ["previous_run_id", "k"])
    before = before.withColumnRenamed("support", "support_before")
    joined = after.join(before, ["run_id", "previous_run_id", "k", "items"], "full")
    change = (F.when(F.col("support_before").isNull(), "gained").when(F.col("support_after").isNull(), "lost")
              .otherwise("changed"))
    return joined.where("NOT support_before <=> support_after").select(
        "run_id", "previous_run_id", "k", "items", change.alias("change"), "support_before", "support_after")
