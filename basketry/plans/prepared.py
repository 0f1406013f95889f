"""Jobs over prepared basket lines (``basket_id,item,item,...``), the miners' input.

Each line is one basket, even when the line or its id repeats. Thresholds relative to the
number of baskets ``N`` are derived in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import item_line, relative_support
from basketry.operators.baskets import (
    dedupe_baskets,
    expand_subsets,
    explode_items,
    filter_basket_size,
    sort_basket_items,
)
from basketry.operators.candidates import generate_candidates
from basketry.operators.support import filter_support, item_support, keep_frequent_members
from basketry.plans.miner import MiningResult, mine_itemsets
from basketry.session import materialize, scratch_path
from basketry.sources.basket_text import parse_basket_lines
from basketry.sources.result_text import write_level_folders
from basketry.sources.tables import read_table, require_new_folder

#: Absolute minimum support of the original mining runs (their reducers' fallback value).
ORIGINAL_MIN_SUPPORT = 100
#: Largest itemset size of the original mining runs.
ORIGINAL_MAX_K = 3
#: Relative threshold used by the level-one and level-two reports: ceil(N / 200), at least 2.
LEVEL_REPORT_DIVISOR = 200


def prepared_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, basket_id, items)`` for every non-blank line of ``basket_lines``."""
    lines = read_table(spark, folder, "basket_lines")
    return parse_basket_lines(lines, has_id=True, keep=["file_name", "line_no"])


def read_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared basket lines as ``(file_name, line_no, basket_id, items)``; bad tokens fail the job."""
    return prepared_baskets(spark, folder)


def explode_basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item occurrence with its 1-based position: the input of item counting."""
    return explode_items(prepared_baskets(spark, folder), keep=["file_name", "line_no"])


def baskets_of_three_or_more(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with at least three items, repeats counted, returned as read."""
    return filter_basket_size(prepared_baskets(spark, folder), 3)


def basket_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Every 3-subset of the distinct items of every basket, expanded in full."""
    return expand_subsets(prepared_baskets(spark, folder), 3, keep=["file_name", "line_no"])


def canonical_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Every basket as its distinct items in ascending numeric order."""
    return dedupe_baskets(prepared_baskets(spark, folder))


def sorted_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Every basket with its items in ascending numeric order, repeats kept."""
    return sort_basket_items(prepared_baskets(spark, folder))


def _report_threshold(n):
    return relative_support(n, LEVEL_REPORT_DIVISOR)


def _level_one(baskets: DataFrame, count: str) -> DataFrame:
    threshold = baskets.sparkSession.range(1).select(
        _report_threshold(F.lit(baskets.count()).cast("bigint"))
    ).first()[0]
    return filter_support(item_support(baskets, count=count), int(threshold))


def frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items in at least max(2, ceil(N / 200)) baskets, counted once per basket."""
    return _level_one(prepared_baskets(spark, folder), "baskets")


def frequent_items_by_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Items occurring at least max(2, ceil(N / 200)) times, a second unit counting again."""
    return _level_one(prepared_baskets(spark, folder), "occurrences")


def frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different items in at least max(2, ceil(N / 200)) baskets."""
    result = mine_itemsets(prepared_baskets(spark, folder), _report_threshold, max_k=2)
    return result.levels.get(2, result.itemsets.where(F.lit(False))).select("items", "support")


def frequent_member_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs of each basket whose two items are both frequent at level one."""
    baskets = prepared_baskets(spark, folder)
    frequent = materialize(frequent_items(spark, folder), "frequent-items")
    n_frequent = frequent.count()
    kept = keep_frequent_members(baskets, frequent, keep=["file_name", "line_no"], n_frequent=n_frequent)
    return expand_subsets(kept, 2, keep=["file_name", "line_no"])


def write_mining_folders(result: MiningResult, root: str, candidates: bool = False) -> list[str]:
    """Write the non-empty levels as ``K<k>`` text folders (and ``C<k>`` when asked)."""
    levels = {k: df for k, df in result.levels.items() if result.level_rows.get(k)}
    written = write_level_folders(levels, root, "K")
    if candidates:
        cands = {k: df for k, df in result.candidate_levels.items() if result.candidate_rows.get(k)}
        written += write_level_folders(cands, root, "C", with_support=False)
    return written


def mine_prepared(spark: SparkSession, folder: str, min_support=ORIGINAL_MIN_SUPPORT, max_k=ORIGINAL_MAX_K,
                  level_one: str = "baskets", out: str | None = None, candidates: bool = True) -> MiningResult:
    """Mine prepared basket lines and write the levels (and candidates) below ``out``."""
    baskets = prepared_baskets(spark, folder)
    if out is not None:
        require_new_folder(spark, out)
    result = mine_itemsets(baskets, min_support, max_k=max_k, level_one=level_one)
    if out is not None:
        write_mining_folders(result, out, candidates=candidates)
    return result


def mine_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """The original mining run: itemsets of 1 to 3 items in at least 100 baskets.

    Writes folders K1..K3 (``items,support`` lines) and C3 into a new output folder.
    """
    result = mine_prepared(spark, folder, out=scratch_path(spark, "mined"))
    return result.itemsets.select("k", "items", "support")


def mine_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Mine without a size limit at max(10, ceil(N / 200)) until a level comes out empty."""
    result = mine_prepared(
        spark, folder, min_support=lambda n: relative_support(n, LEVEL_REPORT_DIVISOR, at_least=10), max_k=None,
        out=scratch_path(spark, "all-levels"), candidates=False,
    )
    return result.itemsets.select("k", "items", "support")


def mine_like_original_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Level one counted per occurrence, levels two and three per basket, at 100."""
    result = mine_prepared(spark, folder, level_one="occurrences", out=scratch_path(spark, "compatible"),
                           candidates=False)
    return result.itemsets.select("k", "items", "support")


def write_itemset_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mined levels as text folders and as a table partitioned by ``k``.

    Returns ``(k, line)`` read back from the partitioned table.
    """
    root = scratch_path(spark, "itemset-folders")
    result = mine_prepared(spark, folder, out=f"{root}/text", candidates=False)
    table = f"{root}/table"
    lines = result.itemsets.select("k", item_line(F.col("items"), F.col("support")).alias("line"))
    lines.write.partitionBy("k").parquet(table)
    # The schema is given, so that a run that found nothing reads back as an empty table.
    back = spark.read.schema("line string, k int").parquet(table)
    return back.select(F.col("k").cast("int").alias("k"), "line")


def write_candidate_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the candidate triples (all three 2-subsets frequent at 100) to folder C3."""
    result = mine_itemsets(prepared_baskets(spark, folder), ORIGINAL_MIN_SUPPORT, max_k=2)
    if not result.level_rows.get(2):
        return result.candidates.select("k", item_line(F.col("items")).alias("line"))
    c3 = materialize(generate_candidates(result.levels[2].select("items"), level_rows=result.level_rows[2]), "triples")
    if not c3.isEmpty():
        write_level_folders({3: c3}, scratch_path(spark, "candidates"), "C", with_support=False)
    return c3.select(F.lit(3).alias("k"), item_line(F.col("items")).alias("line"))
