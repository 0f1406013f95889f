"""Basket text lines: ``id,item,item,...`` (as mined) or ``item,item,...`` (as prepared).

Lines are read as text, never as CSV: a CSV reader sizes rows from the first line and would
cut longer baskets short. Every token of a line is read, however long the line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import item_line, parse_integer_or_fail, tokens
from basketry.sources.tables import require_new_folder


def _where(df: DataFrame) -> Column:
    if "file_name" in df.columns and "line_no" in df.columns:
        return F.concat(F.lit("basket line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    return F.concat(F.lit("basket line '"), F.col("_line"), F.lit("'"))


def parse_basket_lines(lines: DataFrame, has_id: bool = True, line: str = "line", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per non-blank line: ``basket_id`` (when ``has_id``) and ``items``.

    Empty tokens are dropped; with an id the first token is the id and the rest are items,
    so a line holding only the id is an empty basket. Items are 64-bit decimal integers
    with leading zeros ignored, in line order with repeats kept. A token that is not an
    integer fails the job with the line named in the error.
    """
    keep = [c for c in (lines.columns if keep is None else keep) if c != line]
    staged = lines.withColumn("_line", F.col(line)).withColumn("_tokens", tokens(F.col(line)))
    staged = staged.where(F.size("_tokens") > 0)
    where = _where(staged)
    if has_id:
        raw_items = F.slice("_tokens", 2, F.greatest(F.size("_tokens") - 1, F.lit(0)))
        extra = [F.element_at("_tokens", 1).alias("basket_id")]
    else:
        raw_items = F.col("_tokens")
        extra = []
    items = F.transform(raw_items, lambda t: parse_integer_or_fail(t, where))
    return staged.select(*keep, *extra, items.alias("items"))


def read_basket_folder(spark: SparkSession, path: str, has_id: bool = True) -> DataFrame:
    """Read a folder of basket text files (only files named ``part*``)."""
    lines = spark.read.option("pathGlobFilter", "part*").text(path)
    return parse_basket_lines(lines, has_id=has_id, line="value", keep=[])


def basket_text(baskets: DataFrame, id_col: Column | None = None, items: str = "items") -> Column:
    """The text line of a basket: the id (if any), then the items, joined by commas."""
    body = item_line(F.col(items))
    if id_col is None:
        return body
    return F.when(F.size(items) > 0, F.concat(id_col, F.lit(","), body)).otherwise(id_col)


def write_basket_folder(baskets: DataFrame, path: str, id_col: Column | None = None, items: str = "items",
                        ordered_by: Column | None = None) -> None:
    """Write one text line per basket into a new folder (fails if it exists).

    With ``ordered_by`` the lines are range-partitioned and sorted on that key, so the part
    files read in order give the baskets in key order.
    """
    require_new_folder(baskets.sparkSession, path)
    out = baskets
    if ordered_by is not None:
        out = out.orderBy(ordered_by)
    out.select(basket_text(out, id_col, items).alias("value")).write.text(path)


def day_customer_id(day: str = "t_dat", customer: str = "customer_id") -> Column:
    """The basket id ``YYYY-MM-DD_customer`` of a purchase basket."""
    return F.concat(F.date_format(F.col(day), "yyyy-MM-dd"), F.lit("_"), F.col(customer))
