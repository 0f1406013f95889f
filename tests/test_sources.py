"""Text sources and sinks: basket lines, level folders, and the till export lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.sources.basket_text import parse_basket_lines, read_basket_folder, write_basket_folder
from basketry.sources.result_text import read_itemset_folder, write_level_folders
from basket_rows import baskets_df


def _lines(spark, lines, with_position=True):
    if with_position:
        return spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    return spark.createDataFrame([(s,) for s in lines], "line string")


def test_parse_basket_lines_with_and_without_id(spark):
    # Basket lines made up for the tests: empty field, padding, id only, blank line.
    lines = _lines(spark, ["a,1,,2", "b,007,7", "c", "", "d,2147483648"], with_position=False)
    got = {r.basket_id: r.items for r in parse_basket_lines(lines).collect()}
    assert got == {"a": [1, 2], "b": [7, 7], "c": [], "d": [2147483648]}
    no_id = parse_basket_lines(_lines(spark, ["2,10"], with_position=False), has_id=False).first()
    assert no_id.items == [2, 10]


def test_bad_item_fails_the_job(spark):
    # A made-up bad line: a token that is not an integer.
    lines = _lines(spark, ["a,1,x"])
    with pytest.raises(Exception, match="not a 64-bit integer"):
        parse_basket_lines(lines).collect()


def test_basket_folder_round_trip(spark, scratch):
    df = baskets_df(spark, [("2020-01-01_c1", [9, 9, 10]), ("2020-01-01_c2", [2]), ("x", [])])
    path = os.path.join(scratch, "baskets")
    write_basket_folder(df, path, id_col=F.col("basket_id"))
    back = {r.basket_id: r.items for r in read_basket_folder(spark, path).collect()}
    assert back == {"2020-01-01_c1": [9, 9, 10], "2020-01-01_c2": [2], "x": []}
    with pytest.raises(FileExistsError):
        write_basket_folder(df, path)


def test_prepared_layout_round_trip_without_id(spark, scratch):
    df = baskets_df(spark, [[9, 9, 10], [2]], with_id=False)
    path = os.path.join(scratch, "prepared")
    write_basket_folder(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["2", "9,9,10"]
    back = sorted(r.items for r in read_basket_folder(spark, path, has_id=False).collect())
    assert back == [[2], [9, 9, 10]]


def test_level_folders_round_trip(spark, scratch):
    level = spark.createDataFrame([([1, 2], 3), ([2, 9], 2)], "items array<bigint>, support bigint")
    root = os.path.join(scratch, "run")
    assert write_level_folders({2: level}, root) == [f"{root}/K2"]
    back = sorted((tuple(r.items), r.support) for r in read_itemset_folder(spark, f"{root}/K2", 2).collect())
    assert back == [((1, 2), 3), ((2, 9), 2)]


# Till export lines made up for the tests: a byte-order mark, a repeated header, padding,
# a carriage return, a blank line, extra fields and the three kinds of bad line.
EXPORT = [
    "﻿t_dat,customer_id,article_id,price,sales_channel_id",
    "2024-09-01,c1,0123456001,0.05,1",
    "2024-09-01,c1,123456001,0.05,2\r",
    "",
    "t_dat,customer_id,article_id,price,sales_channel_id",
    "2024-09-01,c2,0000000042,0.01,1,note",
    "2024-09-01,c3",
    "2024-09-01,c3,n/a,0.02,1",
    "2024-09-01,c3, 42,0.02,1",
]
