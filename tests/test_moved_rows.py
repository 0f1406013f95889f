"""Jobs over customers move long customer ids once, and look articles up where they are."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from basketry.operators.baskets import number_groups
from basketry.plans import partners


@pytest.fixture()
def shop(spark, scratch):
    """A folder with a small purchase log, made up for the test."""
    rng = random.Random(3)
    rows = [(datetime.date(2026, 1, 1) + datetime.timedelta(rng.randrange(60)), f"customer {rng.randrange(40):050d}",
             int(rng.expovariate(0.3)), 0.25) for _ in range(1500)]
    rows += [(rows[0][0], None, 1, 0.25), (rows[0][0], rows[0][1], None, 0.25)]
    spark.createDataFrame(rows, "t_dat date, customer_id string, article_id bigint, price double").write.parquet(
        f"{scratch}/purchases.parquet")
    return scratch


def moves(df, capsys) -> int:
    """How often the plan of ``df`` deals rows out to other tasks."""
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_number_groups(spark, capsys):
    rows = [("a", 1, 10), ("a", 1, 11), ("a", 1, 11), ("a", 2, 12), (None, 1, 13), (None, 1, 14), ("b", None, 15)]
    df = spark.createDataFrame(rows, "x string, y int, z int").repartition("x")
    numbered = number_groups(df, ["x", "y"], "n")
    assert numbered.columns == ["z", "n"] and moves(numbered, capsys) == 1
    groups = sorted(sorted(r["z"]) for r in numbered.groupBy("n").agg(F.collect_list("z").alias("z")).collect())
    assert groups == [[10, 11, 11], [12], [13, 14], [15]]


def written_texts(monkeypatch, module, job, spark, folder) -> list[str]:
    """The text columns of the tables that ``job`` writes on its way."""
    found, write = [], module.materialize

    def note(df, name):
        found.extend(f"{name}.{column}" for column, kind in df.dtypes if "string" in kind)
        return write(df, name)

    monkeypatch.setattr(module, "materialize", note)
    assert job(spark, folder).count()
    return found


def test_bought_next_numbers_customers(spark, shop, monkeypatch):
    assert written_texts(monkeypatch, partners, partners.bought_next, spark, shop) == []


def test_recommendations_are_found_where_the_articles_are(spark, shop, capsys):
    found = partners.recommend_articles(spark, shop)
    assert found.count() and moves(found, capsys) == 1


def test_baskets_are_not_compared_with_whole_partner_lists(spark, shop, capsys):
    found = partners.seldom_together(spark, shop)
    found.explain()
    assert found.count() and "array_intersect" not in capsys.readouterr().out
