"""Helpers for building small basket tables and reading results back in the tests."""

from __future__ import annotations


def baskets_df(spark, rows, with_id=True):
    """Baskets ``(basket_id, items array<bigint>)`` from Python lists."""
    if with_id:
        return spark.createDataFrame(rows, "basket_id string, items array<bigint>")
    return spark.createDataFrame([(r,) for r in rows], "items array<bigint>")


def as_sets(rows, key="items", value="support"):
    """``{tuple(items): support}`` from collected rows."""
    return {tuple(r[key]): r[value] for r in rows}
