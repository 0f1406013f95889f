"""Schemas of the results that Arrow functions return."""

from __future__ import annotations

from pyspark.sql import types as T


def extended(schema: T.StructType, fields: str) -> T.StructType:
    """A copy of ``schema`` with further fields, given like ``"score double, rank long"``."""
    return T.StructType([*schema, *T.StructType.fromDDL(fields)])
