"""Bounded-memory summaries: heavy-hitter counters and deterministic basket sampling.

These trade exactness near a threshold for work that does not grow with the number of
distinct items (heavy hitters) or with the number of baskets (sampling). Both run inside
Spark tasks; only their small summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Resolution of the hash-based sampler: a basket is kept when its hash bucket, one of
#: 2**20, is below rate * 2**20.
_SAMPLE_BUCKETS = 1 << 20


def heavy_hitters(rows: DataFrame, item: str, capacity: int) -> DataFrame:
    """Misra-Gries counters of ``item`` over ``rows``: ``(item, count)`` lower bounds.

    Every partition keeps at most ``capacity`` counters while it streams its Arrow batches:
    a batch's exact counts are added to the counters and, when more than ``capacity`` are
    held, the ``(capacity+1)``-th largest value is subtracted from all of them. The per-
    partition summaries are then summed by a normal aggregation. For an item of true count
    ``f`` over ``M`` rows, the returned count lies in ``[f - M / (capacity + 1), f]``; an
    item missing from the result has ``f <= M / (capacity + 1)``. Memory per task is
    bounded by ``capacity`` and the batch size, whatever the number of distinct items.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    item_type = rows.schema[item].dataType
    schema = T.StructType([T.StructField(item, item_type), T.StructField("count", T.LongType())])

    # Self-contained (no module-level helpers), so the function travels to the Python
    # workers by value and they need nothing but pandas.
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[item].dropna().value_counts()
            counters = counters.add(seen, fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Misra-Gries step: subtract the (capacity+1)-th largest count, keep positives.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({item: counters.index.to_numpy(), "count": counters.to_numpy(dtype="int64")})

    partial = rows.select(item).mapInPandas(summarize, schema)
    return partial.groupBy(item).agg(F.sum("count").cast("bigint").alias("count"))


def sample_bucket(keys: Sequence[str | Column], seed: int = 0) -> Column:
    """A uniform hash bucket in ``[0, 2**20)`` of the key columns, the same for every row of a key."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SAMPLE_BUCKETS))


def sample_by_key(rows: DataFrame, keys: Sequence[str], rate: float, seed: int = 0) -> DataFrame:
    """Rows whose key falls in a ``rate`` share of hash buckets; all rows of a kept key stay.

    The choice depends only on the key, so it is repeatable, identical on task retries and
    applied at the scan, before any shuffle.
    """
    if rate >= 1.0:
        return rows
    limit = max(1, int(rate * _SAMPLE_BUCKETS))
    return rows.where(sample_bucket(keys, seed) < F.lit(limit))
