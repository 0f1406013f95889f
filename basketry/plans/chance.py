"""Which sets of articles belong together, and which come about by chance.

Chance is a random table in which every basket keeps its number of articles and every article
its number of baskets, all such tables being equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.purchases import day_threshold, mine_day_baskets, purchases
from basketry.session import materialize, sized_broadcast

#: A set is beyond chance if fewer than this share of all random tables give it its support.
CHANCE = 3e-5
#: Baskets of up to so many articles are treated exactly; in larger ones the articles hardly
#: depend on each other, which a first-order term corrects.
EXACT_SIZE = 6
FIT_ROUNDS = 200


class RandomTables:
    """How often sets are expected in random tables with given basket sizes and article counts.

    Given its size, a random basket holds each set of articles with a probability in proportion to
    the product of the articles' odds. The odds are fitted so that every article reaches its count
    on average. Articles with equal counts have equal odds, and baskets of equal size are alike, so
    two histograms say all: ``sizes`` (articles: baskets) and ``counts`` (baskets: articles).
    """

    def __init__(self, sizes: dict[int, int], counts: dict[int, int]) -> None:
        self.sizes = np.array(sorted(sizes), np.int64)
        self.n = np.array([sizes[k] for k in self.sizes], float)
        count, self._many = (np.array(x, float) for x in zip(*sorted(counts.items())))
        self.small = np.arange(1, min(EXACT_SIZE, self.sizes.max()) + 1)
        self._large = self.sizes[self.sizes > EXACT_SIZE].astype(float)
        # Exact sizes come first, also those that no basket has: each follows from the one before.
        self.weight = np.concatenate([[sizes.get(int(k), 0) for k in self.small], self.n[self.sizes > EXACT_SIZE]]).astype(float)
        odds = count / count.sum()
        for _ in range(FIT_ROUNDS):
            reached = self._fit(odds) @ self.weight
            if np.allclose(reached, count, rtol=1e-7):
                break
            odds = odds * np.clip(count / np.maximum(reached, 1e-300), 0.1, 10)
        self._fit(odds)
        self.odds = dict(zip(count.astype(int).tolist(), odds.tolist()))

    def _fit(self, odds: np.ndarray) -> np.ndarray:
        """Chances of each class of articles by basket size; sets the factor of every size."""
        held, self.factor, columns = np.zeros(len(odds)), [], []
        for k in self.small:
            free = odds * (1 - held)
            self.factor.append(k / max(float(self._many @ free), 1e-300))
            held = np.minimum(free * self.factor[-1], 1)
            columns.append(held)
        # In a large basket, an article with odds y has the chance ty / (1 + ty).
        low, high = np.full(len(self._large), -60.0), np.full(len(self._large), 60.0)
        for _ in range(60 if len(self._large) else 0):
            middle = (low + high) / 2
            scaled = np.exp(middle) * odds[:, None]
            over = self._many @ (scaled / (1 + scaled)) > self._large
            low, high = np.where(over, low, middle), np.where(over, middle, high)
        self.tilt = np.exp((low + high) / 2)
        scaled = self.tilt * odds[:, None]
        large = scaled / (1 + scaled)
        self.spread = self._many @ (large * (1 - large))
        return np.concatenate([np.array(columns).T.reshape(len(odds), -1), large], axis=1)

    def chances(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For sets of equal size, given by their odds (set, article), chances by basket size.

        Returns those of single articles (set, article, size), of pairs (set, article, article,
        size) and of the whole sets (set, size).
        """
        n, width = odds.shape
        one, two, all_ = np.zeros((n, width)), np.zeros((n, width, width)), np.zeros(n)
        ones, twos, alls = [], [], []
        for factor in self.factor:
            # A basket holds the set if it holds the rest and, at last, this article.
            rest = two[:, 0, 1] if width == 3 else one[:, 0]
            all_ = odds[:, -1] * factor * (rest - all_)
            two = odds[:, None, :] * factor * (one[:, :, None] - two)
            one = odds * factor * (1 - one)
            ones.append(one), twos.append(two), alls.append(all_)
        stack = lambda x, shape: np.stack(x, axis=-1) if x else np.zeros((*shape, 0))
        scaled = odds[:, :, None] * self.tilt
        large = scaled / (1 + scaled)
        var = large * (1 - large)
        pair = large[:, :, None] * large[:, None] - var[:, :, None] * var[:, None] / np.maximum(self.spread, 1e-300)
        whole = pair[:, 0, 1]
        if width == 3:
            a, b, c = (large[:, i] for i in range(3))
            whole = pair[:, 0, 1] * c + pair[:, 0, 2] * b + pair[:, 1, 2] * a - 2 * a * b * c
        return (np.concatenate([stack(ones, (n, width)), large], axis=-1),
                np.concatenate([stack(twos, (n, width, width)), pair], axis=-1),
                np.clip(np.concatenate([stack(alls, (n,)), whole], axis=-1), 0, 1))

    def support(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and variance of the support of sets, given the counts of their articles."""
        one, two, whole = self.chances(np.vectorize(self.odds.__getitem__, otypes=[float])(counts))
        mean = whole @ self.weight
        variance = (whole * (1 - whole)) @ self.weight
        # The counts of the articles are fixed, which takes away the part that follows from them.
        with_count = (whole[:, None] * (1 - one)) @ self.weight
        between = (two - one[:, :, None] * one[:, None]) @ self.weight
        diagonal = np.arange(counts.shape[1])
        between[:, diagonal, diagonal] = (one * (1 - one)) @ self.weight + 1e-9
        explained = np.einsum("ij,ij->i", with_count, np.linalg.solve(between, with_count[:, :, None])[:, :, 0])
        return mean, np.clip(variance - explained, 1e-9, None)


def chance_of_more(support: int, mean: float, variance: float) -> float:
    """The chance of this support or more, from a binomial distribution with this mean and variance."""
    if support <= mean:
        return 1.0
    share = min(max(1 - variance / mean, 1e-9), 1 - 1e-9)
    tries = max(mean / share, support + 1e-9)
    log = math.lgamma
    term = math.exp(log(tries + 1) - log(support + 1) - log(tries - support + 1)
                    + support * math.log(share) + (tries - support) * math.log1p(-share))
    total = 0.0
    while term > total * 1e-9:
        total += term
        term *= max(tries - support, 0) / (support + 1) * share / (1 - share)
        support += 1
    return total


def sets_beyond_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of two or three articles with the support that chance gives them, and if theirs is beyond it.

    Large baskets and popular articles bring many articles together by chance. Nothing is drawn at
    random: mean and spread over all random tables are computed, so a rerun agrees. Only the
    histograms of basket sizes and article counts pass the driver.
    """
    rows = materialize(purchases(spark, folder).select("t_dat", "customer_id", "article_id").distinct(), "rows")
    histogram = lambda key: {r["n"]: r["many"] for r in rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                             .groupBy("n").agg(F.count(F.lit(1)).alias("many")).collect()}
    sizes, counts = histogram(F.struct("t_dat", "customer_id")), histogram("article_id")
    sets = mine_day_baskets(rows, "article_id", day_threshold, max_k=3).itemsets
    single = materialize(sets.where("k = 1").select(F.element_at("items", 1).alias("item"), F.col("support").alias("n")), "single")
    counted = sets.where("k > 1").select("items", "support", F.explode("items").alias("item")).join(
        sized_broadcast(single, single.count()), "item").groupBy("items", "support").agg(F.collect_list("n").alias("counts"))
    if not sizes:
        return counted.select("items", "support", F.lit(0.0).alias("expected"), F.lit(False).alias("beyond_chance"))
    tables = RandomTables(sizes, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.asarray(pa.compute.list_value_length(batch["counts"]))
            for k in np.unique(width):
                part = batch.filter(pa.array(width == k))
                mean, variance = tables.support(np.asarray(part["counts"].flatten()).reshape(-1, k))
                beyond = [chance_of_more(*x) < CHANCE for x in zip(part["support"].to_pylist(), mean.tolist(), variance.tolist())]
                yield pa.RecordBatch.from_arrays([part["items"], part["support"], pa.array(mean), pa.array(beyond)],
                                                 names=["items", "support", "expected", "beyond_chance"])

    return counted.mapInArrow(run, "items array<bigint>, support bigint, expected double, beyond_chance boolean")
