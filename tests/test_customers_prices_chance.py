"""Sequences over visits, price summaries and the chance model against plain versions."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import numpy as np

from basketry.plans.chance import RandomTables, chance_of_more


def follows(visits, sequence):
    """True if the items of the sequence were bought in order, each on a later day."""
    place = 0
    for day in sorted(visits):
        place += place < len(sequence) and sequence[place] in visits[day]
    return place == len(sequence)


def test_chance_model_agrees_with_random_swaps():
    """Baskets trade articles at random, which keeps their sizes and the articles' counts."""
    rng = random.Random(1)
    weights = [300, 120, 60] + [30] * 20 + [8] * 60
    baskets = []
    for _ in range(300):
        size, held = rng.choice([1, 2, 2, 3, 4, 6, 12, 25]), set()
        while len(held) < size:
            held.add(rng.choices(range(len(weights)), weights)[0])
        baskets.append(held)
    counts = Counter(x for b in baskets for x in b)
    tables = RandomTables(dict(Counter(map(len, baskets))), dict(Counter(counts.values())))
    sets = [(0, 1), (0, 5), (3, 4), (5, 60), (0, 1, 2), (3, 4, 5)]
    seen = {s: [] for s in sets}
    for turn in range(620):
        rng.shuffle(baskets)
        for i in range(0, len(baskets), 2):
            a, b = baskets[i : i + 2]
            single, both, n = list(a ^ b), a & b, len(a - b)
            rng.shuffle(single)
            baskets[i], baskets[i + 1] = both | set(single[:n]), both | set(single[n:])
        if turn >= 20:
            for s in sets:
                seen[s].append(sum(b.issuperset(s) for b in baskets))
    for s in sets:
        mean, variance = (x[0] for x in tables.support(np.array([[counts[x] for x in s]])))
        assert abs(mean - np.mean(seen[s])) < 0.3 + 0.25 * np.sqrt(mean)
        assert 0.6 < variance / np.var(seen[s]) < 1.6


def test_chance_of_more():
    rng = np.random.default_rng(4)
    drawn = rng.binomial(40, 0.2, 400_000)
    for support in (8, 9, 12, 16):
        plain = (drawn >= support).mean()
        assert support <= 8 or abs(chance_of_more(support, 8.0, 6.4) - plain) < 0.02 * plain + 0.001
    assert chance_of_more(3, 5.0, 4.0) == 1 and chance_of_more(60, 8.0, 6.4) < 1e-12
