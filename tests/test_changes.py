"""Shifts in daily counts: all cuttings compared, and planted shifts in made-up series."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from screenml.operators.changes import cut_points


def _cost(counts, cuts, penalty):
    runs = [counts[a:b] for a, b in zip([0, *cuts], [*cuts, len(counts)], strict=True)]
    return penalty * len(cuts) + sum(2 * sum(r) * math.log(len(r) / sum(r)) for r in runs if sum(r))


def test_matches_trying_all_cuttings():
    r = random.Random(1)
    for _ in range(300):
        n, penalty = r.randrange(1, 10), r.choice([0.5, 2, 6])
        counts = [r.choice([0, 0, 1, 5, r.randrange(30)]) for _ in range(n)]
        every = [list(c) for m in range(n) for c in combinations(range(1, n), m)]
        best = min(every, key=lambda c: (round(_cost(counts, c, penalty), 7), len(c), c))
        assert cut_points(np.array(counts), penalty) == best


def test_planted_shifts():
    noise = np.random.default_rng(3)
    series = np.concatenate([noise.poisson(20, 300), np.zeros(60, int), noise.poisson(20, 200), noise.poisson(45, 200)])
    cuts = cut_points(series, 3 * math.log(len(series)))
    assert len(cuts) == 3 and all(abs(a - b) <= 2 for a, b in zip(cuts, (300, 360, 560), strict=True))
    assert cut_points(np.full(500, 4), 3 * math.log(500)) == []
