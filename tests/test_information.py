"""Predictors chosen by mutual information against a plain greedy search."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from screenml.operators.information import choose_features, coarse
from screenml.plans import feature_jobs
from screenml.schema import FULL_PREDICTORS, LABEL


def _plain(columns, labels, k):
    total, few = len(labels), []
    for values in columns:
        if len(set(values)) > 20:
            order, below, seen = sorted(Counter(values).items()), {}, 0
            for v, n in order:
                below[v], seen = 10 * seen // total, seen + n
            values = [below[v] for v in values]
        few.append(values)

    def told(x, z):
        xyz, xz, yz, zs = Counter(zip(x, labels, z, strict=True)), Counter(zip(x, z, strict=True)), Counter(zip(labels, z, strict=True)), Counter(z)
        return sum(n / total * math.log(n * zs[c] / (xz[a, c] * yz[b, c])) for (a, b, c), n in xyz.items())

    relevance = [told(x, [0] * total) for x in few]
    gain, out = list(relevance), []
    while len(out) < k:
        left = [i for i in range(len(few)) if i not in [o[0] for o in out]]
        slot = next(i for i in left if gain[i] >= max(gain[j] for j in left) - 1e-12)
        out.append((slot, relevance[slot], gain[slot]))
        gain = [min(g, told(x, few[slot])) for g, x in zip(gain, few, strict=True)]
    return out


def test_matches_plain_search(spark, sf001):
    full = feature_jobs._full(spark, sf001).collect()
    expected = _plain([[float(r[c]) for r in full] for c in FULL_PREDICTORS], [r[LABEL] for r in full], 8)
    found = feature_jobs.non_redundant_features(spark, sf001).orderBy("rank").collect()
    assert [r["slot"] for r in found] == [e[0] for e in expected] and [r["rank"] for r in found] == list(range(1, 9))
    for r, (_, relevance, gain) in zip(found, expected, strict=True):
        assert (r["relevance"], r["gain"]) == (pytest.approx(relevance, abs=1e-9), pytest.approx(gain, abs=1e-9))


def test_copies_gain_nothing(spark):
    rows = spark.createDataFrame([(i % 40, i % 40, i % 3, 1, 1 + (i % 40 > 18)) for i in range(800)], "a int, b int, c int, d int, y int")
    few = coarse(rows, ["a", "b", "c", "d"], "y")
    slots = choose_features(few, ["a", "b", "c", "d"], "y", 4)
    assert slots[0][0] == 0 and dict((s, g) for s, _, g in slots)[1] == pytest.approx(0, abs=1e-12)
    assert choose_features(few.limit(0), ["a", "b", "c", "d"], "y", 4) == []
