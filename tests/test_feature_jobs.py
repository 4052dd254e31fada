"""Indexed and selected features, and regression metrics, against plain calculations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from screenml.operators.metrics import split_metrics
from screenml.plans import feature_jobs


def test_metrics_by_hand(spark):
    rows = [("test", 1, 1.0), ("test", 2, 1.0), ("test", 3, 3.0), ("test", 2, 3.0), ("training", 2, 1.0)]
    found = {r["split"]: r for r in split_metrics(spark.createDataFrame(rows, "split string, DIABETES long, prediction double")).collect()}
    assert found["test"]["accuracy"] == 0.5
    assert found["test"]["rmse"] == pytest.approx(0.5**0.5)
    assert found["test"]["r2"] == pytest.approx(0.0)  # errors 2, spread 2
    assert found["training"]["rmse"] == 1.0 and found["training"]["r2"] is None
    assert found["validation"]["rows"] == 0 and found["validation"]["accuracy"] is None


def test_indexed_and_selected_slots(spark, sf001):
    plain = [(r[0], list(next(v for v in r if isinstance(v, list)))) for r in feature_jobs.assemble_full(spark, sf001).collect()]
    numbers = []
    for slot in range(24):
        values = sorted({x[slot] for _, x in plain}, key=lambda v: (v != 0, v))
        numbers.append({v: float(i) for i, v in enumerate(values)} if len(values) <= 20 else None)
    expected = [(key, tuple(n[v] if n else v for n, v in zip(numbers, x, strict=True))) for key, x in plain]
    assert Counter((r["id_registro"], tuple(r["indexed"])) for r in feature_jobs.index_features(spark, sf001).collect()) == Counter(expected)
    slots = sorted(r["slot"] for r in feature_jobs.select_features(spark, sf001).collect())
    assert len(slots) == 8
    assert (Counter((r["id_registro"], tuple(r["selected"])) for r in feature_jobs.project_selected(spark, sf001).collect())
            == Counter((key, tuple(x[s] for s in slots)) for key, x in expected))


def test_statistics_match_a_plain_contingency_table(spark, sf001):
    full = feature_jobs._full(spark, sf001).collect()
    for test in feature_jobs.chi_square_scores(spark, sf001).collect():
        cells, values, labels = Counter(), Counter(), defaultdict(int)
        for r in full:
            cells[r[test["feature"]], r["DIABETES"]] += 1
            values[r[test["feature"]]] += 1
            labels[r["DIABETES"]] += 1
        n = len(full)
        statistic = sum((cells[v, y] - a * b / n) ** 2 / (a * b / n) for v, a in values.items() for y, b in labels.items())
        assert test["statistic"] == pytest.approx(statistic, rel=1e-9, abs=1e-6)


def test_preview_shows_the_first_records(spark, sf001):
    selected = {r["id_registro"]: r["selected"] for r in feature_jobs.project_selected(spark, sf001).collect()}
    every = sorted((r["id_registro"], r["features"]) for r in feature_jobs.assemble_full(spark, sf001).collect())
    assert sorted(tuple(r) for r in feature_jobs.feature_preview(spark, sf001).collect()) == [(key, x, selected[key]) for key, x in every[:20]]
