"""Calibrated probabilities: against merging levels by hand, and on planted overconfident scores (made up)."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenml.operators.calibration import calibrate, fit_calibration
from screenml.plans import model_jobs
from screenml.schema import LABEL
from screenml.sources import tables


def _merged(rows):
    """Share by score, after merging neighbours until shares rise."""
    hits = defaultdict(list)
    for p, y in rows:
        hits[p].append(y)
    blocks = [([p], sum(hits[p]), len(hits[p])) for p in sorted(hits)]
    at = 0
    while at + 1 < len(blocks):
        (a, x, n), (b, y, m) = blocks[at:at + 2]
        if x / n >= y / m:
            blocks[at:at + 2] = [(a + b, x + y, n + m)]
            at = max(at - 1, 0)
        else:
            at += 1
    return {p: x / n for ps, x, n in blocks for p in ps}


def _frame(spark, rows):
    return spark.createDataFrame(rows, "p double, y int")


def test_matches_merging_by_hand_and_mends_overconfidence(spark):
    r = random.Random(6)

    def draw(n):
        shares = [r.randrange(1, 20) / 20 for _ in range(n)]
        # The score exaggerates: it lies further from one half than the true share.
        return [(round(min(1.0, max(0.0, 0.5 + 1.8 * (s - 0.5))), 3), int(r.random() < s)) for s in shares]

    rows, fresh = draw(3000), draw(3000)
    curve = fit_calibration(_frame(spark, [*rows, (None, 1), (0.5, None)]), "p", F.col("y") == 1)
    out = calibrate(curve, _frame(spark, [*fresh, (None, 1)]), "p").collect()
    expected = _merged(rows)
    known = [x for x in out if x.p in expected]
    assert len(known) >= 2900 and all(x.calibrated == pytest.approx(expected[x.p]) for x in known)
    assert [x.calibrated for x in out if x.p is None] == [None]
    error = lambda name: sum((x[name] - x.y) ** 2 for x in out if x.p is not None)
    assert error("calibrated") < 0.95 * error("p")


def test_without_rows_scores_stay(spark):
    none = _frame(spark, [])
    assert fit_calibration(none, "p", F.col("y") == 1) is None
    assert calibrate(None, _frame(spark, [(0.3, 1)]), "p").first().calibrated == 0.3


def test_job(spark, sf001, scratch_dir):
    rows = model_jobs.calibrated_risk(spark, sf001).collect()
    validation = model_jobs.predict_validation(spark, sf001).select("id_registro", "p1", LABEL).collect()
    assert sorted((r.id_registro, r.p_diabetes) for r in rows) == sorted((r.id_registro, r.p1) for r in validation)
    ordered = sorted((r.p_diabetes, r.calibrated) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:], strict=False))
    assert all(0 <= c <= 1 for _, c in ordered)
    spark.read.parquet(tables.table_path(sf001, "screenings")).limit(0).write.parquet(tables.table_path(scratch_dir, "screenings"))
    assert model_jobs.calibrated_risk(spark, scratch_dir).count() == 0
