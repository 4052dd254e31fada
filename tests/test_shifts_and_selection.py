"""Shifts of predictors over the years, and training on selected predictors, against plain calculations."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from screenml.functions.columns import visit_date
from screenml.operators.cohort import load_full
from screenml.operators.model import fit_tree, score
from screenml.operators.split import SPLITS, assign_split
from screenml.plans import common, feature_jobs, report_jobs
from screenml.schema import CORE_FIELDS, FULL_PREDICTORS, LABEL
from screenml.sources import tables


def _chi_square(pairs):
    """Statistic and degrees of freedom of a contingency table."""
    cells, rows, columns = Counter(pairs), Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    expected = lambda a, b: rows[a] * columns[b] / len(pairs)
    statistic = sum((cells[a, b] - expected(a, b)) ** 2 / expected(a, b) for a in rows for b in columns)
    return statistic, (len(rows) - 1) * (len(columns) - 1)


def test_drift_of_every_column(spark, sf001):
    records = (common.distinct_core_cohort(spark, sf001, "fecha_consulta")
               .withColumn("year", F.year(visit_date("fecha_consulta"))).where("year IS NOT NULL").collect())
    found = {r["column_name"]: r for r in report_jobs.drift_by_year(spark, sf001).collect()}
    assert set(found) == {f.name for f in CORE_FIELDS}
    for name, r in found.items():
        statistic, dof = _chi_square([(x[name], x["year"]) for x in records])
        assert r["statistic"] == pytest.approx(statistic, rel=1e-9, abs=1e-6) and r["dof"] == dof
        assert 0 <= r["p_value"] <= 1


def test_training_on_selected_predictors(spark, sf001):
    full = assign_split(load_full(tables.screenings(spark, sf001)).rows).persist()
    training = full.where("split = 'training'")
    tests = {r["feature"]: r for r in feature_jobs.chi_square_table(training).collect()}
    data = training.collect()
    for name, r in tests.items():
        assert r["statistic"] == pytest.approx(_chi_square([(x[name], x[LABEL]) for x in data])[0], rel=1e-9, abs=1e-6)
    chosen = sorted(tests, key=lambda name: (tests[name]["p_value"], tests[name]["slot"]))[:8]
    chosen = [name for name in FULL_PREDICTORS if name in chosen]
    right, rows = Counter(), Counter()
    for x in score(fit_tree(training, chosen), full).select("split", LABEL, "prediction").collect():
        rows[x["split"]] += 1
        right[x["split"]] += x[LABEL] == x["prediction"]
    found = {r["split"]: r for r in feature_jobs.selected_feature_training(spark, sf001).collect()}
    assert set(found) == set(SPLITS)
    for split, r in found.items():
        assert r["rows"] == rows[split] and r["features"].split(",") == chosen
        # Rows may reach the fit in another order, which can move a cut between equally good ones.
        assert r["accuracy"] == pytest.approx(right[split] / rows[split], abs=0.02)
