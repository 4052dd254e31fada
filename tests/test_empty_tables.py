"""Model jobs where nothing can be learnt: an empty table, or a cut-off before all data."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from screenml.plans import model_jobs, promotion_jobs
from screenml.sources import tables

SPLITS = {"training", "test", "validation"}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory, request):
    folder = str(tmp_path_factory.mktemp("empty"))
    source = request.getfixturevalue("sf001")
    for name in ("screenings", "care_sites", "record_fixes", "score_requests"):
        rows = spark.read.parquet(tables.table_path(source, name))
        (rows if name == "score_requests" else rows.limit(0)).write.parquet(tables.table_path(folder, name))
    return folder


def test_evaluation(spark, empty):
    rows = model_jobs.end_to_end(spark, empty).collect()
    assert {(r["split"], r["metric"]) for r in rows} == {(s, m) for s in SPLITS for m in ("accuracy", "rmse", "r2")}
    assert all(r["rows"] == 0 and r["value"] is None for r in rows)
    for job in (model_jobs.validate_model, model_jobs.train_and_evaluate):
        rows = job(spark, empty).collect()
        assert {r["split"] for r in rows} == SPLITS and all(r["rows"] == 0 and set(tuple(r)[2:]) == {None} for r in rows)


def test_promotion(spark, empty, sf001):
    rows = {r["model"]: r for r in promotion_jobs.retrain_and_promote(spark, empty).collect()}
    assert rows["saved"]["kept"] and not rows["retrained"]["kept"] and rows["saved"]["accuracy"] is None
    rows = {r["model"]: r for r in promotion_jobs.retrain_and_promote(spark, sf001, before=datetime(1990, 1, 1, tzinfo=UTC)).collect()}
    assert rows["retrained"]["kept"] and not rows["saved"]["kept"]
    assert rows["saved"]["training_rows"] == 0 and rows["saved"]["accuracy"] is None and rows["retrained"]["accuracy"] > 0.7
