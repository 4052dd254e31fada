"""Laws the tree jobs must satisfy, checked on the smallest table set.

Model outputs have no closed form, so these tests check invariants, held-out
accuracy floors and brute-force recomputations instead of exact rows.
"""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from screenml.plans import model_jobs as M
from screenml.plans.load_jobs import retrain_with_fixes_delta


def floor(rows: int) -> float:
    return 0.87 if rows >= 10_000 else 0.75


def test_train_and_evaluate(spark, sf001):
    out = {r["split"]: r for r in M.train_and_evaluate(spark, sf001).collect()}
    assert set(out) == {"training", "test", "validation"}
    for r in out.values():
        assert r["accuracy"] >= floor(r["rows"])
    baseline = {r["split"]: r for r in M.baseline_majority_accuracy(spark, sf001).collect()}
    assert all(out[s]["rows"] == baseline[s]["rows"] for s in out)
    assert out["validation"]["accuracy"] > baseline["validation"]["accuracy"]


def test_end_to_end_metrics_agree(spark, sf001):
    rows = M.end_to_end(spark, sf001).collect()
    assert len(rows) == 9
    by = {(r["split"], r["metric"]): r["value"] for r in rows}
    for split in ("training", "test", "validation"):
        assert by[(split, "rmse")] ** 2 >= 1 - by[(split, "accuracy")] - 1e-12


def test_predict_validation_laws(spark, sf001):
    rows = M.predict_validation(spark, sf001).collect()
    assert rows
    correct = 0
    for r in rows:
        ps = [r["p1"], r["p2"], r["p3"]]
        assert abs(sum(ps) - 1) < 1e-9 and all(0 <= p <= 1 for p in ps)
        assert r["prediction"] == float(1 + max(range(3), key=lambda i: (ps[i], -i)))
        correct += r["prediction"] == r["DIABETES"]
    assert correct / len(rows) >= floor(len(rows))


def test_confusion_and_auc(spark, sf001):
    pred = M.predict_validation(spark, sf001).collect()
    conf = M.confusion_matrix(spark, sf001).collect()
    assert sum(r["rows"] for r in conf) == len(pred)
    # Brute-force AUC over all positive/negative pairs of the validation rows.
    pos = [r["p1"] for r in pred if r["DIABETES"] == 1]
    neg = [r["p1"] for r in pred if r["DIABETES"] != 1]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    auc = M.roc_auc_validation(spark, sf001).first()
    assert auc["positives"] == len(pos) and auc["rows"] == len(pred)
    assert auc["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    cal = M.calibration_by_probability(spark, sf001).collect()
    assert sum(r["rows"] for r in cal) == len(pred)


def test_feature_importance(spark, sf001):
    rows = {r["feature"]: r["importance"] for r in M.feature_importance(spark, sf001).collect()}
    assert len(rows) == 7 and abs(sum(rows.values()) - 1) < 1e-9
    assert max(rows, key=rows.get) == "GLICEMIA"


def test_model_roundtrip_is_identical(spark, sf001):
    rows = M.model_persistence_roundtrip(spark, sf001).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] and r["p_before"] == r["p_after"]
                        for r in rows)


def test_cross_validation_and_depth_grid(spark, sf001):
    folds = M.cross_validated_accuracy(spark, sf001).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert all(r["accuracy"] >= floor(r["eval_rows"]) for r in folds)
    grid = M.depth_grid_search(spark, sf001).collect()
    assert sorted(r["max_depth"] for r in grid) == list(range(1, 9))
    chosen = [r for r in grid if r["chosen"]]
    assert len(chosen) == 1
    best = max(grid, key=lambda r: (r["test_accuracy"], -r["max_depth"]))
    assert chosen[0]["max_depth"] == best["max_depth"]


def test_bootstrap_interval(spark, sf001):
    r = M.bootstrap_accuracy_interval(spark, sf001).first()
    assert r["lower"] <= r["accuracy"] <= r["upper"]
    half = 1.96 * (r["accuracy"] * (1 - r["accuracy"]) / r["n"]) ** 0.5
    assert r["lower"] == pytest.approx(r["accuracy"] - half, abs=0.01)
    assert r["upper"] == pytest.approx(r["accuracy"] + half, abs=0.01)


def test_site_breakdowns(spark, sf001):
    sites = M.metrics_by_site(spark, sf001).collect()
    total = sum(r["rows"] for r in sites)
    assert sum(r["correct"] for r in sites) / total >= floor(total)
    assert sum(1 for r in sites if r["sede"] is None) <= 1
    per_site = M.per_site_models(spark, sf001).collect()
    assert per_site and all(r["train_rows"] > 0 for r in per_site)
    weighted = [r for r in per_site if r["accuracy"] is not None]
    n = sum(r["validation_rows"] for r in weighted)
    if n >= 10_000:
        assert sum(r["accuracy"] * r["validation_rows"] for r in weighted) / n >= 0.85
    assert all(0 <= r["accuracy"] <= 1 for r in weighted)


def test_other_predictor_sets(spark, sf001):
    for job in (M.full_feature_training,):
        for r in job(spark, sf001).collect():
            assert r["accuracy"] >= floor(r["rows"])
    delta = retrain_with_fixes_delta(spark, sf001).collect()
    assert {r["split"] for r in delta} == {"training", "test", "validation"}
    for r in delta:
        assert r["accuracy_before"] >= floor(r["rows_before"])
        assert r["accuracy_after"] >= floor(r["rows_after"])


def test_random_split_shares(spark, sf01):
    df = M.random_three_way_split(spark, sf01)
    n = df.count()
    shares = {r["split"]: r["count"] / n for r in df.groupBy("split").count().collect()}
    for split, w in (("training", 0.7), ("test", 0.2), ("validation", 0.1)):
        assert abs(shares[split] - w) <= 3 * (w * (1 - w) / n) ** 0.5
    again = M.random_three_way_split(spark, sf01)
    assert df.exceptAll(again).count() == 0
    assert df.select(F.col("split")).distinct().count() == 3
