"""Chi-square statistics and p-values against closed forms and MLlib."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from screenml.functions.stats import chi2_p_value
from screenml.operators.chisquare import feature_tests, statistics_from_cells


def test_two_by_two_table(spark):
    rows = [(0, 1)] * 30 + [(0, 2)] * 10 + [(1, 1)] * 20 + [(1, 2)] * 40
    out = feature_tests(spark.createDataFrame(rows, "a int, y int"), ["a"], "y").first()
    assert out["statistic"] == pytest.approx(16.666667, abs=1e-6)
    assert out["dof"] == 1
    assert out["p_value"] == pytest.approx(4.455709e-05, rel=1e-6)


def test_constant_predictor(spark):
    rows = [(7, 1), (7, 2), (7, 2)]
    out = feature_tests(spark.createDataFrame(rows, "a int, y int"), ["a"], "y").first()
    assert (out["statistic"], out["dof"], out["p_value"]) == (0.0, 0, 1.0)


def test_far_tail_is_exactly_zero():
    assert chi2_p_value(5000.0, 4) == 0.0
    assert chi2_p_value(0.0, 3) == 1.0


def test_matches_mllib_on_random_table(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 6), rng.randint(0, 30), rng.choice([1, 2, 2, 3])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, y int")
    ours = {r["slot"]: r for r in feature_tests(df, ["a", "b"], "y").collect()}
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="f").transform(df)
    ref = ChiSquareTest.test(vec, "f", "y", flatten=True).collect()
    for r in ref:
        mine = ours[r["featureIndex"]]
        assert mine["statistic"] == pytest.approx(r["statistic"], rel=1e-9)
        assert mine["dof"] == r["degreesOfFreedom"]
        assert mine["p_value"] == pytest.approx(r["pValue"], rel=1e-6, abs=1e-12)


def test_counts_beyond_four_billion(spark):
    big = 5_000_000_000
    cells = [(0, 0.0, 1, 3 * big), (0, 0.0, 2, big), (0, 1.0, 1, 2 * big), (0, 1.0, 2, 4 * big)]
    out = statistics_from_cells(spark.createDataFrame(cells, "slot int, value double, target int, o long")).first()
    assert out["statistic"] == pytest.approx(10 * big / 6, rel=1e-9) and out["dof"] == 1 and out["p_value"] == 0.0


def test_one_scan_and_no_join(spark, sf001):
    df = spark.read.parquet(f"{sf001}/care_sites.parquet").select("nivel", F.col("activa").cast("int").alias("activa"))
    plan = feature_tests(df, ["nivel"], "activa")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1


def test_very_many_degrees_of_freedom():
    assert chi2_p_value(2e9, 2_000_000_000) == pytest.approx(0.5, abs=1e-4)
