"""Probabilities that match observed shares, by isotonic regression over score levels."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, probability: str, positive: Column) -> IsotonicRegressionModel | None:
    """The rising curve nearest to the observed share of ``positive`` at each value of ``probability``.

    Rows are counted per value first, so the fit sees one row for each (a tree has
    as many as leaves). Neighbouring values whose shares fall instead of rise are
    merged. Rows without a probability or an outcome don't count; without any other there is no curve.
    """
    levels = (scored.select(F.col(probability).alias("level"), positive.cast("double").alias("hit")).dropna()
              .groupBy("level").agg(F.avg("hit").alias("share"), F.count("*").cast("double").alias("n")).persist())
    try:
        if levels.isEmpty():
            return None
        return IsotonicRegression(featuresCol="level", labelCol="share", weightCol="n").fit(levels)
    finally:
        levels.unpersist()


def calibrate(curve: IsotonicRegressionModel | None, scored: DataFrame, probability: str, name: str = "calibrated") -> DataFrame:
    """Add the calibrated probability; between two known values it is interpolated, without a curve it stays as it is."""
    if curve is None:
        return scored.withColumn(name, F.col(probability))
    known = curve.copy().setFeaturesCol(name).setPredictionCol("_curve")
    at = F.coalesce(F.col(probability), F.lit(0.0))
    return (known.transform(scored.withColumn(name, at))
            .withColumn(name, F.when(F.col(probability).isNotNull(), F.col("_curve"))).drop("_curve"))
