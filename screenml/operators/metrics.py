"""Evaluation of scored rows: accuracy, RMSE, R², confusion, AUC, calibration.

Every metric is one grouped aggregate over scored rows, so a single pass
serves all splits and metrics. Undefined values (empty input, a constant
label) come back as null rather than NaN or an exception.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenml.operators.split import SPLITS
from screenml.schema import LABEL


def _metric_aggs(label: str, prediction: str) -> list[Column]:
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    n = F.count(F.lit(1))
    sse = F.sum((y - p) * (y - p))
    sst = F.var_pop(y) * n
    return [
        n.alias("rows"),
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.when(n > 0, F.sqrt(sse / n)).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
    ]


def split_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction",
                  by: str = "split", groups: Sequence[str] = SPLITS) -> DataFrame:
    """rows, accuracy, rmse and r2 per group; every group in ``groups`` appears.

    Codes are treated as numbers for rmse and r2. An empty group has 0 rows
    and null metrics.
    """
    spark = scored.sparkSession
    agg = scored.groupBy(by).agg(*_metric_aggs(label, prediction))
    names = spark.createDataFrame([(g, i) for i, g in enumerate(groups)], f"{by} string, _order int")
    return (names.join(agg, by, "left")
            .select(by, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "accuracy", "rmse", "r2", "_order")
            .orderBy("_order").drop("_order"))


def long_metrics(metrics: DataFrame, by: str = "split",
                 names: Sequence[str] = ("accuracy", "rmse", "r2")) -> DataFrame:
    """Unpivot per-split metrics into (split, metric, value, rows) rows."""
    return metrics.unpivot([by, "rows"], list(names), "metric", "value").select(
        by, "metric", F.col("value").cast("double"), F.col("rows").cast("long")
    )


def confusion(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Counts of (true code, predicted code) pairs that occur."""
    return scored.groupBy(
        F.col(label).cast("long").alias(label), F.col(prediction).cast("long").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def roc_auc(scored: DataFrame, positive: Column, score: str) -> DataFrame:
    """Area under the ROC curve by rank statistics, ties counting one half.

    Rows are aggregated per distinct score first (a partial aggregate), then
    cumulative negative counts over the ordered score levels give, for each
    level, the negatives scoring strictly lower. The number of score levels
    is bounded by the model's distinct outputs (its leaves for a tree).
    """
    levels = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    from pyspark.sql import Window

    w = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    total = ranked.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"),
    )
    return total.select(
        (F.coalesce("positives", F.lit(0)) + F.coalesce("negatives", F.lit(0))).cast("long").alias("rows"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / F.col("positives").cast("double") / F.col("negatives")).alias("auc"),
    )
