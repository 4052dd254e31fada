"""Pearson chi-square tests of independence, one per feature, as aggregates.

Input is long format: one row per (feature, value, target) observation. Each
distinct value is its own category, with no cap on how many there are. The
observed cells are counted with a partial (map-side) aggregate, and the
statistic uses N * (sum over observed cells of O^2 / (row total * column
total) - 1), which accounts for empty cells without building them. The
aggregates follow one another without a join, in doubles, which no count
overflows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenml.functions.stats import p_value_column


def to_long(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """(slot, value, target) rows from wide numeric feature columns."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(features)
    ])
    return df.select(F.explode(pairs).alias("p"), F.col(target).alias("target")).select(
        "p.slot", "p.value", "target"
    )


def chi_square_tests(long: DataFrame, key: str = "slot") -> DataFrame:
    """statistic, dof and p_value per ``key`` from (key, value, target) rows."""
    return statistics_from_cells(long.groupBy(key, "value", "target").agg(F.count(F.lit(1)).alias("o")), key)


def statistics_from_cells(cells: DataFrame, key: str = "slot") -> DataFrame:
    """The same from counted cells: one row per (key, value, target) with its count ``o``."""
    count = F.col("o").cast("double")
    # A value's cells are as many as there are targets, so their list is short.
    values = cells.groupBy(key, "value").agg(
        F.sum(count).alias("r"), F.collect_list(F.struct("target", count.alias("o"))).alias("cells"))
    spread = values.select(key, "r", F.posexplode("cells").alias("pos", "cell"))
    targets = spread.groupBy(key, F.col("cell.target").alias("target")).agg(
        F.sum(F.col("cell.o") * F.col("cell.o") / F.col("r")).alias("s"), F.sum("cell.o").alias("c"),
        F.count_if(F.col("pos") == 0).alias("first_cells"))
    joined = targets.groupBy(key).agg(
        F.sum(F.col("s") / F.col("c")).alias("s"), F.sum("c").alias("n"),
        F.count(F.lit(1)).alias("n_targets"), F.sum("first_cells").alias("n_values"))
    dof = ((F.col("n_values") - 1) * (F.col("n_targets") - 1)).cast("long")
    stat = F.when(dof > 0, F.greatest(F.lit(0.0), F.col("n") * (F.col("s") - 1.0))).otherwise(0.0)
    out = joined.select(key, stat.alias("statistic"), dof.alias("dof"))
    return out.withColumn("p_value", p_value_column("statistic", "dof"))


def rank_by_p_value(k: int, key: str = "slot") -> Column:
    """True for the ``k`` smallest p-values, ties (zeros included) to the lower key.

    The window runs over the per-feature test table, one row per feature.
    """
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col(key).asc())
    return F.row_number().over(w) <= k


def feature_tests(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """slot, feature, statistic, dof, p_value for each feature against ``target``."""
    names = F.array(*[F.lit(f) for f in features])
    tests = chi_square_tests(to_long(df, features, target))
    return tests.select(
        F.col("slot").cast("int"), F.element_at(names, F.col("slot") + 1).alias("feature"),
        "statistic", "dof", "p_value",
    )
