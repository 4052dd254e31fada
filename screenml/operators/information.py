"""Choosing predictors by what each tells about the label that the chosen ones don't.

Mutual information comes from counts of value combinations. Values are few (codes,
or tenths of the rows), so every table of counts is small, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TENTHS, FEW, RANGES, EQUAL = 10, 20, 1000, 1e-12


def rows_below(counts: DataFrame) -> DataFrame:
    """Adds ``below``, the rows with a smaller value, to counts ``n`` by ``slot`` and ``value``.

    Totals run within one of many ranges of values first, then over the ranges before it.
    """
    ends = counts.groupBy("slot").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)  # halves cannot overflow
    ranged = counts.join(F.broadcast(ends), "slot").select(
        "slot", "value", "n", F.when(F.col("high") > F.col("low"), F.floor(share * RANGES)).otherwise(0).alias("range"))
    before = Window.partitionBy("slot").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("slot", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("slot", "range").agg(F.sum("n").alias("n")).select("slot", "range", F.sum("n").over(before).alias("earlier"))
    return (ranged.withColumn("own", F.sum("n").over(within)).join(ranges, ["slot", "range"])
            .select("slot", "value", "n", (F.coalesce("own", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("below")))


def coarse(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Features as few values: those with more than 20 are numbered by the tenth of all rows they begin in."""
    pairs = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value")) for i, c in enumerate(features)])
    counts = rows.select(F.explode(pairs).alias("p")).groupBy("p.slot", "p.value").agg(F.count("*").alias("n"))
    below = rows_below(counts)
    sizes = counts.groupBy("slot").agg(F.count("*").alias("values"), F.sum("n").alias("total")).where(F.col("values") > FEW)
    tenth = F.floor(TENTHS * F.col("below") / F.col("total"))
    begins: dict[int, list[float]] = {}
    for r in below.join(F.broadcast(sizes), "slot").groupBy("slot", tenth.alias("tenth")).agg(F.min("value").alias("value")).collect():
        begins.setdefault(r["slot"], []).append(r["value"])  # at most ten for each feature
    number = lambda c, cuts: sum(((F.col(c) >= v).cast("int") for v in sorted(cuts)[1:]), F.lit(0))
    return rows.select(*[(number(c, begins[i]) if i in begins else F.col(c)).cast("double").alias(c) for i, c in enumerate(features)],
                       F.col(label).alias(label))


def _information(cells: np.ndarray) -> float:
    """Information, in nats, that x gives about y when z is known; columns x, y, z and the count."""
    x, y, z, n = cells.T

    def total(*keys: np.ndarray) -> np.ndarray:
        _, place = np.unique(np.stack(keys, axis=1), axis=0, return_inverse=True)
        return np.bincount(place.ravel(), weights=n)[place.ravel()]

    return max(0.0, float((n * np.log(n * total(z) / (total(x, z) * total(y, z)))).sum() / n.sum()))


def _informations(rows: DataFrame, features: Sequence[str], label: str, given: str | None) -> list[float]:
    pairs = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).alias("x")) for i, c in enumerate(features)])
    cells = (rows.select(F.explode(pairs).alias("p"), F.col(label).cast("double").alias("y"), (F.col(given) if given else F.lit(0.0)).alias("z"))
             .groupBy("p.slot", "p.x", "y", "z").agg(F.count("*").cast("double").alias("n")).collect())  # at most 20 x 20 values by label
    slots, counts = np.array([r["slot"] for r in cells]), np.array([tuple(r)[1:] for r in cells])
    return [_information(counts[slots == i]) for i in range(len(features))]


def choose_features(rows: DataFrame, features: Sequence[str], label: str, k: int) -> list[tuple[int, float, float]]:
    """Slot, relevance and gain of ``k`` features in order of choice; ``rows`` is a stored table of :func:`coarse`.

    A feature's gain is what it tells about the label alone, or beside any one of those chosen before, whichever is least.
    """
    if rows.isEmpty():
        return []
    relevance = _informations(rows, features, label, None)
    gain, chosen = list(relevance), []
    while len(chosen) < min(k, len(features)):
        left = [i for i in range(len(features)) if i not in [c[0] for c in chosen]]
        best = max(gain[i] for i in left)
        slot = next(i for i in left if gain[i] >= best - EQUAL)
        chosen.append((slot, relevance[slot], gain[slot]))
        if len(chosen) < k:
            gain = [min(g) for g in zip(gain, _informations(rows, features, label, features[slot]), strict=True)]
    return chosen
