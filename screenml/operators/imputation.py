"""Estimates for missing numbers and codes from a row's other columns.

Every column is regressed on all others, again and again: the first estimates are
the known averages, and each round's estimates feed the next round's regressions
until the estimates settle. A regression needs nothing but summed products, so a
round is one pass over the stored rows that returns a small table of sums, whatever
the number of rows. Codes take part as shares of each known code, which add up to
one, and get the code with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-3
SHARES = 64


@dataclass(frozen=True)
class Layout:
    """How columns map to places: one for a number, one for each known code of a coded column."""

    size: int
    means: np.ndarray
    spreads: np.ndarray
    low: np.ndarray
    high: np.ndarray
    codes: dict[int, np.ndarray]

    def __post_init__(self) -> None:
        places, owners = [], []
        for column in range(self.size):
            n = len(self.codes.get(column, [0]))
            places.append(slice(len(owners), len(owners) + n))
            owners += [column] * n
        object.__setattr__(self, "places", places)
        object.__setattr__(self, "owners", np.array(owners, np.int64))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Rows of places, a constant last; whatever is missing stays NaN."""
        out = np.full((len(values), len(self.owners) + 1), np.nan)
        out[:, -1] = 1.0
        for column, at in enumerate(self.places):
            own = values[:, column]
            if column in self.codes:
                out[:, at] = np.where(np.isnan(own)[:, None], np.nan, own[:, None] == self.codes[column]) - self.means[at]
            else:
                out[:, at.start] = (own - self.means[at.start]) / self.spreads[column]
        return out

    def filled(self, values: np.ndarray, rounds: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places after all rounds of estimates, and which of them are estimates."""
        rows = self.spread(values)
        missing = np.isnan(rows)
        rows[missing] = 0.0  # the average
        for weights in rounds:
            rows = np.where(missing, rows @ weights, rows)
        return rows, missing

    def estimates(self, rows: np.ndarray) -> np.ndarray:
        """Numbers within their known range, and known codes; NaN where a column has no known value."""
        out = np.empty((len(rows), self.size))
        for column, at in enumerate(self.places):
            if column in self.codes:
                known = self.codes[column]
                out[:, column] = known[np.argmax(rows[:, at] + self.means[at], axis=1)] if len(known) else np.nan
            else:
                out[:, column] = np.clip(rows[:, at.start] * self.spreads[column] + self.means[at.start], self.low[column], self.high[column])
        return out


def layout_of(rows: DataFrame, columns: Sequence[str], coded: Sequence[str]) -> Layout:
    """Ranges, averages and known codes of ``columns``, from one aggregate and one small count by code."""
    values = {c: F.col(c).cast("double") for c in columns}
    stats = rows.agg(*[f(v).alias(f"{n}_{c}") for c, v in values.items()
                       for n, f in (("mean", F.avg), ("spread", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    pairs = F.array(*[F.struct(F.lit(columns.index(c)).alias("column"), values[c].alias("code")) for c in coded])
    counts = (rows.select(F.explode(pairs).alias("p")).where("p.code is not null").groupBy("p.column", "p.code")
              .agg(F.count("*").alias("n")).collect())  # as many as there are codes
    codes, means = {}, []
    number = lambda name: np.array([np.nan if stats[f"{name}_{c}"] is None else stats[f"{name}_{c}"] for c in columns], float)
    for i, c in enumerate(columns):
        if c in coded:
            found = sorted((r["code"], r["n"]) for r in counts if r["column"] == i)
            codes[i] = np.array([code for code, _ in found])
            means += [n / sum(n for _, n in found) for _, n in found]
        else:
            means.append(number("mean")[i])
    spreads = number("spread")
    return Layout(len(columns), np.nan_to_num(np.array(means)) if means else np.empty(0), np.where(spreads > 0, spreads, 1.0),
                  number("low"), number("high"), codes)


def _matrix(batch: pd.Series) -> np.ndarray:
    return np.stack(batch.to_numpy()).astype(float)


def _sums(values: DataFrame, layout: Layout, rounds: Sequence[np.ndarray]) -> np.ndarray:
    """By column, the summed products of all places over the rows in which the column is known."""
    width = len(layout.owners) + 1

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((layout.size + 1, width, width))
        for batch in batches:
            if len(batch):
                rows, missing = layout.filled(_matrix(batch["v"]), rounds)
                sums[-1] += rows.T @ rows
                for column, at in enumerate(layout.places):
                    gone = rows[missing[:, at].any(axis=1)]
                    sums[column] += gone.T @ gone
        yield pd.DataFrame({"part": np.arange(len(sums)), "share": TaskContext.get().partitionId() % SHARES, "s": list(sums.reshape(len(sums), -1))})

    # Tasks are added up in shares, so neither a task nor the driver receives all of them.
    total = F.reduce(F.collect_list("s"), F.array_repeat(F.lit(0.0), width * width), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    parts = values.mapInPandas(add, "part int, share int, s array<double>").groupBy("part", "share").agg(total.alias("s"))
    sums = np.zeros((layout.size + 1, width, width))
    for r in parts.toLocalIterator():
        sums[r["part"]] += np.array(r["s"]).reshape(width, width)
    return sums[-1] - sums[:-1]


def _solved(sums: np.ndarray, layout: Layout) -> np.ndarray:
    """Weights that estimate each place from the places of all other columns."""
    weights = np.zeros(sums.shape[1:])
    for column, at in enumerate(layout.places):
        others = np.flatnonzero(np.append(layout.owners, -1) != column)
        products, rows = sums[column], max(sums[column][-1, -1], 1.0)
        left = products[np.ix_(others, others)] + RIDGE * rows * np.eye(len(others))
        weights[others, at] = np.linalg.solve(left, products[others, at])
    return weights


def fit_estimates(values: DataFrame, layout: Layout, most_rounds: int = 8, tolerance: float = 0.01) -> list[np.ndarray]:
    """Weights of each round. ``values`` is a stored table with an array ``v`` of all columns as doubles."""
    rounds: list[np.ndarray] = []
    while len(rounds) < most_rounds:
        rounds.append(_solved(_sums(values, layout, rounds), layout))
        if len(rounds) > 1 and np.abs(rounds[-1] - rounds[-2]).max() < tolerance:
            break
    return rounds


def estimates_column(values: Column, layout: Layout, rounds: Sequence[np.ndarray]) -> Column:
    """An estimate for every column of a row, as an array; null where the column has no known value."""
    @F.pandas_udf("array<double>")
    def estimated(batch: pd.Series) -> pd.Series:
        if not len(batch):
            return pd.Series([], dtype=object)
        return pd.Series(list(layout.estimates(layout.filled(_matrix(batch), rounds)[0])))

    return F.transform(estimated(values), lambda x: F.nanvl(x, F.lit(None).cast("double")))


def impute(rows: DataFrame, columns: Sequence[str], coded: Sequence[str]) -> DataFrame:
    """``rows`` with every missing value of ``columns`` estimated, and ``filled``, the names of those.

    ``rows`` is a stored table. Known values stay as they are. A column without any known value stays null.
    """
    columns = list(columns)
    packed = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in columns])
    layout = layout_of(rows, columns, coded)
    rounds = fit_estimates(rows.select(packed.alias("v")), layout)
    types = dict(rows.dtypes)
    whole = lambda c, x: F.round(x).cast("bigint") if types[c] == "bigint" else x
    estimated = rows.withColumn("_estimates", estimates_column(packed, layout, rounds))
    gaps = [F.when(F.col(c).isNull() & F.col("_estimates")[i].isNotNull(), F.lit(c)) for i, c in enumerate(columns)]
    return estimated.select(
        *[F.coalesce(c, whole(c, F.col("_estimates")[columns.index(c)])).alias(c) if c in columns else F.col(c) for c in rows.columns],
        F.array_compact(F.array(*gaps)).alias("filled"))
