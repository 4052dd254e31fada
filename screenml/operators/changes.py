"""Days on which a series of daily counts shifts to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this count as equal.
EQUAL = 1e-9


def cut_points(counts: np.ndarray, penalty: float) -> list[int]:
    """First positions of the new runs in the cheapest cutting of ``counts``.

    A run of d days with c records costs 2c ln(d / c), what a steady flow leaves
    unexplained, and each cut costs ``penalty``. Among equal costs fewer cuts win,
    then earlier ones. The search goes from the end to the start, so that the first
    cut is decided last. Only days around which the count changes can begin a run.
    """
    days, sums = len(counts), np.concatenate([[0], np.cumsum(counts)])
    # Within a stretch of equal counts, moving a cut to one of its ends never costs more.
    places = np.concatenate([np.flatnonzero(np.diff(counts)) + 1, [days]])
    cost, cuts, following = np.zeros(len(places)), np.full(len(places), -1), np.full(len(places), -1)
    starts = np.concatenate([[0], places[:-1]])
    after = np.zeros(len(places))
    number = np.zeros(len(places), np.int64)
    for at in range(len(starts) - 1, -1, -1):
        ends = places[at:]
        records, length = sums[ends] - sums[starts[at]], ends - starts[at]
        own = np.where(records > 0, 2 * records * np.log(length / np.maximum(records, 1)), 0.0)
        # after[i]: cost of the rest if a run ends at places[i]; nothing follows the last.
        whole = own + after[at:]
        best = np.flatnonzero(whole <= whole.min() + EQUAL * max(1.0, abs(whole.min())))
        best = best[number[at:][best] == number[at:][best].min()][0] + at
        cost[at], cuts[at], following[at] = whole[best - at], number[best], best
        if at:
            after[at - 1], number[at - 1] = cost[at] + penalty, cuts[at] + 1
    found, at = [], 0
    while following[at] != len(places) - 1:
        at = following[at] + 1
        found.append(int(starts[at]))
    return found


def change_points(counts: DataFrame, group: str, first: int, days: int, penalty: float) -> DataFrame:
    """``group``, ``day`` and the mean counts ``before`` and ``after`` of each cut.

    ``counts`` has ``group``, ``day`` (a day number from ``first`` on) and ``n``, at
    most one row per day; other days count as 0. A task holds one group's days.
    """
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days, np.int64)
        series[rows["day"].to_numpy() - first] = rows["n"].to_numpy()
        cuts = cut_points(series, penalty)
        means = [series[a:b].mean() for a, b in zip([0, *cuts], [*cuts, days], strict=True)]
        return pd.DataFrame({group: rows[group].iloc[0], "day": [first + c for c in cuts], "before": means[:-1], "after": means[1:]})

    found = counts.groupBy(group).applyInPandas(search, f"{group} string, day int, before double, after double")
    return found.withColumn("day", F.date_from_unix_date("day"))
