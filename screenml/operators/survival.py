"""Kaplan-Meier survival curves from one row per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(people: DataFrame, group: str, days: str = "days", event: Column | str = "event") -> DataFrame:
    """``group``, ``days``, ``at_risk``, ``events`` and ``survival``, one row per time with an event.

    People without an event count as at risk up to their own time. They are counted
    by group and time first, so a window holds times, not people.
    """
    happened = F.col(event) if isinstance(event, str) else event
    times = people.groupBy(group, days).agg(F.count("*").alias("people"), F.count_if(happened).alias("events"))
    later = Window.partitionBy(group).orderBy(F.desc(days))
    earlier = Window.partitionBy(group).orderBy(days)
    counted = times.withColumn("at_risk", F.sum("people").over(later)).where(F.col("events") > 0)
    return counted.select(group, days, "at_risk", "events",
                          F.product(1 - F.col("events") / F.col("at_risk")).over(earlier).alias("survival"))
