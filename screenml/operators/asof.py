"""What was known at a moment: the latest facts before each question, by group.

Facts are numbered by time within their group, with running totals, so that the
last ``k`` are a difference of two totals. Totals run within an hour first and over
the hours after that, which splits a group of any size over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def numbered_events(questions: DataFrame, facts: DataFrame) -> DataFrame:
    """Questions and facts in one frame, each with the facts up to it: ``position``, ``total`` and ``latest``.

    Both hold ``group`` and ``at``; questions a ``key``, facts an ``order`` among
    equal times and a whole ``value``. A question comes before facts of its instant.
    """
    events = questions.select("group", "at", "key", F.lit(None).cast("string").alias("order"), F.lit(None).cast("decimal(20,0)").alias("value"),
                              F.lit(0).alias("fact")).unionByName(
        facts.select("group", "at", F.lit(None).cast(questions.schema["key"].dataType).alias("key"), "order",
                     F.col("value").cast("decimal(20,0)").alias("value"), F.lit(1).alias("fact")))
    events = events.withColumn("hour", F.floor(F.unix_micros("at") / _HOUR))
    seen = lambda: [F.sum("fact").alias("n"), F.sum("value").alias("sum"), F.max(F.when(F.col("fact") == 1, F.col("at"))).alias("last")]
    earlier = Window.partitionBy("group").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("group", "hour").agg(*seen()).select(
        "group", "hour", F.sum("n").over(earlier).alias("n_before"), F.sum("sum").over(earlier).alias("sum_before"), F.max("last").over(earlier).alias("last_before"))
    within = Window.partitionBy("group", "hour").orderBy("at", "fact", "order").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("decimal(20,0)")
    running = events.select("*", F.sum("fact").over(within).alias("n"), F.sum("value").over(within).alias("sum"),
                            F.max(F.when(F.col("fact") == 1, F.col("at"))).over(within).alias("last"))
    return running.join(hours, ["group", "hour"]).select(
        "group", "key", "fact", (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("position"),
        (F.coalesce("sum", zero) + F.coalesce("sum_before", zero)).alias("total"), F.coalesce("last", "last_before").alias("latest"))


def mean_of_latest(events: DataFrame, k: int) -> DataFrame:
    """``key``, ``records`` (up to ``k``), ``latest`` and ``level``, the mean value of the latest facts before each question.

    ``events`` is a stored table of :func:`numbered_events`.
    """
    older = events.where("fact = 1").select("group", F.col("position").alias("_left_out"), F.col("total").alias("_total"))
    asked = events.where("fact = 0").withColumn("_left_out", F.col("position") - k)
    records = F.least("position", F.lit(k))
    total = (F.col("total") - F.coalesce("_total", F.lit(0).cast("decimal(20,0)"))).cast("double")
    return asked.join(older, ["group", "_left_out"], "left").select(
        "key", records.cast("long").alias("records"), "latest", F.when(records > 0, total / records).alias("level"))
