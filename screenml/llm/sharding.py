"""Weighted rendezvous hashing of records over shards.

Every shard draws a score for a record's key and the highest score wins, so a
record's shard depends on its key and the shard list alone. A new shard only
takes the records for which it draws the highest score; no other record moves.
Rows with a null key all go to one shard; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenml.llm.staging import stage

BLOCK_BITS = 14


def _draw(key: Column, shard: int, weight: float) -> Column:
    """ln(u) / weight for u in (0, 1): the largest wins with odds equal to its weight."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return F.struct((F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (from 0) of a key, for one positive weight per shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("give every shard a positive weight")
    draws = [_draw(key, i, w) for i, w in enumerate(weights)]
    return (draws[0] if len(draws) == 1 else F.greatest(*draws))["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    Rows are numbered within blocks of at most 2**14 neighbours, and each block
    starts where the shard's earlier blocks end, so no shard is sorted in one
    task and a key that repeats many times does no harm.
    """
    placed = stage(rows.withColumn("_block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "slots")
    earlier = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy(shard, "_block").agg(F.count("*").alias("_n"))
              .select(shard, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin")))
    order = Window.partitionBy("_block", shard).orderBy(F.lit(0))
    return (placed.withColumn("_k", F.row_number().over(order)).join(begins, ["_block", shard])
            .withColumn(slot, F.col("_begin") + F.col("_k") - 1).drop("_block", "_k", "_begin"))
