"""Train / test / validation assignment.

The default split hashes a record key, so a row's split depends only on its
key: it is independent of row order, partitioning and the other rows, and
repeated records always land together. A seeded random split is offered for
inputs without a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenml.schema import RECORD_ID

SPLITS = ("training", "test", "validation")
DEFAULT_SEED = 42
BUCKETS = 10_000
# Bucket bounds of the 70 / 20 / 10 split.
DEFAULT_BOUNDS = (7_000, 9_000)


def hash_bucket(key: str | Column = RECORD_ID, seed: int = DEFAULT_SEED,
                buckets: int = BUCKETS) -> Column:
    """First 8 hex digits of md5('<seed>:' || key) as an unsigned integer, mod buckets."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")


def split_of(bucket: Column, bounds: Sequence[int] = DEFAULT_BOUNDS) -> Column:
    lo, hi = bounds
    return (F.when(bucket < lo, F.lit(SPLITS[0]))
            .when(bucket < hi, F.lit(SPLITS[1]))
            .otherwise(F.lit(SPLITS[2])))


def assign_split(df: DataFrame, key: str = RECORD_ID, seed: int = DEFAULT_SEED,
                 bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Add ``bucket`` and ``split`` columns from a hash of ``key``."""
    return df.withColumn("bucket", hash_bucket(key, seed)).withColumn(
        "split", split_of(F.col("bucket"), bounds)
    )


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.2, 0.1),
                 seed: int | None = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` column drawn at random with the given weights.

    Each row draws one uniform number, so every row lands in exactly one split
    and the split is reproducible for the same data and layout when seeded.
    """
    total = float(sum(weights))
    # One uniform draw per row, stored first: each branch of a CASE would
    # otherwise draw its own number and skew the shares.
    drawn = df.withColumn("_u", F.rand(seed) if seed is not None else F.rand())
    u = F.col("_u")
    cum = 0.0
    expr = None
    for name, w in zip(SPLITS[: len(weights) - 1], weights[:-1]):
        cum += w / total
        expr = F.when(u < cum, F.lit(name)) if expr is None else expr.when(u < cum, F.lit(name))
    expr = expr.otherwise(F.lit(SPLITS[len(weights) - 1]))
    return drawn.withColumn("split", expr).drop("_u")
