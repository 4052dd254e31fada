"""Record-level helpers: distinct records, visit dates and site matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenml.schema import RECORD_ID


def first_received(df: DataFrame, key: str = RECORD_ID, order: str = "recibido") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value.

    Uses a grouped ``min_by`` over a struct of the row, a partial aggregate:
    each task keeps one candidate per key before the shuffle, and no group is
    ever collected whole.
    """
    others = [c for c in df.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_best")
    return df.groupBy(key).agg(best).select(key, "_best.*").select(*df.columns)


def split_by_key(rows: DataFrame, hashes: DataFrame, key: str = RECORD_ID, most: int = 3_000_000) -> tuple[DataFrame, DataFrame]:
    """Rows whose hashed ``key`` is in the one column of ``hashes``, and all others.

    Up to ``most`` hashes are sent to the rows, so that wide rows stay where they are.
    """
    hashes = hashes.toDF("_hash")
    near = F.broadcast(hashes) if hashes.count() <= most else hashes
    return tuple(rows.join(near, F.xxhash64(key) == F.col("_hash"), how) for how in ("left_semi", "left_anti"))


def first_received_rows(stored: DataFrame, key: str = RECORD_ID, order: str = "recibido") -> DataFrame:
    """:func:`first_received` for wide rows of a stored table, which is read several times.

    Only rows whose key occurs again are grouped and shuffled; a hash of the key tells
    them, and a collision merely sends a single row along.
    """
    again = stored.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    repeated, single = split_by_key(stored, again, key)
    return single.unionByName(first_received(repeated, key, order))
