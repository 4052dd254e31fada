"""Intermediate tables in the shared folder.

Staging cuts the lineage, so a lost executor costs a reread rather than a
recomputation, and it fixes row numbers that later steps refer to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from screenml.session import new_run_dir


def stage(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a fresh shared folder and return a reader of that table."""
    path = new_run_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
