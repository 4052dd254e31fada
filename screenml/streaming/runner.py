"""Running micro-batch streams with exactly-once table outputs.

Streams read table folders with a fixed schema. Per-batch outputs go to
``<table>/batch_id=<n>`` folders written in overwrite mode, so a batch that is
replayed after a restart (same id, same input offsets from the checkpoint)
replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenml.sources.tables import table_exists


def read_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                max_files_per_trigger: int = 256) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``.

    Files named ``<table>.parquet`` or ``<table>-*.parquet`` belong to the
    table, and so do the part files in folders of these names; each trigger
    takes up to ``max_files_per_trigger`` new files.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{folder}/{table}{{.parquet,-*.parquet}}"))


def write_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Idempotent per-batch output: replaces ``root/batch_id=<n>``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/batch_id={batch_id}")


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str) -> None:
    """Process everything available now through ``process``, then stop.

    Offsets and committed batch ids live in ``checkpoint``; running again
    resumes after the last committed batch.
    """
    query = (stream.writeStream.queryName(name)
             .foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema: str | StructType | None = None) -> DataFrame:
    """All per-batch outputs under ``root`` without the batch id column."""
    if schema is not None and not table_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch_id")
