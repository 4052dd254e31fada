"""Incremental and partitioned loads of the core cohort, and retraining after fixes.

Batch ingestion is exactly-once by construction: every load writes a folder of
its own, and a ledger table then records the folder and its batches (``lote``)
in one append. Only recorded folders are read, so what a stopped run left behind
counts for nothing, and its batches are loaded again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.functions.columns import visit_date
from screenml.operators import fixes as X
from screenml.operators.cohort import checked_cohort, load_core
from screenml.operators.metrics import split_metrics
from screenml.schema import CORE_FIELDS, RECORD_ID
from screenml.session import new_run_dir
from screenml.sources import tables

from .common import model_run, write_table

LEDGER_SCHEMA = "lote bigint, load string, loaded_at timestamp"


def _replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def write_partitioned_cohort(rows: DataFrame, path: str) -> None:
    """Store cohort rows in one folder per ``visit_year``, replacing only those years."""
    _replace_partitions(rows, path, "visit_year")


def write_partitioned_core_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Core cohort stored by visit year (null year in its own folder), read back.

    With the ``out_dir`` of an earlier run, the years of this run replace theirs.
    Malformed rows go to a fresh run folder each time.
    """
    run_dir = new_run_dir(spark, "write_partitioned_core_cohort")
    table = f"{out_dir or run_dir}/cohort"
    cohort = load_core(tables.screenings(spark, data_dir), keep=("fecha_consulta",))
    cohort.quarantine.write.parquet(f"{run_dir}/quarantine")
    rows = cohort.rows.withColumn("visit_year", F.year(visit_date("fecha_consulta")).cast("int")) \
        .drop("fecha_consulta")
    write_partitioned_cohort(rows, table)
    return spark.read.parquet(table)


def _ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loaded batches and the load that holds each; empty before the first load."""
    path = f"{table_dir}/_batches"
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    root = f"{table_dir}/cohort"
    loads = [r["load"] for r in _ledger(spark, table_dir).select("load").distinct().collect()]  # one for each commit
    empty = spark.createDataFrame([], tables.RAW_SCHEMA)
    schema = checked_cohort(empty, CORE_FIELDS, keep=("lote",)).schema.add("load", "string").add("quarantined", "boolean")
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/load={name}" for name in sorted(loads)])


def loaded_cohort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cohort rows of all recorded loads, with their ``lote``."""
    return _loaded(spark, table_dir).where("NOT quarantined").drop("problem", "load", "quarantined")


def loaded_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Malformed rows of all recorded loads: record id, ``lote`` and what is wrong."""
    return _loaded(spark, table_dir).where("quarantined").select(RECORD_ID, "lote", "problem.*")


def record_load(batches: DataFrame, table_dir: str, load: str) -> None:
    """Make a written load count, with one file in the ledger."""
    now = F.lit(_dt.datetime.now(_dt.timezone.utc))
    (batches.select("lote", F.lit(load).alias("load"), now.alias("loaded_at"))
     .coalesce(1).write.mode("append").parquet(f"{table_dir}/_batches"))


def load_batches(raw: DataFrame, table_dir: str, batches: DataFrame) -> None:
    """Load the given batches in one pass over ``raw``, cohort and malformed rows side by side."""
    load = uuid.uuid4().hex
    rows = checked_cohort(raw.join(batches, "lote", "left_semi"), CORE_FIELDS, keep=("lote",))
    (rows.withColumn("quarantined", F.col("problem").isNotNull())
     .write.mode("errorifexists").partitionBy("quarantined").parquet(f"{table_dir}/cohort/load={load}"))
    record_load(batches, table_dir, load)


def ingest(spark: SparkSession, raw: DataFrame, table_dir: str, batches_per_commit: int = 100_000) -> int:
    """Append every unloaded batch of ``raw`` to the cohort table in ``table_dir``.

    Batches are taken in increasing ``lote`` order, ``batches_per_commit`` per
    load. Returns the number of batches loaded. Safe to rerun or resume at
    any point: recorded batches are skipped, those of a stopped load are loaded
    anew, and with no new batch nothing changes. Batches that arrive during a run wait
    for the next.
    """
    pending = write_table(raw.select("lote").distinct().join(_ledger(spark, table_dir), "lote", "left_anti"),
                          f"{new_run_dir(spark, 'ingest')}/pending")
    rest, done = pending, 0
    while True:
        first, last, n = (rest.orderBy("lote").limit(batches_per_commit)
                          .agg(F.min("lote"), F.max("lote"), F.count("*")).first())
        if not n:
            return done
        # The range lets the scan skip what holds only other batches.
        taken = F.col("lote").between(first, last)
        load_batches(raw.where(taken), table_dir, pending.where(taken))
        rest, done = pending.where(F.col("lote") > last), done + n


def ingest_new_batches(spark: SparkSession, data_dir: str, initial_through: int | None = None) -> DataFrame:
    """Build a cohort table from batches up to L, then append all newer batches once."""
    raw = tables.screenings(spark, data_dir)
    run_dir = new_run_dir(spark, "ingest_new_batches")
    if initial_through is None:
        bounds = raw.agg(F.min("lote"), F.max("lote")).first()
        initial_through = (bounds[0] + bounds[1]) // 2 if bounds[0] is not None else 0
    ingest(spark, raw.where(F.col("lote") <= initial_through), run_dir)
    ingest(spark, raw, run_dir)
    return loaded_cohort(spark, run_dir)


def retrain_with_fixes_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and accuracy per split before and after applying record fixes."""
    before = model_run(spark, data_dir, "retrain_with_fixes_delta")
    corrected, rejects = X.apply_fixes(tables.screenings(spark, data_dir),
                                       tables.record_fixes(spark, data_dir))
    rejects.write.parquet(f"{before.run_dir}/rejected_fixes")
    corrected.write.parquet(f"{before.run_dir}/corrected_screenings")
    after = model_run(spark, data_dir, "retrain_with_fixes_delta",
                      raw=tables.read_screenings(spark, f"{before.run_dir}/corrected_screenings"))
    b = split_metrics(before.scored()).select(
        "split", F.col("rows").alias("rows_before"), F.col("accuracy").alias("accuracy_before"))
    a = split_metrics(after.scored()).select(
        "split", F.col("rows").alias("rows_after"), F.col("accuracy").alias("accuracy_after"))
    return b.join(a, "split").select("split", "rows_before", "rows_after", "accuracy_before",
                                     "accuracy_after")
