"""Restart and rerun safety of batch ingestion, partitioned writes and streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from screenml.operators.cohort import load_core
from screenml.plans import load_jobs
from screenml.plans.load_jobs import ingest, write_partitioned_cohort
from screenml.sources import tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_resumes_without_loss_or_duplicates(spark, sf001, scratch_dir, monkeypatch):
    raw = tables.screenings(spark, sf001)
    expected = load_core(raw, keep=("lote",)).rows
    lotes = sorted(r[0] for r in raw.select("lote").distinct().collect())
    cut = lotes[len(lotes) // 3]
    ingest(spark, raw.where(F.col("lote") <= cut), scratch_dir)
    # A run stopped after its first commit, then resumed twice.
    load = load_jobs.load_batches

    def once(*args):
        monkeypatch.setattr(load_jobs, "load_batches", stopped)
        load(*args)

    def stopped(*args):
        raise InterruptedError

    monkeypatch.setattr(load_jobs, "load_batches", once)
    with pytest.raises(InterruptedError):
        ingest(spark, raw, scratch_dir, batches_per_commit=50)
    monkeypatch.setattr(load_jobs, "load_batches", load)
    ingest(spark, raw, scratch_dir, batches_per_commit=50)
    assert ingest(spark, raw, scratch_dir) == 0
    assert same_rows(load_jobs.loaded_cohort(spark, scratch_dir), expected)
    assert same_rows(load_jobs.loaded_quarantine(spark, scratch_dir).select("id_registro", "lote"),
                     load_core(raw, keep=("lote",)).quarantine.select("id_registro", "lote"))


def test_a_load_counts_once_it_is_recorded(spark, sf001, scratch_dir, monkeypatch):
    raw = tables.screenings(spark, sf001)

    def stopped(*args):
        raise InterruptedError

    record = load_jobs.record_load
    monkeypatch.setattr(load_jobs, "record_load", stopped)
    with pytest.raises(InterruptedError):
        ingest(spark, raw, scratch_dir)
    assert load_jobs.loaded_cohort(spark, scratch_dir).count() == 0
    monkeypatch.setattr(load_jobs, "record_load", record)
    assert ingest(spark, raw, scratch_dir) == raw.select("lote").distinct().count()
    # One folder for each load, however many batches it has, and one of the stopped load.
    assert len([f for f in os.listdir(f"{scratch_dir}/cohort") if f.startswith("load=")]) == 2
    assert same_rows(load_jobs.loaded_cohort(spark, scratch_dir), load_core(raw, keep=("lote",)).rows)


def test_partitioned_rewrite_keeps_other_years(spark, sf001, scratch_dir):
    rows = load_core(tables.screenings(spark, sf001)).rows.withColumn(
        "visit_year", F.when(F.col("EDAD") < 50, 2020).otherwise(2021))
    path = os.path.join(scratch_dir, "by_year")
    write_partitioned_cohort(rows, path)
    write_partitioned_cohort(rows.where("visit_year = 2021"), path)
    assert same_rows(spark.read.parquet(path), rows)


def _landing_folder(spark, sf001, folder, table, parts, order):
    """Copy a table into ``parts`` files, in the given row order, to replay as arrivals."""
    df = spark.read.parquet(tables.table_path(sf001, table)).orderBy(*order)
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"_tmp{i}"))
        written = [f for f in os.listdir(os.path.join(folder, f"_tmp{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"_tmp{i}", written[0]),
                  os.path.join(folder, f"{table}-{i:03d}.parquet"))
