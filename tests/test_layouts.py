"""Inputs in other layouts: part files, too few fields, CSV exports, repeated deliveries."""

from __future__ import annotations

import os

import pytest
from screenml.plans import load_jobs
from screenml.sources import tables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def in_parts(spark, sf001, scratch_dir):
    """The tables, each as a folder of part files."""
    for name in ("screenings", "record_fixes"):
        spark.read.parquet(tables.table_path(sf001, name)).repartition(3).write.parquet(tables.table_path(scratch_dir, name))
    return scratch_dir


def test_load_columns_do_not_count_as_fields(spark, sf001):
    short = tables.screenings(spark, sf001).drop("farmacos_antihipertensivos")
    with pytest.raises(ValueError, match="got 44"):
        tables.bind_raw(short)


def test_other_read_errors_are_raised(spark, scratch_dir):
    assert not tables.table_exists(spark, f"{scratch_dir}/none")
    with open(f"{scratch_dir}/broken.parquet", "w") as f:
        f.write("made-up text that is no table")
    with pytest.raises(Exception):
        tables.table_exists(spark, f"{scratch_dir}/broken.parquet")


def test_csv_keeps_awkward_text(spark, scratch_dir):
    texts = [" ", " a ", 'q"u"o', "a,b", "back\\slash", 'end\\"', "two\nlines", "RIÑON", None, ""]
    raw = spark.createDataFrame([(t, *["x"] * 44) for t in texts], tables.RAW_SCHEMA.names[:45])
    for encoding in ("UTF-8", "ISO-8859-1"):
        tables.write_positional_csv(raw, f"{scratch_dir}/{encoding}", encoding)
        back = tables.read_positional_csv(spark, f"{scratch_dir}/{encoding}", encoding)
        assert sorted(r[0] or "" for r in back.collect()) == sorted(t or "" for t in texts)
        assert back.where(back[0] == "").count() == 0


def test_column_types_and_target_folders(spark, sf001, scratch_dir):
    assert dict(load_jobs.ingest_new_batches(spark, sf001).dtypes)["lote"] == "bigint"
    first = load_jobs.write_partitioned_core_cohort(spark, sf001, scratch_dir).count()
    assert load_jobs.write_partitioned_core_cohort(spark, sf001, scratch_dir).count() == first


def test_exports_are_cut_into_files_for_many_tasks(spark, sf001, scratch_dir):
    raw = tables.screenings(spark, sf001).coalesce(1)
    tables.write_positional_csv(raw, f"{scratch_dir}/export", rows_per_file=500)
    back = tables.read_positional_csv(spark, f"{scratch_dir}/export")
    assert len(back.inputFiles()) == -(-raw.count() // 500) and back.count() == raw.count()
