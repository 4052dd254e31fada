"""Cohort loading on hand-built raw records: filter before parse, quarantine, CSV input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from screenml.operators.cohort import checked_cohort, load_core, load_full, strict_cohort
from screenml.plans.common import write_cohort
from screenml.schema import N_RAW_FIELDS, RAW_FIELDS
from screenml.sources.tables import (
    RAW_SCHEMA, bind_raw, read_positional_csv, read_screenings, table_path, write_positional_csv,
)

GOOD = {
    "edad": "54", "id_registro": "R1", "genero": "1", "etnia": "Mestizo", "zona": "Urbana",
    "escolaridad": "3", "fumador": "No", "diabetes": "Si", "has": "No", "htadm": "No",
    "glicemia": "150", "enf_coronaria": "No", "t_sistolica": "120", "t_diastolica": "80",
    "colesterol_total": "200", "trigliceridos": "150.5", "rcv_global": "ALTO",
    "glicemia_ayuno": "120", "perimetro_abdominal": "100", "peso": "80", "talla": "170",
    "imc": "28", "creatinina": "1", "microalbuminuria": "10.5", "estado_irc": "NORMAL",
    "farmacos_antihipertensivos": "1", "id_paciente": "P1",
}


def raw_frame(spark, changes):
    """Raw rows: one complete, valid record per entry of ``changes``, with edits applied."""
    rows = []
    for i, change in enumerate(changes):
        rec = dict(GOOD, id_registro=f"R{i}")
        rec.update(change)
        rows.append(tuple(rec.get(n) for n in RAW_FIELDS) + (1, None))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_filter_comes_before_parsing(spark):
    raw = raw_frame(spark, [
        {},                                  # kept
        {"diabetes": ""},                    # dropped: label empty
        {"diabetes": None, "imc": "27.5"},   # dropped, malformed value never parsed
        {"etnia": "Indígena"},               # kept, catch-all code
        {"diabetes": "Sí"},                  # kept, label 3
        {"edad": " +054 "},                  # kept, 54
        {"imc": "27.0"},                     # quarantined
        {"creatinina": ""},                  # kept in core only
    ])
    core = load_core(raw)
    rows = {r["id_registro"]: r for r in core.rows.collect()}
    assert set(rows) == {"R0", "R3", "R4", "R5", "R7"}
    assert rows["R3"]["ETNIA"] == 5 and rows["R4"]["DIABETES"] == 3 and rows["R5"]["EDAD"] == 54
    q = core.quarantine.collect()
    assert [(r["id_registro"], r["bad_field"], r["bad_value"], r["bad_fields"]) for r in q] == [
        ("R6", "imc", "27.0", 1)]
    full_ids = {r["id_registro"] for r in load_full(raw).rows.collect()}
    assert full_ids == {"R0", "R3", "R4", "R5"}


def test_strict_load_fails_only_on_kept_rows(spark):
    clean = raw_frame(spark, [{}, {"diabetes": None, "edad": "abc"}])
    assert strict_cohort(clean).count() == 1
    dirty = raw_frame(spark, [{}, {"glicemia": "s/d"}])
    with pytest.raises(ValueError, match="glicemia"):
        strict_cohort(dirty)


def test_both_parts_are_stored_in_one_pass(spark, scratch_dir):
    raw = raw_frame(spark, [{}, {"imc": "27.0", "edad": "x"}, {"diabetes": ""}, {}])
    for name, rows in (("some", raw), ("none", raw.where("false"))):
        kept = write_cohort(checked_cohort(rows), scratch_dir, name)
        expected = load_core(rows)
        assert kept.columns == expected.rows.columns and sorted(kept.collect()) == sorted(expected.rows.collect())
    aside = spark.read.parquet(f"{scratch_dir}/some").where("quarantined = 'true'").select("id_registro", "problem.*")
    assert aside.collect() == load_core(raw).quarantine.collect()


def test_repeated_records_stay_repeated(spark):
    raw = raw_frame(spark, [{}, {}])
    raw = raw.withColumn("id_registro", F.lit("SAME"))
    assert load_core(raw).rows.count() == 2


def test_binding_is_by_position(spark):
    raw = raw_frame(spark, [{}])
    renamed = raw.toDF(*[f"c{i}" for i in range(len(raw.columns))])
    a = bind_raw(raw).collect()
    b = bind_raw(renamed).collect()
    assert [tuple(r)[:N_RAW_FIELDS] for r in a] == [tuple(r)[:N_RAW_FIELDS] for r in b]
    with pytest.raises(ValueError):
        bind_raw(raw.select(raw.columns[:30]))


def test_csv_source_reads_by_position(spark, scratch_dir):
    header = ",".join(f"h{i}" for i in range(N_RAW_FIELDS))
    rec = [GOOD.get(n, "") for n in RAW_FIELDS]
    rec[RAW_FIELDS.index("estado_irc")] = "RIÑON TERMINAL"
    path = os.path.join(scratch_dir, "raw.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ",".join(rec) + "\n")
    full = load_full(read_positional_csv(spark, path)).rows.first()
    assert full["ESTADO_IRC"] == 5 and full["EDAD"] == 54 and full["TRIGLICERIDOS"] == 150.5
    latin = os.path.join(scratch_dir, "latin.csv")
    with open(latin, "w", encoding="latin-1") as fh:
        fh.write(header + "\n" + ",".join(rec) + "\n")
    damaged = load_full(read_positional_csv(spark, latin)).rows.first()
    assert damaged["ESTADO_IRC"] == 6
    assert load_full(read_positional_csv(spark, latin, encoding="ISO-8859-1")).rows.first()["ESTADO_IRC"] == 5


def test_csv_without_line_breaks_is_shared_by_tasks(spark, sf001, scratch_dir):
    raw = read_screenings(spark, table_path(sf001, "screenings")).where("coalesce(observaciones, '') not like '%\n%'")
    write_positional_csv(raw.coalesce(1), scratch_dir + "/raw")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        shared, whole = (read_positional_csv(spark, scratch_dir + "/raw", line_breaks=b) for b in (False, True))
        tasks = lambda df: df.select(F.spark_partition_id()).distinct().count()
        assert tasks(shared) > 2 and tasks(whole) == 1
        assert shared.exceptAll(whole).count() == 0 and shared.count() == whole.count() == raw.count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
