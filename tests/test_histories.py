"""Record histories, onset at the next visit, pseudonyms and tree promotion."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from screenml.operators import fixes as X
from screenml.operators.cohort import cohort_periods, load_core
from screenml.operators.records import first_received
from screenml.plans import fix_jobs, patient_jobs, promotion_jobs
from screenml.schema import CORE_FIELDS, RAW_FIELDS
from screenml.sources import tables
from tests.test_cohort import GOOD

DAY = [datetime(2021, 1, 1) + timedelta(days=i) for i in range(10)]


def test_history_of_built_records(spark):
    raw = spark.createDataFrame(
        [tuple(dict(GOOD, id_registro=r).get(n) for n in RAW_FIELDS) + (1, at) for r, at in (("A", DAY[2]), ("A", DAY[5]), ("B", DAY[1]))],
        tables.RAW_SCHEMA)
    fixes = spark.createDataFrame([
        (1, "A", 35, "30", DAY[0], "u"),    # before the record: holds from its beginning
        (2, "A", 35, None, DAY[3], "u"),    # leaves the cohort
        (4, "A", 35, "31", DAY[4], "u"), (3, "A", 35, "x", DAY[4], "u"),  # the larger id wins
        (5, "A", 35, " 31 ", DAY[6], "u"), (5, "A", 35, " 31 ", DAY[6], "u"),  # same value, delivered twice
        (6, "C", 35, "33", DAY[6], "u"), (7, "B", 99, "33", DAY[6], "u"), (8, "B", 5, "S0002", DAY[6], "u"),
    ], tables.RECORD_FIXES_SCHEMA)
    found = cohort_periods(X.field_history(raw, fixes, [f.position for f in CORE_FIELDS]))
    assert sorted((r["id_registro"], r["valid_from"], r["valid_to"], r["IMC"]) for r in found.collect()) == [
        ("A", DAY[2], DAY[3], 30), ("A", DAY[4], None, 31), ("B", DAY[1], None, 28)]


def test_open_periods_are_the_corrected_cohort(spark, sf001, odd):
    for folder in (sf001, odd):
        history = fix_jobs.cohort_history(spark, folder)
        corrected, _ = X.apply_fixes(first_received(tables.screenings(spark, folder)), tables.record_fixes(spark, folder))
        columns = ["id_registro", *[f.name for f in CORE_FIELDS]]
        assert Counter(history.where("valid_to is null").select(columns).collect()) == Counter(load_core(corrected).rows.select(columns).collect())
        assert history.where("valid_to <= valid_from").isEmpty()


def test_onset_examples_match_a_plain_search(spark, sf001):
    records = patient_jobs.distinct_core_records(spark, sf001).withColumn("visit_date", patient_jobs.visit_date("fecha_consulta"))
    visits = defaultdict(list)
    for r in records.where("visit_date is not null").collect():
        visits[r["id_paciente"]].append((r["visit_date"], r["DIABETES"], r["id_registro"]))
    expected = set()
    for own in visits.values():
        for day, code, record in own:
            later = [d for d, _, _ in own if d > day]
            if code == 2 and later and not any(c == 1 and d <= day for d, c, _ in own):
                expected.add((record, min(later), int(any(c == 1 and d == min(later) for d, c, _ in own))))
    found = patient_jobs.next_visit_onset(spark, sf001).collect()
    assert expected and {(r["id_registro"], r["next_date"], r["onset"]) for r in found} == expected and len(found) == len(expected)
    assert all(0 <= r["p_onset"] <= 1 for r in found)
    assert len({(r["id_paciente"], r["split"]) for r in found}) == len({r["id_paciente"] for r in found})


def test_pseudonyms_and_small_groups(spark, sf001):
    # A made-up key.
    value = spark.range(1).select(patient_jobs.pseudonym(F.lit("P1"), b"made-up key")).first()[0]
    assert value == hmac.new(b"made-up key", b"P1", hashlib.sha256).hexdigest()
    rows = spark.createDataFrame([("a", None), ("b", None), ("c", 1), ("c", 1), ("d", 2)], "patient string, g int")
    assert Counter(r["patient"] for r in patient_jobs.withhold_small_groups(rows, ["g"], "patient", 2).collect()) == Counter("ab")
    groups = defaultdict(set)
    shared = patient_jobs.deidentified_cohort(spark, sf001, k=3)
    for r in shared.collect():
        groups[r["age_band"], r["GENERO"], r["ETNIA"], r["region"]].add(r["patient"])
    assert groups and min(map(len, groups.values())) >= 3


def test_better_tree_is_promoted_and_a_tie_keeps_the_saved_one(spark, sf001, scratch_dir):
    store = f"{scratch_dir}/store"
    first = {r["model"]: r for r in promotion_jobs.retrain_and_promote(spark, sf001, store).collect()}
    assert first["retrained"]["kept"] == (first["retrained"]["accuracy"] > first["saved"]["accuracy"])
    assert first["saved"]["kept"] != first["retrained"]["kept"]
    assert first["saved"]["training_rows"] < first["retrained"]["training_rows"]
    current = promotion_jobs.saved_tree(spark, store)
    assert current["version"] == (2 if first["retrained"]["kept"] else 1)
    promotion_jobs.promote(spark, store, current["path"], first["retrained"]["training_rows"])
    drift = promotion_jobs.model_drift_by_batch(spark, sf001, store).collect()
    assert sum(r["rows"] for r in drift) == first["saved"]["rows"] and len({r["baseline"] for r in drift}) == 1
    assert promotion_jobs.saved_tree(spark, store)["version"] == current["version"] + 1
