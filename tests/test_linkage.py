"""Links between patient ids against planted ones. All patients and measurements are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from screenml.plans.patient_jobs import EXAM_FIELDS, linked_patients
from screenml.schema import RAW_COLUMNS
from screenml.sources.tables import RAW_SCHEMA

RANGES = {"edad": (20, 90), "genero": (0, 1), "glicemia": (70, 180), "colesterol_total": (120, 280), "trigliceridos": (60, 300),
          "t_sistolica": (95, 170), "t_diastolica": (55, 105), "peso": (45, 110), "talla": (145, 190), "perimetro_abdominal": (65, 125)}


def exams(r: random.Random, patients: int) -> list[dict]:
    return [{"id_paciente": f"P{i:05}", "sede": f"S{r.randrange(3):04}", "fecha_consulta": f"2021-03-{r.randrange(1, 11):02}",
             **{f: str(r.randint(*RANGES[f])) for f in EXAM_FIELDS}} for i in range(patients)]


def screenings(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(c) for c in RAW_COLUMNS) for row in rows], RAW_SCHEMA)


def test_planted_ids_are_linked_and_others_are_not(spark):
    r = random.Random(3)
    rows = exams(r, 3000)
    planted = set()
    for i, row in enumerate(r.sample(rows, 120)):
        again = row | {"id_paciente": f"Q{i:05}"}
        for f in r.sample(EXAM_FIELDS, i % 3):  # up to two values differ or are missing
            again[f] = r.choice([None, "", "s/d", str(r.randint(*RANGES[f]))])
        rows.append(again)
        planted.add((again["id_paciente"], row["id_paciente"]))
    found = {(x.id_paciente, x.same_as) for x in linked_patients(spark, screenings(spark, rows + rows[:50])).collect()}
    assert len(found & planted) >= 0.95 * len(planted)
    assert len(found - planted) <= 0.02 * len(found)


def test_nothing_is_linked_where_all_patients_differ(spark):
    assert linked_patients(spark, screenings(spark, exams(random.Random(4), 3000))).count() == 0
    assert linked_patients(spark, screenings(spark, [])).count() == 0
    empty = [{"id_paciente": f"P{i}", "sede": "S0001", "fecha_consulta": "2021-03-01"} for i in range(50)]
    assert linked_patients(spark, screenings(spark, empty)).count() == 0


def test_a_panel_that_many_ids_share_gives_one_link_each(spark):
    rows = exams(random.Random(5), 1000)
    rows += [rows[0] | {"id_paciente": f"Q{i:05}"} for i in range(400)]
    found = linked_patients(spark, screenings(spark, rows)).where(F.col("id_paciente").startswith("Q"))
    assert found.count() == 400 and found.select("same_as").distinct().count() == 1
