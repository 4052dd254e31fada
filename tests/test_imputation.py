"""Estimated gaps: laws of the job, and how well hidden known values are recovered."""

from __future__ import annotations

import math

import numpy as np
import pytest

from screenml.operators.imputation import impute
from screenml.plans.common import write_table
from screenml.schema import FULL_FIELDS, LABEL

CODED = [f.name for f in FULL_FIELDS if f.kind == "code" and f.name != LABEL]
HIDDEN = ("GLICEMIA", "PERIMETRO_ABDOMINAL", "PESO", "TALLA", "IMC")


def test_linear_columns_and_odd_tables(spark, scratch_dir):
    rows = [(i, i % 7, (i % 7) * 2.0 + i % 5, i % 5, 1 + i % 2, None) for i in range(600)]
    rows = [(i, None if i % 11 == 0 else a, None if i % 13 == 0 else b, c, None if i % 17 == 0 else d, e) for i, a, b, c, d, e in rows]
    schema = "key long, a long, b double, c long, code long, none long"
    for n, part in enumerate((rows, rows[:1], [], [(1, *[None] * 5)])):
        table = write_table(spark.createDataFrame(part, schema), f"{scratch_dir}/t{n}")
        found = impute(table, ["a", "b", "c", "code", "none"], ["code"]).collect()
        assert len(found) == len(part)
        for r in found:
            assert r["none"] is None and "none" not in r["filled"]
            if n == 0 and "a" in r["filled"] and "b" not in r["filled"]:
                assert r["a"] == r["key"] % 7
            if n == 0 and r["filled"] == ["b"]:
                assert r["b"] == pytest.approx(r["key"] % 7 * 2 + r["key"] % 5, abs=0.2)
