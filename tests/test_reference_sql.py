"""Every job with reference SQL returns exactly the rows DuckDB computes.

Run on the smallest scale and on the odd-row copy of the tables (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from screenml.catalog import JOBS
from tests.oracle import SQL_DIR, compare, reference_sql

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def test_every_sql_file_names_a_job():
    assert set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, sf001, name):
    assert compare(JOBS[name](spark, sf001), reference_sql(name), sf001) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd_rows(spark, odd, name):
    assert compare(JOBS[name](spark, odd), reference_sql(name), odd) == []
