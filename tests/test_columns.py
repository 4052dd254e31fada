"""Parsing, recoding and date rules on hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from screenml.functions.columns import (
    present, recode, strict_double, strict_long, utc_day, visit_date, week_start,
)
from screenml.schema import CARDIO_RISK, ETHNICITY, KIDNEY_STAGE, YES_NO


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_integers(spark):
    values = ["54", "+54", "054", " 54 ", "-3", "27.5", "27.0", "1e3", "NA", " ", "54_0",
              "", None, "54\n", "١٢", "99999999999999999999"]
    expected = [54, 54, 54, 54, -3, None, None, None, None, None, None, None, None, None, None, None]
    assert one_column(spark, values, strict_long) == expected


def test_strict_decimals(spark):
    values = ["12.5", "1e3", "2E1", " 7 ", "-0.25", "12,5", "nan", "inf", "NA", ".5", "1e999", None]
    expected = [12.5, 1000.0, 20.0, 7.0, -0.25, None, None, None, None, None, None, None]
    assert one_column(spark, values, strict_double) == expected


def test_exact_recodes(spark):
    assert one_column(spark, ["Afrocolombiano", "Blanco", "Indigena", "Mestizo", "Indígena",
                              "Mestizo ", "mestizo", "Otro", None],
                      lambda c: recode(c, ETHNICITY)) == [1, 2, 3, 4, 5, 5, 5, 5, None]
    assert one_column(spark, ["Si", "No", "SI", "Sí", "NA", " "],
                      lambda c: recode(c, YES_NO)) == [1, 2, 3, 3, 3, 3]
    assert one_column(spark, ["ALTO", "INTERMEDIO", "LATENTE", "MUY ALTO", "BAJO"],
                      lambda c: recode(c, CARDIO_RISK)) == [1, 2, 3, 4, 5]
    # The damaged spelling holds U+FFFD where Ñ should be.
    assert one_column(spark, ["ERC LEVE", "ERC MODERADA", "ERC SEVERA", "NORMAL", "RIÑON TERMINAL",
                              "RI�ON TERMINAL", "ERC  LEVE"],
                      lambda c: recode(c, KIDNEY_STAGE)) == [1, 2, 3, 4, 5, 6, 6]


def test_presence(spark):
    assert one_column(spark, ["x", " ", "", None], present) == [True, True, False, False]


def test_visit_dates(spark):
    values = ["2020-02-29", " 2021-03-04 ", "04/03/2021", "2021-02-30", "31/02/2020", "2021/03/04",
              "2021-3-4", "", None]
    expected = [dt.date(2020, 2, 29), dt.date(2021, 3, 4), dt.date(2021, 3, 4), None, None, None,
                None, None, None]
    assert one_column(spark, values, visit_date) == expected


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 15)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    for d, w in zip(range(1, 15), got):
        assert w.weekday() == 0 and 0 <= (dt.date(2024, 1, d) - w).days < 7


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        assert df.select(utc_day("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
