"""Column expressions for presence tests, strict parsing, recodes and dates.

Everything here builds plain Catalyst expressions, so filters reach the scan
and projections stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenml.schema import Codebook

# Integer text: optional sign and ASCII digits, after trimming spaces.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when the text is neither null nor empty; a lone space is present."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def all_present(columns) -> Column:
    """Conjunction of :func:`present` over ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(c)
    return cond


def trim_spaces(c: str | Column) -> Column:
    return F.trim(col(c))


def strict_long(c: str | Column) -> Column:
    """Parse integer text strictly; null when malformed or out of range."""
    t = trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def strict_double(c: str | Column) -> Column:
    """Parse decimal text strictly; null when malformed or not finite."""
    t = trim_spaces(c)
    v = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v
    )


def parse_value(c: str | Column, kind: str, codebook: Codebook | None = None) -> Column:
    """Typed value of a raw text by kind; null means malformed (or missing)."""
    if kind == "int":
        return strict_long(c)
    if kind == "float":
        return strict_double(c)
    if kind == "code":
        return recode(c, codebook)
    raise ValueError(f"unknown field kind {kind!r}")


def recode(c: str | Column, codebook: Codebook) -> Column:
    """Exact-match recode; null stays null, any other text gets the default."""
    c = col(c)
    expr = None
    for text, code in codebook.codes:
        expr = (F.when(c == F.lit(text), F.lit(code)) if expr is None
                else expr.when(c == F.lit(text), F.lit(code)))
    expr = expr.when(c.isNotNull(), F.lit(codebook.default))
    return expr.cast("long")


def visit_date(c: str | Column) -> Column:
    """Visit date from trimmed YYYY-MM-DD or DD/MM/YYYY text; null otherwise."""
    t = trim_spaces(c)
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(DMY_DATE_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))
    )


def clean_site(c: str | Column) -> Column:
    """Site code trimmed of spaces and upper-cased; null stays null."""
    return F.upper(trim_spaces(c))


def utc_day(ts: str | Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def micros_after_midnight(ts: str | Column, day: str | Column) -> Column:
    """Microseconds from UTC midnight of ``day`` to timestamp ``ts``."""
    return F.unix_micros(col(ts)) - F.unix_date(col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def week_start(day: str | Column) -> Column:
    """The Monday starting the week of a date."""
    d = col(day)
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))
