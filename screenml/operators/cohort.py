"""Cohort preparation: presence filters, typed projection and quarantine.

Filtering always comes before conversion: a row with a missing model field is
dropped and never reaches a parser, so it can never fail a load. A complete
row whose number is malformed is set aside in a quarantine frame instead of
the cohort; the two frames together account for every complete row once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenml.functions.columns import all_present, parse_value, present
from screenml.schema import CORE_FIELDS, FULL_FIELDS, LABEL, RECORD_ID, FieldSpec, field


def bind_model_fields(raw: DataFrame, fields: Sequence[FieldSpec] = FULL_FIELDS) -> DataFrame:
    """Model fields of bound raw records under their model names, text unchanged."""
    return raw.select(F.col(RECORD_ID), *[F.col(f.raw_name).alias(f.name) for f in fields])


def label_present(raw: DataFrame, label: FieldSpec | None = None) -> DataFrame:
    """Raw rows whose label holds some text (not null, not empty), label unchanged."""
    label = label or field(LABEL)
    return raw.where(present(label.raw_name)).select(
        F.col(RECORD_ID), F.col(label.raw_name).alias(label.name)
    )


def complete_cases(raw: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Raw rows where every field in ``fields`` is present (label included)."""
    return raw.where(all_present([f.raw_name for f in fields]))


def _numeric(fields: Sequence[FieldSpec]) -> list[FieldSpec]:
    return sorted((f for f in fields if f.kind in ("int", "float")), key=lambda f: f.position)


def malformed_count(fields: Sequence[FieldSpec]) -> Column:
    """Number of malformed numeric fields of a complete raw row."""
    total = F.lit(0)
    for f in _numeric(fields):
        total = total + F.when(parse_value(f.raw_name, f.kind).isNull(), 1).otherwise(0)
    return total.cast("int")


def first_malformed(fields: Sequence[FieldSpec]) -> tuple[Column, Column]:
    """(raw field name, raw text) of the first malformed numeric field by position."""
    name = value = None
    for f in _numeric(fields):
        bad = parse_value(f.raw_name, f.kind).isNull()
        name = F.when(bad, F.lit(f.raw_name)) if name is None else name.when(bad, F.lit(f.raw_name))
        value = F.when(bad, F.col(f.raw_name)) if value is None else value.when(bad, F.col(f.raw_name))
    return name, value


def typed_columns(fields: Sequence[FieldSpec]) -> list[Column]:
    return [parse_value(f.raw_name, f.kind, f.codebook).alias(f.name) for f in fields]


def cohort_periods(states: DataFrame, fields: Sequence[FieldSpec] = CORE_FIELDS) -> DataFrame:
    """Periods in which a record was in the cohort with the same typed values.

    ``states`` has one row per record and ``valid_from``, with the raw texts from
    then on. ``valid_to`` is exclusive, and null while the period lasts.
    """
    kept = all_present([f.raw_name for f in fields]) & (malformed_count(fields) == 0)
    order = Window.partitionBy(RECORD_ID).orderBy("valid_from")
    typed = states.select(RECORD_ID, "valid_from", F.when(kept, F.struct(*typed_columns(fields))).alias("values"))
    changes = (typed.withColumn("_before", F.lag("values").over(order))
               .where(~F.col("values").eqNullSafe(F.col("_before"))))
    return (changes.withColumn("valid_to", F.lead("valid_from").over(order)).where(F.col("values").isNotNull())
            .select(RECORD_ID, "valid_from", "valid_to", "values.*"))


@dataclass(frozen=True)
class Cohort:
    """A typed cohort and the complete rows it set aside as malformed."""

    rows: DataFrame
    quarantine: DataFrame


def load_cohort(
    raw: DataFrame,
    fields: Sequence[FieldSpec] = CORE_FIELDS,
    keep: Sequence[str] = (),
) -> Cohort:
    """Typed cohort of complete raw rows, malformed rows quarantined.

    ``rows`` holds id_registro, the typed fields in ``fields`` order, then the
    raw columns named in ``keep`` unchanged. ``quarantine`` holds id_registro,
    recibido, the first malformed field, its raw text, the malformed count
    and the ``keep`` columns.
    Repeated raw rows stay repeated in both.
    """
    complete = complete_cases(raw, fields)
    bad = malformed_count(fields)
    rows = complete.where(bad == 0).select(
        F.col(RECORD_ID), *typed_columns(fields), *[F.col(k) for k in keep]
    )
    name, value = first_malformed(fields)
    quarantine = complete.where(bad > 0).select(
        F.col(RECORD_ID),
        (F.col("recibido") if "recibido" in raw.columns
         else F.lit(None).cast("timestamp")).alias("recibido"),
        name.alias("bad_field"),
        value.alias("bad_value"),
        bad.alias("bad_fields"),
        *[F.col(k) for k in keep if k not in (RECORD_ID, "recibido")],
    )
    return Cohort(rows, quarantine)


def checked_cohort(raw: DataFrame, fields: Sequence[FieldSpec] = CORE_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Both parts of :func:`load_cohort` as one frame, for loads that store them in a single pass.

    ``problem`` is null for cohort rows, and else holds the quarantine's columns.
    """
    bad = malformed_count(fields)
    name, value = first_malformed(fields)
    received = F.col("recibido") if "recibido" in raw.columns else F.lit(None).cast("timestamp")
    problem = F.struct(received.alias("recibido"), name.alias("bad_field"), value.alias("bad_value"), bad.alias("bad_fields"))
    return complete_cases(raw, fields).select(
        F.col(RECORD_ID), *typed_columns(fields), *[F.col(k) for k in keep], F.when(bad > 0, problem).alias("problem"))


def load_core(raw: DataFrame, keep: Sequence[str] = ()) -> Cohort:
    """Core cohort: seven predictors and the label."""
    return load_cohort(raw, CORE_FIELDS, keep)


def load_full(raw: DataFrame, keep: Sequence[str] = ()) -> Cohort:
    """Full cohort: 24 predictors and the label."""
    return load_cohort(raw, FULL_FIELDS, keep)


def first_malformed_row(quarantine: DataFrame):
    """One quarantined row, or None when the load is clean (a bounded probe)."""
    rows = quarantine.select("id_registro", "bad_field", "bad_value").limit(1).collect()
    return rows[0] if rows else None


def strict_cohort(raw: DataFrame, fields: Sequence[FieldSpec] = CORE_FIELDS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """The cohort under the strict rule: any malformed kept row fails the load.

    Only complete rows are checked, so rows dropped by the filter never raise.
    The check runs before anything is written.
    """
    cohort = load_cohort(raw, fields, keep)
    bad = first_malformed_row(cohort.quarantine)
    if bad is not None:
        raise ValueError(
            f"malformed number in kept record {bad['id_registro']}: "
            f"field {bad['bad_field']} = {bad['bad_value']!r}"
        )
    return cohort.rows
