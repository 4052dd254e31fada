"""Cohort reports: prevalence, patients, drift, summaries and leakage checks.

"Distinct core records" are the rows the core load keeps, one per record id
(the first received copy): repeats of a record count once in these reports.
Aggregates group on small keys after a map-side partial aggregate, so a very
large site or region never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.functions.columns import all_present, clean_site, present, recode, visit_date
from screenml.operators.chisquare import chi_square_tests
from screenml.operators.cohort import load_cohort, malformed_count
from screenml.operators.records import first_received
from screenml.schema import (
    CORE_FIELDS, FULL_FIELDS, LABEL, RECORD_ID, ZONE, field,
)
from screenml.sources import tables

_KEEP = ("id_paciente", "sede", "zona", "fecha_consulta", "recibido")


def distinct_core_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Typed core records with raw context fields, one per record id.

    Only the named ``columns`` (all, if none are named) travel to the grouping.
    """
    rows = load_cohort(tables.screenings(spark, data_dir), CORE_FIELDS, keep=_KEEP).rows
    return first_received(rows.select(RECORD_ID, *columns, "recibido") if columns else rows)


def _label_counts():
    d = F.col(LABEL)
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(d == 1).alias("yes"),
        F.count_if(d == 2).alias("no"),
    ]


def _prevalence(yes: str = "yes", known: str = "known"):
    return F.when(F.col(known) > 0, F.col(yes) / F.col(known))


def prevalence_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence per matched care site, plus one row for unmatched sites."""
    records = distinct_core_records(spark, data_dir, "sede", LABEL)
    per_code = records.groupBy(clean_site("sede").alias("site")).agg(
        *_label_counts(), F.count_if(F.col(LABEL) == 3).alias("other")
    )
    sites = tables.care_sites(spark, data_dir).select("sede", "nombre", "region")
    joined = per_code.join(sites, per_code.site == sites.sede, "left")
    out = joined.groupBy("sede", "nombre", "region").agg(
        F.sum("records").alias("records"), F.sum("yes").alias("yes"),
        F.sum("no").alias("no"), F.sum("other").alias("other"),
    )
    return out.select(
        "sede", "nombre", "region",
        *[F.col(c).cast("long").alias(c) for c in ("records", "yes", "no", "other")],
        F.when(F.col("yes") + F.col("no") > 0, F.col("yes") / (F.col("yes") + F.col("no")))
        .alias("prevalence"),
    )


def prevalence_rollup_region_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence by site region and patient zone, with region subtotals and a total."""
    records = distinct_core_records(spark, data_dir, "sede", "zona", LABEL)
    zone = F.when(present("zona"), recode("zona", ZONE)).otherwise(F.lit(0)).cast("int")
    per_code = records.groupBy(clean_site("sede").alias("site"), zone.alias("zona")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(LABEL) == 1).alias("yes"),
        F.count_if(F.col(LABEL).isin(1, 2)).alias("known"),
    )
    sites = tables.care_sites(spark, data_dir).select("sede", "region")
    cells = per_code.join(sites, per_code.site == sites.sede, "left").select(
        F.coalesce("region", F.lit("UNMATCHED")).alias("region"), "zona", "records", "yes", "known"
    )
    rolled = cells.rollup("region", "zona").agg(
        F.sum("records").alias("records"), F.sum("yes").alias("yes"), F.sum("known").alias("known"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, "region").otherwise("total")
    return rolled.select(
        level.alias("level"), "region", F.col("zona").cast("int"),
        F.col("records").cast("long"), F.col("yes").cast("long"),
        _prevalence().alias("prevalence"),
    )


def prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence and mean glucose per visit year (null year for undated records)."""
    records = distinct_core_records(spark, data_dir, "fecha_consulta", LABEL, "GLICEMIA")
    out = records.groupBy(F.year(visit_date("fecha_consulta")).alias("year")).agg(
        *_label_counts(), F.avg("GLICEMIA").alias("mean_glicemia")
    )
    return out.select(
        F.col("year").cast("int"), F.col("records").cast("long"), F.col("yes").cast("long"),
        F.col("no").cast("long"),
        F.when(F.col("yes") + F.col("no") > 0, F.col("yes") / (F.col("yes") + F.col("no")))
        .alias("prevalence"),
        "mean_glicemia",
    )


def age_band_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence and mean BMI per ten-year age band and sex."""
    records = distinct_core_records(spark, data_dir, "EDAD", "GENERO", "IMC", LABEL)
    band = (F.col("EDAD") - F.pmod(F.col("EDAD"), F.lit(10))).cast("long")
    out = records.groupBy(band.alias("band"), F.col("GENERO")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(LABEL) == 1).alias("yes"),
        F.count_if(F.col(LABEL).isin(1, 2)).alias("known"),
        F.avg("IMC").alias("mean_imc"),
    )
    return out.select("band", "GENERO", F.col("records").cast("long"), F.col("yes").cast("long"),
                      _prevalence().alias("prevalence"), "mean_imc")


def latest_visit_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest core record, visit count and first visit date."""
    records = distinct_core_records(spark, data_dir, "id_paciente", "fecha_consulta", "GLICEMIA", "IMC", LABEL).withColumn(
        "visit_date", visit_date("fecha_consulta")
    )
    rank = F.struct(F.col("visit_date").isNotNull(), F.col("visit_date"), F.col("recibido"),
                    F.col(RECORD_ID))
    latest = F.max_by(F.struct(RECORD_ID, "visit_date", LABEL, "GLICEMIA", "IMC"), rank)
    out = records.groupBy("id_paciente").agg(
        F.count(F.lit(1)).alias("visits"), F.min("visit_date").alias("first_visit"),
        latest.alias("_l"),
    )
    return out.select("id_paciente", F.col("visits").cast("long"), "first_visit", "_l.*")


def incident_diabetes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients first recorded without diabetes and recorded with it at a later visit."""
    records = (distinct_core_records(spark, data_dir, "id_paciente", "fecha_consulta", "GLICEMIA", LABEL)
               .select("id_paciente", visit_date("fecha_consulta").alias("d"), LABEL, "GLICEMIA")
               .where(F.col("d").isNotNull()))
    first_no = records.where(F.col(LABEL) == 2).groupBy("id_paciente").agg(
        F.min("d").alias("first_no")
    )
    later_yes = (records.where(F.col(LABEL) == 1).join(first_no, "id_paciente")
                 .where(F.col("d") > F.col("first_no")))
    out = later_yes.groupBy("id_paciente", "first_no").agg(
        F.min(F.struct(F.col("d").alias("d"), (-F.col("GLICEMIA")).alias("neg_g"))).alias("_m")
    )
    return out.select(
        "id_paciente", "first_no", F.col("_m.d").alias("first_yes_after"),
        F.datediff(F.col("_m.d"), F.col("first_no")).cast("int").alias("days_between"),
        (-F.col("_m.neg_g")).cast("long").alias("glicemia_at_yes"),
    )


def drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each core column against the visit year."""
    records = (distinct_core_records(spark, data_dir, "fecha_consulta", *[f.name for f in CORE_FIELDS])
               .withColumn("year", F.year(visit_date("fecha_consulta")))
               .where(F.col("year").isNotNull()))
    columns = [f.name for f in CORE_FIELDS]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    long = records.select(F.explode(pairs).alias("p"), F.col("year").alias("target")).select(
        "p.column_name", "p.value", "target"
    )
    return chi_square_tests(long, key="column_name")


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean, sample stddev and distinct values of each core column."""
    rows = load_cohort(tables.screenings(spark, data_dir), CORE_FIELDS).rows
    columns = [f.name for f in CORE_FIELDS]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])
    long = rows.select(F.explode(pairs).alias("p")).select("p.column_name", "p.v")
    return long.groupBy("column_name").agg(
        F.count("v").alias("rows"), F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.count_distinct("v").alias("distinct_values"),
    )


def htadm_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of HTADM against the label, with shares within each HTADM code."""
    rows = load_cohort(tables.screenings(spark, data_dir), FULL_FIELDS).rows
    counts = rows.groupBy("HTADM", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    per_code = counts.groupBy("HTADM").agg(F.sum("rows").alias("_t"))
    return counts.join(per_code, "HTADM").select(
        "HTADM", LABEL, "rows", (F.col("rows") / F.col("_t")).alias("share")
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each preparation step, from raw screenings to both cohorts.

    One pass over the raw table computes every count as a conditional
    aggregate; distinct record ids use an exact distinct count.
    """
    raw = tables.screenings(spark, data_dir)
    core_ok = all_present([f.raw_name for f in CORE_FIELDS])
    full_ok = all_present([f.raw_name for f in FULL_FIELDS])
    core_bad = malformed_count(CORE_FIELDS) > 0
    full_bad = malformed_count(FULL_FIELDS) > 0
    label = field(LABEL)
    agg = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_distinct(RECORD_ID).alias("distinct_records"),
        F.count_if(present(label.raw_name)).alias("label_present"),
        F.count_if(core_ok).alias("core_complete"),
        F.count_if(core_ok & core_bad).alias("core_quarantined"),
        F.count_if(core_ok & ~core_bad).alias("core_cohort"),
        F.count_if(full_ok).alias("full_complete"),
        F.count_if(full_ok & full_bad).alias("full_quarantined"),
        F.count_if(full_ok & ~full_bad).alias("full_cohort"),
    )
    steps = ["raw", "distinct_records", "label_present", "core_complete", "core_quarantined",
             "core_cohort", "full_complete", "full_quarantined", "full_cohort"]
    return agg.unpivot([], steps, "step", "rows").select("step", F.col("rows").cast("long"))



def approx_glucose_quantiles_by_site(spark: SparkSession, data_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate glucose quartiles and 95th percentile per matched site.

    Spark chooses how to join the site register by its measured size. The
    quantile summaries are mergeable partial aggregates, so the one very large
    site is summarised in parallel.
    """
    records = distinct_core_records(spark, data_dir, "sede", "GLICEMIA").select(
        clean_site("sede").alias("site"), "GLICEMIA"
    )
    sites = tables.care_sites(spark, data_dir).select(F.col("sede"))
    matched = records.join(sites, records.site == sites.sede, "left")
    q = F.percentile_approx("GLICEMIA", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = matched.groupBy("sede").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select(
        "sede", F.col("records").cast("long"),
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q95"))],
    )
