"""Jobs that follow patients over their visits, or hide who they are."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenml.functions.columns import clean_site, strict_double, visit_date
from screenml.operators import linkage
from screenml.operators.model import fit_tree, load_model, save_model, score
from screenml.operators.split import assign_split
from screenml.operators.survival import survival_curve
from screenml.schema import CORE_PREDICTORS, LABEL, PATIENT_ID, RECORD_ID
from screenml.session import new_run_dir
from screenml.sources import tables

from .common import distinct_core_cohort, write_table
from .report_jobs import distinct_core_records

#: Session setting with the key of the pseudonyms; Spark hides settings of such names in its logs.
PSEUDONYM_SECRET = "spark.screenml.pseudonym.secret"


# ---------------------------------------------------------------- onset at the next visit


def onset_examples(records: DataFrame) -> DataFrame:
    """Records without diabetes whose patient never had it up to then and comes again later.

    ``records`` has a ``visit_date``. Adds ``next_date`` (the patient's next day
    with a visit) and ``onset`` (1 if any record of that day has diabetes). The
    visits are first summed up by day, so a patient's window holds days, not rows.
    """
    dated = records.where(F.col("visit_date").isNotNull())
    days = dated.groupBy(PATIENT_ID, "visit_date").agg(F.max((F.col(LABEL) == 1).cast("int")).alias("yes"))
    order = Window.partitionBy(PATIENT_ID).orderBy("visit_date")
    ahead = days.select(PATIENT_ID, "visit_date", F.max("yes").over(order).alias("so_far"),
                        F.lead("visit_date").over(order).alias("next_date"), F.lead("yes").over(order).alias("onset"))
    ahead = ahead.where((F.col("so_far") == 0) & F.col("next_date").isNotNull()).drop("so_far")
    return dated.where(F.col(LABEL) == 2).join(ahead, [PATIENT_ID, "visit_date"])


def next_visit_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a patient without diabetes so far has it at the next visit.

    Patients, not records, are split, so no patient is both learnt from and judged.
    """
    run_dir = new_run_dir(spark, "next_visit_onset")
    records = distinct_core_records(spark, data_dir, PATIENT_ID, "fecha_consulta", *CORE_PREDICTORS, LABEL)
    records = records.withColumn("visit_date", visit_date("fecha_consulta"))
    examples = write_table(
        assign_split(onset_examples(records), PATIENT_ID)
        .select(RECORD_ID, PATIENT_ID, "visit_date", "next_date", "onset", "split", *CORE_PREDICTORS), f"{run_dir}/examples")
    training = examples.where(F.col("split") == "training")
    share = training.agg(F.avg("onset")).first()[0] or 0.0
    if 0 < share < 1:
        model = load_model(save_model(fit_tree(training, CORE_PREDICTORS, "onset"), f"{run_dir}/model"))
        scored = score(model, examples, classes=(1,))
    else:  # nothing to tell apart
        scored = examples.withColumn("p1", F.lit(float(share)))
    return scored.select(RECORD_ID, PATIENT_ID, "visit_date", "next_date", "onset", "split", F.col("p1").alias("p_onset"))


# ---------------------------------------------------------------- time until diabetes


def times_free_of_diabetes(records: DataFrame) -> DataFrame:
    """Per patient first seen without diabetes: ``days`` until it is found (``event``) or until last seen, and the entry's ``sede``.

    ``records`` has a ``visit_date``. Patients with diabetes on or before their entry are left out.
    """
    day, yes = F.col("visit_date"), F.col(LABEL) == 1
    patients = records.where(day.isNotNull()).groupBy(PATIENT_ID).agg(
        F.min(F.when(F.col(LABEL) == 2, F.struct(day, RECORD_ID, "sede"))).alias("entry"),
        F.min(F.when(yes, day)).alias("onset"), F.max(day).alias("last"))
    entered = F.col("entry.visit_date")
    return patients.where(entered.isNotNull() & (F.col("onset").isNull() | (F.col("onset") > entered))).select(
        PATIENT_ID, F.col("entry.sede").alias("sede"), F.datediff(F.coalesce("onset", "last"), entered).alias("days"),
        F.col("onset").isNotNull().alias("event"))


def diabetes_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long patients of each care site stay free of diabetes, counting those not seen again up to their last visit."""
    records = distinct_core_cohort(spark, data_dir, PATIENT_ID, "sede", "fecha_consulta")
    people = times_free_of_diabetes(records.withColumn("visit_date", visit_date("fecha_consulta")))
    sites = tables.care_sites(spark, data_dir).select(F.col("sede").alias("site")).distinct()
    matched = people.join(sites, clean_site("sede") == F.col("site"), "left").select(F.col("site").alias("sede"), "days", "event")
    return survival_curve(matched, "sede")


# ---------------------------------------------------------------- one patient, two ids


#: What two entries of one examination are compared by.
EXAM_FIELDS = ("edad", "genero", "glicemia", "colesterol_total", "trigliceridos", "t_sistolica", "t_diastolica",
               "peso", "talla", "perimetro_abdominal")
#: Entries are compared if they agree on all fields of one of these lines, so that one wrong value hides no pair.
EXAM_BLOCKS = (("glicemia", "colesterol_total"), ("trigliceridos", "peso"), ("t_sistolica", "perimetro_abdominal", "talla"))


def linked_patients(spark: SparkSession, screenings: DataFrame, least: float = 0.95) -> DataFrame:
    """Patient ids in ``screenings`` that are likely one person: ``id_paciente``, the smaller id ``same_as``, and the evidence."""
    run_dir = new_run_dir(spark, "same_patient_links")
    day_and_site = ("day", "site")
    exams = screenings.select(PATIENT_ID, visit_date("fecha_consulta").alias("day"), clean_site("sede").alias("site"),
                              *[strict_double(f).alias(f) for f in EXAM_FIELDS]).distinct()
    exams = write_table(exams.where(F.col("day").isNotNull() & F.col("site").isNotNull()), f"{run_dir}/exams")
    pairs = write_table(linkage.candidate_pairs(exams, PATIENT_ID, day_and_site, EXAM_FIELDS, EXAM_BLOCKS), f"{run_dir}/pairs")
    weights = linkage.learn_weights(pairs, exams, day_and_site, EXAM_FIELDS)
    return linkage.likely_same(pairs, weights, least).select(F.col("b").alias(PATIENT_ID), F.col("a").alias("same_as"), "exams", "probability")


def same_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who are registered under two ids, told by examinations entered under both."""
    return linked_patients(spark, tables.screenings(spark, data_dir))


# ---------------------------------------------------------------- sharing without identities


def pseudonym(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text column as hex digits."""
    if len(secret) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    key = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def withhold_small_groups(rows: DataFrame, by: list[str], patient: str, k: int) -> DataFrame:
    """Rows of the groups that hold at least ``k`` different patients; null is a value of its own."""
    large = (rows.select(*by, patient).distinct().groupBy(*by).agg(F.count("*").alias("_patients"))
             .where(F.col("_patients") >= k).select(*[F.col(c).alias(f"_{c}") for c in by]))
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(large, same, "left_semi")


def deidentified_cohort(spark: SparkSession, data_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Core records for use outside the clinics: pseudonyms, coarse ages and places, no group under ``k`` patients.

    The pseudonyms' key is ``secret``, else the session's setting
    ``spark.screenml.pseudonym.secret``, else drawn anew for this run and kept
    nowhere. The stored table does not hold it, but the plan of the job that
    writes the table does: protect that job's event log, or set
    ``spark.sql.redaction.string.regex``.
    """
    key = secret or spark.conf.get(PSEUDONYM_SECRET, None) or secrets.token_hex(32)
    sites = tables.care_sites(spark, data_dir).groupBy(F.col("sede").alias("_site")).agg(F.min("region").alias("region"))
    records = distinct_core_records(spark, data_dir, PATIENT_ID, "sede", *CORE_PREDICTORS, LABEL)
    records = records.withColumn("_site", clean_site("sede")).join(sites, "_site", "left")
    band = F.least(F.col("EDAD") - F.pmod("EDAD", F.lit(10)), F.lit(90)).cast("long")
    rows = records.select(pseudonym(F.col(PATIENT_ID), key.encode()).alias("patient"), band.alias("age_band"), "GENERO", "ETNIA",
                          "region", "GLICEMIA", "PERIMETRO_ABDOMINAL", "RCV_GLOBAL", "IMC", LABEL)
    run_dir = new_run_dir(spark, "deidentified_cohort")
    hidden = write_table(rows, f"{run_dir}/pseudonyms")
    return withhold_small_groups(hidden, ["age_band", "GENERO", "ETNIA", "region"], "patient", k)
