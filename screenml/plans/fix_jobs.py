"""Jobs that validate and merge field corrections into the raw screenings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.operators import fixes as X
from screenml.operators.cohort import cohort_periods
from screenml.schema import CORE_FIELDS, RECORD_ID
from screenml.session import new_run_dir
from screenml.sources import tables

from .common import write_table


def corrected_screenings(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Write the rejected fixes and the corrected raw table; return the table."""
    corrected, rejects = X.apply_fixes(tables.screenings(spark, data_dir),
                                       tables.record_fixes(spark, data_dir))
    write_table(rejects, f"{run_dir}/rejected_fixes")
    return write_table(corrected, f"{run_dir}/screenings")


def apply_record_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw screenings with the latest valid correction per field applied (written)."""
    return corrected_screenings(spark, data_dir, new_run_dir(spark, "apply_record_fixes"))


def orphan_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that cannot apply: invalid position or unknown record."""
    classified = X.classify_fixes(X.distinct_fixes(tables.record_fixes(spark, data_dir)),
                                  tables.screenings(spark, data_dir))
    return classified.where(F.col("reason").isNotNull()).select(
        "fix_id", RECORD_ID, "posicion", "reason"
    )


def fix_conflicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record fields corrected more than once and the winning correction."""
    return X.fix_conflicts(tables.record_fixes(spark, data_dir))


def cohort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each core cohort record as corrections came in, to rebuild the cohort of any past day."""
    states = X.field_history(tables.screenings(spark, data_dir), tables.record_fixes(spark, data_dir),
                             [f.position for f in CORE_FIELDS])
    return cohort_periods(states)
