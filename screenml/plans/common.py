"""Shared steps of the jobs: reading inputs, writing tables, the core model run.

Every job writes its durable outputs (cohort tables, side tables, models and
metrics) into a fresh run folder of the workspace and returns the stored
table read back, so results survive executor loss and lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.operators.cohort import checked_cohort, load_cohort
from screenml.operators.model import fit_tree, load_model, save_model, score
from screenml.operators.records import first_received
from screenml.operators.split import assign_split
from screenml.schema import CORE_FIELDS, CORE_PREDICTORS, LABEL, RECORD_ID, FieldSpec
from screenml.session import new_run_dir
from screenml.sources import tables


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_cohort(checked: DataFrame, run_dir: str, name: str = "cohort") -> DataFrame:
    """Store a checked cohort in one pass, malformed rows in a folder of their own; return the cohort rows."""
    marked = checked.withColumn("quarantined", F.col("problem").isNotNull())
    marked.write.mode("errorifexists").partitionBy("quarantined").parquet(f"{run_dir}/{name}")
    stored = checked.sparkSession.read.schema(marked.schema).parquet(f"{run_dir}/{name}")
    return stored.where(~F.col("quarantined")).drop("problem", "quarantined")


def distinct_core_cohort(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Core cohort rows of distinct records (the first received copy of each), with the raw columns ``keep``."""
    fields = [f.raw_name for f in CORE_FIELDS]
    columns = dict.fromkeys([RECORD_ID, *fields, *keep, "recibido"])
    return load_cohort(first_received(tables.screenings(spark, data_dir).select(*columns)), CORE_FIELDS, keep).rows


@dataclass
class ModelRun:
    """A stored, split cohort and its tree."""

    run_dir: str
    cohort: DataFrame
    model: PipelineModel | None
    model_path: str | None
    features: tuple[str, ...]

    def scored(self) -> DataFrame:
        return score(self.model, self.cohort)


def split_cohort(spark: SparkSession, raw: DataFrame, run_dir: str,
                 fields: Sequence[FieldSpec] = CORE_FIELDS, keep: Sequence[str] = (),
                 name: str = "cohort") -> DataFrame:
    """Load, quarantine, split and store a cohort; return the stored table."""
    return write_cohort(assign_split(checked_cohort(raw, fields, keep)), run_dir, name)


def model_run(spark: SparkSession, data_dir: str, job: str,
              fields: Sequence[FieldSpec] = CORE_FIELDS,
              features: Sequence[str] = CORE_PREDICTORS,
              keep: Sequence[str] = (), raw: DataFrame | None = None,
              model_path: str | None = None, **tree_params) -> ModelRun:
    """Load the cohort, split it by record hash, fit the tree on training rows, save it.

    With ``model_path``, that saved tree is used and none is fitted. Without training
    rows there is no tree, and predictions and metrics are null.
    """
    run_dir = new_run_dir(spark, job)
    raw = raw if raw is not None else tables.screenings(spark, data_dir)
    cohort = split_cohort(spark, raw, run_dir, fields, keep)
    if model_path is None:
        model = fit_tree(cohort.where("split = 'training'"), features, LABEL, **tree_params)
        model_path = save_model(model, f"{run_dir}/model")
    return ModelRun(run_dir, cohort, load_model(model_path), model_path, tuple(features))
