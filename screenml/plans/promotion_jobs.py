"""Jobs around a tree that is already in use: is it still good, and should a new one replace it?

A tree store is a folder with an append-only table of promotions; the latest
one names the saved tree. A new store starts with a tree fitted on the training
rows received before a cut-off, and from then on the saved tree is only loaded.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from screenml.operators import metrics as M
from screenml.operators.model import fit_tree, load_model, save_model, score
from screenml.schema import LABEL
from screenml.session import new_run_dir
from screenml.sources import tables

from .common import split_cohort, write_table

CUT_OFF = datetime(2022, 1, 1, tzinfo=UTC)


def _received_before(moment: datetime) -> Column:
    return F.unix_micros("recibido") < F.lit(int(moment.timestamp()) * 1_000_000)


def promote(spark: SparkSession, store: str, path: str, training_rows: int) -> None:
    """Make the tree saved at ``path`` the store's current one; earlier trees stay."""
    version = saved_tree(spark, store)["version"] + 1 if tables.table_exists(spark, f"{store}/promotions") else 1
    row = spark.createDataFrame([(version, path, training_rows)], "version long, path string, training_rows long")
    row.write.mode("append").parquet(f"{store}/promotions")


def saved_tree(spark: SparkSession, store: str) -> Row:
    """``version``, ``path`` and ``training_rows`` of the store's current tree."""
    return spark.read.parquet(f"{store}/promotions").orderBy(F.desc("version")).first()


def _open_store(spark: SparkSession, cohort: DataFrame, store: str, before: datetime) -> Row:
    if not tables.table_exists(spark, f"{store}/promotions"):
        early = cohort.where((F.col("split") == "training") & _received_before(before))
        promote(spark, store, save_model(fit_tree(early), new_run_dir(spark, "first_tree")), early.count())
    return saved_tree(spark, store)


def retrain_and_promote(spark: SparkSession, data_dir: str, store: str | None = None,
                        before: datetime = CUT_OFF) -> DataFrame:
    """Compare the saved tree with one fitted on all training rows; promote the new one if it is more accurate.

    Both score the whole validation split. The saved tree stays on a tie. A tree without
    training rows has null metrics and gives way to any other.
    """
    run_dir = new_run_dir(spark, "retrain_and_promote")
    store = store or f"{run_dir}/store"
    cohort = split_cohort(spark, tables.screenings(spark, data_dir), run_dir, keep=("recibido",))
    saved = _open_store(spark, cohort, store, before)
    training = cohort.where(F.col("split") == "training")
    new_path, new_rows = save_model(fit_tree(training), f"{run_dir}/retrained"), training.count()
    validation = cohort.where(F.col("split") == "validation")
    scored = [score(load_model(path), validation).select(F.lit(name).alias("model"), LABEL, "prediction")
              for name, path in (("saved", saved["path"]), ("retrained", new_path))]
    metrics = write_table(M.split_metrics(scored[0].unionByName(scored[1]), by="model", groups=("saved", "retrained")),
                          f"{run_dir}/compared")
    accuracy = {r["model"]: r["accuracy"] for r in metrics.collect()}
    better = accuracy["retrained"] is not None and (accuracy["saved"] is None or accuracy["retrained"] > accuracy["saved"])
    new = F.col("model") == "retrained"
    result = write_table(metrics.select(
        "model", F.when(new, F.lit(new_rows)).otherwise(F.lit(saved["training_rows"])).cast("long").alias("training_rows"),
        "rows", "accuracy", "rmse", "r2", (new == F.lit(better)).alias("kept")), f"{run_dir}/metrics")
    if better:
        promote(spark, store, new_path, new_rows)
    return result


def model_drift_by_batch(spark: SparkSession, data_dir: str, store: str | None = None,
                         before: datetime = CUT_OFF) -> DataFrame:
    """Validation accuracy of the saved tree per load batch, beside its accuracy on all rows before the cut-off."""
    run_dir = new_run_dir(spark, "model_drift_by_batch")
    cohort = split_cohort(spark, tables.screenings(spark, data_dir), run_dir, keep=("lote", "recibido"))
    saved = _open_store(spark, cohort, store or f"{run_dir}/store", before)
    right, early = F.col(LABEL) == F.col("prediction"), _received_before(before)
    batches = write_table(
        score(load_model(saved["path"]), cohort.where(F.col("split") == "validation")).groupBy("lote").agg(
            F.count("*").alias("rows"), F.count_if(right).alias("correct"),
            F.count_if(early).alias("early_rows"), F.count_if(early & right).alias("early_correct")),
        f"{run_dir}/batches")
    rows, correct = batches.agg(F.sum("early_rows"), F.sum("early_correct")).first()
    return batches.select("lote", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"),
                          F.lit(correct / rows if rows else None).cast("double").alias("baseline"))
