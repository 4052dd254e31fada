"""Jobs that split the core cohort, fit the diabetes tree and evaluate it.

The split hashes the record id (70 / 20 / 10), the tree is fitted on training
rows only, and every split is scored in one pass. Models are saved into the
run folder; scoring jobs reload the saved model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenml.functions.columns import clean_site, present
from screenml.operators import metrics as M
from screenml.operators.calibration import calibrate, fit_calibration
from screenml.operators.cohort import load_cohort
from screenml.operators.model import (
    feature_importance as importance_of,
)
from screenml.operators.model import (
    fit_tree,
    load_model,
    save_model,
    score,
    tree_nodes,
)
from screenml.operators.split import SPLITS, assign_split, random_split
from screenml.schema import CORE_FIELDS, CORE_PREDICTORS, FULL_FIELDS, FULL_PREDICTORS, LABEL, RECORD_ID
from screenml.session import new_run_dir
from screenml.sources import tables

from .common import ModelRun, model_run, split_cohort, write_table


# ---------------------------------------------------------------- splits


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record-hash split of every core cohort row: id_registro, bucket, split."""
    rows = load_cohort(tables.screenings(spark, data_dir), CORE_FIELDS).rows
    return assign_split(rows).select(RECORD_ID, "bucket", "split")


def random_three_way_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded random 70 / 20 / 10 split of every core cohort row."""
    rows = load_cohort(tables.screenings(spark, data_dir), CORE_FIELDS).rows
    return random_split(rows.select(RECORD_ID), (0.7, 0.2, 0.1), seed)


def label_distribution_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares within each split of the core cohort."""
    rows = assign_split(load_cohort(tables.screenings(spark, data_dir), CORE_FIELDS).rows)
    counts = rows.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("split")
    return counts.select(
        "split", LABEL, "rows", (F.col("rows") / F.sum("rows").over(w)).alias("share")
    )


def baseline_majority_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the training split's most common label.

    Label counts per split are one small aggregate; the majority code (one
    value) is read from it and applied as a literal.
    """
    rows = assign_split(load_cohort(tables.screenings(spark, data_dir), CORE_FIELDS).rows)
    counts = rows.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        top = (counts.where(F.col("split") == "training")
               .agg(F.min_by(LABEL, F.struct(-F.col("n"), F.col(LABEL)))).first()[0])
        per_split = counts.groupBy("split").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col(LABEL) == F.lit(top), F.col("n")).otherwise(0)).alias("hits"),
        )
        names = spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)], "split string, _o int")
        out = (names.join(per_split, "split", "left")
               .select("split", F.lit(top).cast("long").alias("majority"),
                       F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                       F.when(F.col("rows") > 0, F.col("hits") / F.col("rows")).alias("accuracy"), "_o")
               .orderBy("_o").drop("_o"))
        return write_table(out, f"{new_run_dir(spark, 'baseline_majority_accuracy')}/metrics")
    finally:
        counts.unpersist()


# ---------------------------------------------------------------- fit and evaluate


def _metrics_table(run: ModelRun) -> DataFrame:
    return M.split_metrics(run.scored())


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree on training rows; rows and accuracy for every split (written)."""
    run = model_run(spark, data_dir, "train_and_evaluate")
    metrics = _metrics_table(run).select("split", "rows", "accuracy")
    return write_table(metrics, f"{run.run_dir}/metrics")


def validate_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """RMSE and R² of class-code predictions per split, codes taken as numbers (tree fitted first if none is given)."""
    run = model_run(spark, data_dir, "validate_model", model_path=model_path)
    return _metrics_table(run).select("split", "rows", "rmse", "r2")


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records in, evaluated tree out: accuracy, rmse and r2 per split (written)."""
    run = model_run(spark, data_dir, "end_to_end")
    metrics = M.long_metrics(_metrics_table(run))
    return write_table(metrics, f"{run.run_dir}/metrics")


def predict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and class probabilities for every validation row."""
    run = model_run(spark, data_dir, "predict_validation")
    validation = run.cohort.where(F.col("split") == "validation")
    return score(run.model, validation).select(
        RECORD_ID, F.col(LABEL).cast("long").alias(LABEL), "prediction", "p1", "p2", "p3"
    )


def _validation_scored(spark: SparkSession, data_dir: str, job: str, keep=()) -> DataFrame:
    run = model_run(spark, data_dir, job, keep=keep)
    return score(run.model, run.cohort.where(F.col("split") == "validation"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true versus predicted codes on the validation split."""
    return M.confusion(_validation_scored(spark, data_dir, "confusion_matrix"))


def calibration_by_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed diabetes share per distinct predicted probability on validation rows."""
    scored = _validation_scored(spark, data_dir, "calibration_by_probability")
    return scored.groupBy("p1").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(LABEL) == 1).cast("double")).alias("observed"),
    )


def calibrated_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's diabetes probability for every validation row, and what it means by the shares observed on test rows."""
    run = model_run(spark, data_dir, "calibrated_risk")
    scored = run.scored().select(RECORD_ID, "split", F.col("p1").alias("p_diabetes"), LABEL)
    curve = fit_calibration(scored.where("split = 'test'"), "p_diabetes", F.col(LABEL) == 1)
    return calibrate(curve, scored.where("split = 'validation'"), "p_diabetes").select(RECORD_ID, "p_diabetes", "calibrated")


def roc_auc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the probability of code 1 on the validation split."""
    scored = _validation_scored(spark, data_dir, "roc_auc_validation")
    return M.roc_auc(scored, F.col(LABEL) == 1, "p1")


def metrics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy per care site; unmatched or missing sites form one group."""
    scored = _validation_scored(spark, data_dir, "metrics_by_site", keep=("sede",))
    per_code = scored.groupBy(clean_site("sede").alias("site")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == F.col("prediction")).alias("correct"),
    )
    sites = tables.care_sites(spark, data_dir).select("sede", "nombre")
    joined = per_code.join(sites, per_code.site == sites.sede, "left")
    return joined.groupBy("sede", "nombre").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("correct").cast("long").alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity-decrease importance of each of the seven predictors."""
    run = model_run(spark, data_dir, "feature_importance")
    return importance_of(spark, run.model, CORE_PREDICTORS)


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the fitted tree: split predictor, cut value, class counts, prediction."""
    run = model_run(spark, data_dir, "tree_structure")
    return tree_nodes(spark, run.model, run.model_path, CORE_PREDICTORS)


def model_persistence_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation rows with the fitted model and with a copy reloaded in a fresh session.

    The validation rows are stored once with a row number, both models score
    that stored table, and the two scorings are joined on the row number, so
    repeated records pair up one to one.
    """
    run_dir = new_run_dir(spark, "model_persistence_roundtrip")
    cohort = split_cohort(spark, tables.screenings(spark, data_dir), run_dir)
    model = fit_tree(cohort.where("split = 'training'"))
    path = save_model(model, f"{run_dir}/model")
    validation = write_table(
        cohort.where(F.col("split") == "validation").select(RECORD_ID, *CORE_PREDICTORS, LABEL)
        .withColumn("_row", F.monotonically_increasing_id()),
        f"{run_dir}/validation",
    )
    before = write_table(
        score(model, validation).select("_row", RECORD_ID, F.col("prediction").alias("prediction_before"),
                                        F.col("p1").alias("p_before")),
        f"{run_dir}/scored_before",
    )
    fresh = spark.newSession()
    after = write_table(
        score(load_model(path), fresh.read.parquet(f"{run_dir}/validation")).select(
            "_row", F.col("prediction").alias("prediction_after"), F.col("p1").alias("p_after")),
        f"{run_dir}/scored_after",
    )
    return before.join(after, "_row").select(
        RECORD_ID, "prediction_before", "prediction_after", "p_before", "p_after"
    )


# ---------------------------------------------------------------- model selection


def _training_frame(run_cohort: DataFrame, features) -> DataFrame:
    return run_cohort.select(RECORD_ID, "bucket", "split", *features, LABEL)


def cross_validated_accuracy(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold accuracy on the training split; fold = bucket mod 5.

    A record's fold follows from its id hash, so repeated records stay in one
    fold. The five fits read one persisted training frame.
    """
    run_dir = new_run_dir(spark, "cross_validated_accuracy")
    cohort = split_cohort(spark, tables.screenings(spark, data_dir), run_dir)
    training = cohort.where(F.col("split") == "training").withColumn(
        "fold", (F.col("bucket") % folds).cast("int")
    ).persist()
    try:
        total = training.count()
        parts = []
        for k in range(folds):
            model = fit_tree(training.where(F.col("fold") != k))
            held = score(model, training.where(F.col("fold") == k))
            parts.append(held.agg(
                F.lit(k).alias("fold"),
                F.count(F.lit(1)).alias("eval_rows"),
                F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("accuracy"),
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        table = out.select(
            F.col("fold").cast("int"), (F.lit(total) - F.col("eval_rows")).cast("long").alias("train_rows"),
            F.col("eval_rows").cast("long"), "accuracy",
        )
        return write_table(table, f"{run_dir}/metrics")
    finally:
        training.unpersist()


def depth_grid_search(spark: SparkSession, data_dir: str, depths=range(1, 9)) -> DataFrame:
    """Test and validation accuracy per max depth; the best test accuracy is chosen."""
    run_dir = new_run_dir(spark, "depth_grid_search")
    cohort = split_cohort(spark, tables.screenings(spark, data_dir), run_dir)
    training = cohort.where(F.col("split") == "training")
    held_out = cohort.where(F.col("split") != "training")
    parts = []
    for depth in depths:
        model = fit_tree(training, maxDepth=depth)
        parts.append(
            score(model, held_out).groupBy().agg(
                F.lit(depth).alias("max_depth"),
                F.avg(F.when(F.col("split") == "test",
                             (F.col(LABEL) == F.col("prediction")).cast("double"))).alias("test_accuracy"),
                F.avg(F.when(F.col("split") == "validation",
                             (F.col(LABEL) == F.col("prediction")).cast("double")))
                .alias("validation_accuracy"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    stored = write_table(out, f"{run_dir}/grid")
    best = Window.orderBy(F.col("test_accuracy").desc_nulls_last(), F.col("max_depth"))
    return stored.select(
        F.col("max_depth").cast("int"), "test_accuracy", "validation_accuracy",
        (F.row_number().over(best) == 1).alias("chosen"),
    )


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str, resamples: int = 1000,
                                seed: int = 42) -> DataFrame:
    """95% bootstrap interval of validation accuracy.

    Accuracy of a resample of n rows drawn with replacement depends only on
    how many drawn rows are predicted right, which is Binomial(n, accuracy).
    So the validation rows are scored and counted once, and each resample
    draws that count directly: exact for the statistic, and its cost does
    not grow with the data.
    """
    scored = _validation_scored(spark, data_dir, "bootstrap_accuracy_interval")
    totals = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == F.col("prediction")).alias("correct"),
    )

    @F.pandas_udf("double")
    def resample_accuracy(rid: pd.Series, n: pd.Series, correct: pd.Series) -> pd.Series:
        out = []
        for r, nn, cc in zip(rid, n, correct):
            if nn <= 0:
                out.append(None)
                continue
            rng = np.random.default_rng([seed, int(r)])
            out.append(rng.binomial(int(nn), cc / nn) / nn)
        return pd.Series(out, dtype="float64")

    n, correct = totals.first()
    draws = spark.range(resamples).select(
        resample_accuracy("id", F.lit(n), F.lit(correct)).alias("acc")
    )
    return draws.agg(
        F.percentile("acc", 0.025).alias("lower"), F.percentile("acc", 0.975).alias("upper")
    ).select(
        F.lit(n).cast("long").alias("n"),
        (F.lit(correct / n) if n else F.lit(None)).cast("double").alias("accuracy"),
        "lower", "upper",
    )


# ---------------------------------------------------------------- other predictor sets


def full_feature_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree on all 24 full-cohort predictors; rows and accuracy per split."""
    run = model_run(spark, data_dir, "full_feature_training", fields=FULL_FIELDS,
                    features=FULL_PREDICTORS)
    return write_table(_metrics_table(run).select("split", "rows", "accuracy"),
                       f"{run.run_dir}/metrics")


def per_site_models(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """One tree per known care site, fitted on that site's training rows.

    Each site's tree is a distributed MLlib fit, so a very large site is
    spread over the cluster like any other fit; several sites are fitted
    concurrently from a small thread pool.
    """
    run_dir = new_run_dir(spark, "per_site_models")
    sites = tables.care_sites(spark, data_dir).select("sede")
    cohort = split_cohort(spark, tables.screenings(spark, data_dir), run_dir, keep=("sede",))
    matched = cohort.withColumn("site", clean_site("sede")).join(
        sites.withColumnRenamed("sede", "site"), "site", "left_semi"
    )
    stored = write_table(matched.drop("sede"), f"{run_dir}/site_cohort", partition_by=("site",))
    counts = stored.groupBy("site").agg(
        F.count_if(F.col("split") == "training").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("validation_rows"),
    ).where(F.col("train_rows") > 0).orderBy("site").collect()

    def fit_one(row):
        part = stored.where(F.col("site") == row["site"])
        model = fit_tree(part.where(F.col("split") == "training"))
        acc = score(model, part.where(F.col("split") == "validation")).agg(
            F.avg((F.col(LABEL) == F.col("prediction")).cast("double"))
        ).first()[0]
        return (row["site"], int(row["train_rows"]), int(row["validation_rows"]), acc)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(fit_one, counts))
    out = spark.createDataFrame(
        results, "sede string, train_rows bigint, validation_rows bigint, accuracy double"
    )
    return write_table(out, f"{run_dir}/metrics")


def score_unlabeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score records lacking a label but carrying all seven well-formed predictors."""
    run = model_run(spark, data_dir, "score_unlabeled_records")
    raw = tables.screenings(spark, data_dir).where(~present("diabetes"))
    predictors = [f for f in CORE_FIELDS if f.name != LABEL]
    unlabeled = load_cohort(raw, predictors, keep=("id_paciente",)).rows.dropDuplicates([RECORD_ID])
    return score(run.model, unlabeled).select(
        RECORD_ID, "id_paciente", *CORE_PREDICTORS, "prediction", F.col("p1").alias("p_diabetes")
    )
