"""Feature construction and chi-square selection over the full cohort.

Feature arrays are plain ``array<double>`` columns built in one projection.
Category maps come from MLlib's VectorIndexer (at most 20 distinct values
makes a slot categorical; zero always gets index 0). Chi-square tests are
computed as grouped aggregates, so they accept any number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.operators.chisquare import feature_tests, rank_by_p_value
from screenml.operators.cohort import checked_cohort, load_cohort
from screenml.operators.information import choose_features, coarse
from screenml.operators.metrics import split_metrics
from screenml.operators.model import fit_tree, score
from screenml.operators.split import SPLITS, assign_split
from screenml.schema import CORE_FIELDS, CORE_PREDICTORS, FULL_FIELDS, FULL_PREDICTORS, LABEL, RECORD_ID
from screenml.session import new_run_dir
from screenml.sources import tables

from .common import write_cohort, write_table

MAX_CATEGORIES = 20
TOP_K = 8


def feature_array(columns: Sequence[str]):
    """Dense array of the columns as doubles, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def _core(spark, data_dir) -> DataFrame:
    return load_cohort(tables.screenings(spark, data_dir), CORE_FIELDS).rows


def _full(spark, data_dir) -> DataFrame:
    return load_cohort(tables.screenings(spark, data_dir), FULL_FIELDS).rows


def assemble_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven core predictors of each core row packed into one array."""
    return _core(spark, data_dir).select(RECORD_ID, LABEL, feature_array(CORE_PREDICTORS).alias("features"))


def assemble_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 predictors of each full-cohort row packed into one array, label excluded."""
    return _full(spark, data_dir).select(RECORD_ID, LABEL, feature_array(FULL_PREDICTORS).alias("features"))


def fit_indexer(full: DataFrame, max_categories: int = MAX_CATEGORIES):
    """Assembler and fitted VectorIndexer over the 24 full-cohort predictors."""
    assembler = VectorAssembler(inputCols=list(FULL_PREDICTORS), outputCol="features_vec")
    vectors = assembler.transform(full)
    indexer = VectorIndexer(inputCol="features_vec", outputCol="indexed_vec",
                            maxCategories=max_categories, handleInvalid="error")
    return assembler, indexer.fit(vectors)


def category_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical slots (at most 20 distinct values) and the index of each value."""
    _, model = fit_indexer(_full(spark, data_dir))
    rows = [
        (int(slot), FULL_PREDICTORS[slot], float(value), int(index))
        for slot, mapping in model.categoryMaps.items()
        for value, index in mapping.items()
    ]
    return spark.createDataFrame(rows, "slot int, feature string, value double, index int")


def indexed(full: DataFrame) -> DataFrame:
    """Full cohort rows with ``indexed``: categorical slots replaced by their index."""
    assembler, model = fit_indexer(full)
    out = model.transform(assembler.transform(full))
    return out.withColumn("indexed", vector_to_array(F.col("indexed_vec"))).drop(
        "features_vec", "indexed_vec"
    )


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full-cohort row's 24-slot array with categorical slots indexed."""
    return indexed(_full(spark, data_dir)).select(RECORD_ID, LABEL, "indexed")


def chi_square_table(full: DataFrame, k: int = TOP_K) -> DataFrame:
    """Chi-square test of each predictor against the label, with the top-k flag."""
    tests = feature_tests(full, FULL_PREDICTORS, LABEL)
    return tests.withColumn("selected", rank_by_p_value(k))


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square statistic, dof and p-value of each of the 24 predictors; top 8 flagged."""
    return chi_square_table(_full(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight predictors with the smallest p-values, with their statistics (written)."""
    run_dir = new_run_dir(spark, "select_features")
    full = write_cohort(checked_cohort(tables.screenings(spark, data_dir), FULL_FIELDS), run_dir)
    chosen = chi_square_table(full).where("selected").drop("selected")
    return write_table(chosen, f"{run_dir}/selection")


def _selected_slots(table: DataFrame) -> list[int]:
    """Slot numbers of the selected predictors (at most k rows reach the driver)."""
    return sorted(r["slot"] for r in table.where("selected").select("slot").collect())


def project(indexed_rows: DataFrame, slots: Sequence[int], source: str = "indexed",
            alias: str = "selected") -> DataFrame:
    return indexed_rows.withColumn(alias, F.array(*[F.col(source)[s] for s in slots]))


def project_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each full-cohort row's indexed array cut down to the eight selected slots."""
    run_dir = new_run_dir(spark, "project_selected")
    full = write_cohort(checked_cohort(tables.screenings(spark, data_dir), FULL_FIELDS), run_dir)
    slots = _selected_slots(chi_square_table(full))
    return project(indexed(full), slots).select(RECORD_ID, LABEL, "selected")


def feature_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """The first 20 rows by record id with their full and selected feature arrays.

    Selection and category maps are fitted on all cohort rows; only the
    preview rows (a per-partition top-k) are transformed.
    """
    run_dir = new_run_dir(spark, "feature_preview")
    full = write_cohort(checked_cohort(tables.screenings(spark, data_dir), FULL_FIELDS), run_dir)
    slots = _selected_slots(chi_square_table(full))
    assembler, model = fit_indexer(full)
    head = full.orderBy(RECORD_ID).limit(rows)
    out = model.transform(assembler.transform(head)).withColumn(
        "indexed", vector_to_array(F.col("indexed_vec"))
    )
    return project(out, slots).select(
        RECORD_ID, feature_array(FULL_PREDICTORS).alias("features"), "selected"
    )


def selected_feature_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square selection on training rows chained with a tree on the chosen columns."""
    run_dir = new_run_dir(spark, "selected_feature_training")
    full = write_cohort(assign_split(checked_cohort(tables.screenings(spark, data_dir), FULL_FIELDS)), run_dir)
    training = full.where(F.col("split") == "training")
    slots = _selected_slots(chi_square_table(training))
    chosen = [FULL_PREDICTORS[s] for s in slots]
    model = fit_tree(training, chosen)
    metrics = split_metrics(score(model, full), groups=SPLITS)
    return write_table(
        metrics.select("split", "rows", F.lit(",".join(chosen)).alias("features"), "accuracy"),
        f"{run_dir}/metrics",
    )


def binned_chi_square(spark: SparkSession, data_dir: str, buckets: int = 10,
                      k: int = TOP_K) -> DataFrame:
    """Chi-square ranking with continuous predictors cut into approximate quantile bins.

    A predictor with more than 20 distinct values (counted with theta
    sketches, exact at that size) is discretized into ``buckets`` quantile
    bins from a distributed approximate quantile summary; categorical
    predictors are tested as they are.
    """
    full = _full(spark, data_dir)
    sketches = full.agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), 12)).alias(c) for c in FULL_PREDICTORS
    ]).first()
    continuous = [c for c in FULL_PREDICTORS if sketches[c] > MAX_CATEGORIES]
    binned = full
    if continuous:
        disc = QuantileDiscretizer(inputCols=continuous, outputCols=[f"{c}__bin" for c in continuous],
                                   numBuckets=buckets, relativeError=0.001, handleInvalid="keep")
        binned = disc.fit(full).transform(full)
    columns = [f"{c}__bin" if c in continuous else c for c in FULL_PREDICTORS]
    tests = feature_tests(binned, columns, LABEL)
    names = F.array(*[F.lit(c) for c in FULL_PREDICTORS])
    binned_flags = F.array(*[F.lit(c in continuous) for c in FULL_PREDICTORS])
    out = tests.select(
        "slot", F.element_at(names, F.col("slot") + 1).alias("feature"),
        F.element_at(binned_flags, F.col("slot") + 1).alias("binned"),
        "statistic", "dof", "p_value",
    )
    return out.withColumn("selected", rank_by_p_value(k))


def non_redundant_features(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Predictors that each tell something about diabetes that those chosen before don't, best first."""
    run_dir = new_run_dir(spark, "non_redundant_features")
    full = write_cohort(checked_cohort(tables.screenings(spark, data_dir), FULL_FIELDS), run_dir)
    few = write_table(coarse(full, FULL_PREDICTORS, LABEL), f"{run_dir}/coarse")
    rows = [(rank, slot, FULL_PREDICTORS[slot], relevance, gain)
            for rank, (slot, relevance, gain) in enumerate(choose_features(few, FULL_PREDICTORS, LABEL, k), 1)]
    return spark.createDataFrame(rows, "rank int, slot int, feature string, relevance double, gain double")
