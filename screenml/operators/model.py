"""The diabetes classification tree: fit, score, persist and inspect.

The model is an MLlib pipeline of a vector assembler and a decision tree, so
the saved artifact carries its preparation settings. Predictors are used as
ordered numbers (no indexer): category codes are split with <= thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.schema import CORE_PREDICTORS, LABEL

TREE_DEFAULTS = dict(maxDepth=5, maxBins=32, impurity="gini", minInstancesPerNode=1,
                     minInfoGain=0.0, seed=42, checkpointInterval=10, cacheNodeIds=False)
CLASS_CODES = (1, 2, 3)


def tree_pipeline(features: Sequence[str] = CORE_PREDICTORS, label: str = LABEL,
                  **params) -> Pipeline:
    """Assembler plus classification tree over ``features``."""
    settings = {**TREE_DEFAULTS, **params}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="error")
    tree = DecisionTreeClassifier(labelCol=label, featuresCol="features",
                                  predictionCol="prediction", probabilityCol="probability",
                                  rawPredictionCol="rawPrediction", **settings)
    return Pipeline(stages=[assembler, tree])


def fit_tree(training: DataFrame, features: Sequence[str] = CORE_PREDICTORS,
             label: str = LABEL, **params) -> PipelineModel | None:
    """Fit the tree on training rows; without any there is no tree, which the functions below take as None.

    The label is cast to double as MLlib expects; the training frame is
    persisted for the fit's repeated passes and released afterwards.
    """
    data = training.select(*features, F.col(label).cast("double").alias(label))
    data = data.persist()
    try:
        return None if data.isEmpty() else tree_pipeline(features, label, **params).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel | None, df: DataFrame, classes: Sequence[int] = CLASS_CODES) -> DataFrame:
    """Add ``prediction`` and one probability column ``p<code>`` per class code, all null without a tree.

    Probability vectors are indexed by class code; MLlib sizes them as the
    largest code plus one, so a code absent from training has probability 0.
    """
    if model is None:
        return df.select("*", *[F.lit(None).cast("double").alias(c) for c in ("prediction", *[f"p{c}" for c in classes])])
    scored = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    n = F.size(probs)
    extra = [
        F.when(F.lit(c) < n, probs.getItem(c)).otherwise(F.lit(0.0)).alias(f"p{c}")
        for c in classes
    ]
    keep = [c for c in df.columns]
    return scored.select(*keep, F.col("prediction"), *extra)


def tree_of(model: PipelineModel):
    return model.stages[-1]


def save_model(model: PipelineModel | None, path: str) -> str | None:
    if model is None:
        return None
    model.write().save(path)
    return path


def load_model(path: str | None) -> PipelineModel | None:
    return PipelineModel.load(path) if path is not None else None


def feature_importance(spark: SparkSession, model: PipelineModel | None,
                       features: Sequence[str]) -> DataFrame:
    """Normalised total impurity decrease per predictor (0 for unused ones)."""
    vec = tree_of(model).featureImportances.toArray() if model else []
    rows = [(name, float(vec[i]) if i < len(vec) else 0.0) for i, name in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double")


NODES = ("node_id int, left_child int, right_child int, is_leaf boolean, feature string, threshold double, impurity double, "
         "gain double, rows double, count_1 double, count_2 double, count_3 double, prediction double")


def tree_nodes(spark: SparkSession, model: PipelineModel | None, model_path: str | None,
               features: Sequence[str]) -> DataFrame:
    """One row per node of a saved tree, read from the model's node table.

    Columns: node_id, left_child, right_child (-1 for leaves), is_leaf,
    feature, threshold (rows with value <= threshold go left), impurity,
    gain, rows (training instances reaching the node), count_<code> per
    class code and the node's predicted code. Without a tree there are no nodes.
    """
    if model is None:
        return spark.createDataFrame([], NODES)
    stage = len(model.stages) - 1
    nodes = spark.read.parquet(
        f"{model_path.rstrip('/')}/stages/{stage}_{tree_of(model).uid}/data"
    )
    names = F.array(*[F.lit(n) for n in features])
    stats = F.col("impurityStats")
    is_leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").alias("node_id"),
        F.col("leftChild").alias("left_child"),
        F.col("rightChild").alias("right_child"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~is_leaf, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1))
        .alias("threshold"),
        F.col("impurity"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.aggregate(stats, F.lit(0.0), lambda a, x: a + x).alias("rows"),
        *[F.coalesce(F.get(stats, c), F.lit(0.0)).alias(f"count_{c}") for c in CLASS_CODES],
        F.col("prediction"),
    ).orderBy("node_id")
