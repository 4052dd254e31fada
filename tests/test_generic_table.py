"""The split, tree and metric operators on a non-clinical table (embeddings)."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from screenml.operators.metrics import split_metrics
from screenml.operators.model import fit_tree, score
from screenml.operators.split import assign_split


def test_tree_on_embeddings(spark, sf001):
    emb = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    dims = emb.select(F.size("embedding")).first()[0]
    names = [f"e{i}" for i in range(dims)]
    wide = emb.select("vec_id", F.col("label").cast("long").alias("label"),
                      *[F.col("embedding")[i].cast("double").alias(n) for i, n in enumerate(names)])
    rows = assign_split(wide, key="vec_id")
    model = fit_tree(rows.where("split = 'training'"), names, "label", maxDepth=4)
    classes = range(10)
    scored = score(model, rows, classes=classes)
    assert scored.count() == wide.count()
    total = sum(F.col(f"p{c}") for c in classes)
    assert scored.where(F.abs(total - 1) > 1e-9).count() == 0
    metrics = {r["split"]: r for r in split_metrics(scored, label="label").collect()}
    ours = metrics["validation"]["accuracy"]
    validation = scored.where("split = 'validation'").withColumn("label", F.col("label").cast("double"))
    mllib = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                              metricName="accuracy").evaluate(validation)
    assert abs(ours - mllib) < 1e-12
