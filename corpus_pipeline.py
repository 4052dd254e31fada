"""Prepare a training corpus from ``documents``: each stage's table feeds the next.

Low-quality documents go, one document of each near-duplicate group stays,
documents that hold benchmark items go, sources are mixed to their target
weights, and every remaining row gets a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.llm import decontamination, mixing, quality, sharding, simhash
from screenml.llm.queries import held_out
from screenml.llm.staging import stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    weights = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality.score(F.col("text"), weights) >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.take_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the number of the shard, of eight, that each row belongs to (in place of an earlier one)."""
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1] * 8))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
