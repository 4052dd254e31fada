"""The corpus operators applied to whole tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.llm import (
    decontamination,
    licenses,
    mixing,
    periodic,
    personal_data,
    prefix_forest,
    prefix_trie,
    quality,
    repeated_text,
    secret_scan,
    sharding,
    simhash,
    spans,
    vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: Column) -> Column:
    """The fifth of all documents whose labels no model may see."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread documents over eight equal shards by key, numbered within each, and show where a ninth shard would put them."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("key").alias("law"), sharding.shard_of(F.col("doc_id"), [1] * 8).alias("shard"),
                       sharding.shard_of(F.col("doc_id"), [1] * 9).alias("grown_shard"))
    return sharding.number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained on the labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Name each document's group of near duplicates by the group's smallest document id."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document, and tell live-looking ones from widely copied examples."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    return found.select(F.col("repository").alias("doc_id"),
                        *[spans.count_kind(F.col("base"), k).alias(f"n_{k}") for k in secret_scan.KINDS],
                        F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"),
                        spans.written(F.concat("base", "added")).alias("spans"),
                        spans.written(F.col("live")).alias("live"), spans.written(F.col("copied")).alias("copied"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail and IP addresses, payment cards and phone numbers in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *[spans.count_kind(F.col("base"), k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(spans.written(F.col("base")), 256).alias("base_sha256"),
                        spans.written(F.concat("base", "added")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    table = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), vector_search.scaled(F.col("embedding")).alias("vector"))
    return vector_search.search_top_k(table.where("id % 100 = 0"), table)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that documents hold, with the place and the similarity."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decide how often each document enters a mix that weighs its sources 1, 2, 3 in turn."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte inside a 200-byte passage that the corpus holds twice, and digest what is left."""
    found = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """List the known licences that documents or single lines of them state word for word."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def likely_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the twenty nearest others that a forest of hash prefixes finds."""
    table = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), prefix_forest.usable(F.col("embedding")).alias("vector"))
    return prefix_forest.search_nearest(table.where("id % 20 = 0"), table)


def collapse_periodic_text(docs: DataFrame) -> DataFrame:
    """Describe the runs of repeating words in each document: how many, the strongest, and digests of all and of the collapsed text."""
    # Exponents are compared as fractions; runs come in the order that decides ties.
    stronger = lambda a, b: F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)
    best = F.reduce("runs", F.lit(None).cast(periodic.RUN), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic.find_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """List every distinct opening of the conversations, who shares it, and how much text sharing saves from there on."""
    return prefix_trie.prefix_trie(conversations).withColumnRenamed("saved", "saved_tokens")
