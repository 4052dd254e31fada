from collections import defaultdict

from pyspark.sql import functions as F

from screenml.llm.sharding import number_slots, shard_of
from tests.llm.tables import documents


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(4000).select("id", shard_of(F.col("id"), [1] * 8).alias("a"), shard_of(F.col("id"), [1] * 9).alias("b"))
    rows = docs.collect()
    assert all(r.b in (r.a, 8) for r in rows)
    assert 4000 / 9 * 0.8 < sum(r.b == 8 for r in rows) < 4000 / 9 * 1.2


def test_shards_fill_by_weight(spark):
    n = {r.s: r["count"] for r in spark.range(8000).groupBy(shard_of(F.col("id"), [1, 3]).alias("s")).count().collect()}
    assert 0.7 < n[1] / 8000 < 0.8


def test_slots_have_no_gaps_with_null_and_repeated_keys(spark):
    docs = documents(spark, ["t"] * 60, ids=[None] * 20 + [7] * 20 + list(range(20)))
    rows = number_slots(docs.withColumn("shard", shard_of(F.col("doc_id"), [1] * 4))).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 60 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.doc_id is None}) == 1


def test_empty_table(spark):
    assert number_slots(documents(spark, []).withColumn("shard", F.lit(0))).count() == 0
