"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenml.llm.staging import stage


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node around it.

    ``larger_only``: neighbours above the node, from links in both directions;
    otherwise the node and its neighbours below it.
    """
    near = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) of every linked node but the roots.

    ``links`` has two long columns, a and b. Each pass is staged; passes grow
    with the logarithm of the longest chain.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    links = stage(ordered(links), "links")
    before = state(links)
    while before[0]:
        links = stage(_contract(ordered(_contract(links, True)), False), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
