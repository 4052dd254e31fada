"""Exact top-k search by inner product with MaxScore.

Dimensions play the part of query terms. Vectors are searched in blocks of similar
ones. Within a block, a dimension's products with the query lie between two bounds.
The first block gives a query its first k results and with them a threshold. From
then on, the dimensions of a block with the narrowest bounds are non-essential: a
vector that does no better than the block's worst in all others cannot reach the
threshold. The essential dimensions are added up for the whole block; the others
are looked up, widest first, only for vectors that can still compete. A block in
which no dimension is essential is skipped. Shards return their best, which are
merged. Queries go out in groups of bounded size, each against all vectors.

Vectors that are null or hold a null or non-finite component take no part, nor
do rows without an id; vectors of different length are not compared. Each query
row is answered by itself, and rows with its id are not among its results. Ties go
to the smaller id. Without queries or vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenml.llm.staging import stage

QUERIES = 8192
BLOCK = 512
STEP = 8
_EXACT = 2.0**53
_LONG = 2**63 - 1


def scaled(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null unless all are finite numbers."""
    values = F.transform(vector, lambda x: x.cast("double"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(values, odd), F.transform(values, lambda x: x * scale))


def _matrix(vectors) -> np.ndarray:
    """Whole numbers as doubles, or as Python numbers where sums could lose digits."""
    m = np.floor(np.stack(vectors).astype(np.float64))
    if m.size and np.abs(m).max() ** 2 * m.shape[1] >= _EXACT:
        return np.array([[int(x) for x in row] for row in m], object)
    return m


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > 4 * k and scores.dtype != object:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _blocks(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of similar vectors: those that point furthest along the same axis lie together."""
    if not vectors.shape[1]:
        yield np.arange(len(vectors))
        return
    furthest = np.abs(vectors).argmax(axis=1)
    side = vectors[np.arange(len(vectors)), furthest] > 0
    yield from np.array_split(np.lexsort((side, furthest)), -(-len(vectors) // BLOCK))


def _search(shard: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, held, k: int):
    """The k best of ``held`` and a block of vectors. ``shard`` has a row per dimension."""
    vectors, low, high = shard
    scores, found = held
    ends = query * low, query * high
    least, most = np.minimum(*ends), np.maximum(*ends)
    order = np.argsort((most - least).astype(np.float64), kind="stable")
    floor = scores[-1] if len(scores) == k else None
    others = 0  # how many dimensions are not essential
    if floor is not None:
        others = int((np.cumsum((most - least)[order]) < floor - least.sum()).sum())
        if others == len(order) and others:
            return held
    essential, rest = order[others:], order[:others][::-1]
    alive, left = np.flatnonzero(ids != own), most[rest].sum()
    sums = (query[essential] @ vectors[essential] if len(essential) else np.zeros(len(ids)))[alive]
    for at in range(0, len(rest) + STEP, STEP):
        if floor is not None:
            still = sums + left >= floor
            alive, sums = alive[still], sums[still]
        if not len(alive):
            return held
        part = rest[at : at + STEP]
        if len(part):
            sums = sums + query[part] @ vectors[np.ix_(part, alive)]
            left = left - most[part].sum()
    return _best(np.concatenate([scores, sums]), np.concatenate([found, ids[alive]]), k)


def _shard_search(shared, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, own, vectors = shared.value
        queries = {n: (_matrix([vectors[i] for i in at]), at) for n in {len(v) for v in vectors}
                   for at in [[i for i, v in enumerate(vectors) if len(v) == n]]}
        held = [(np.empty(0), np.empty(0, np.int64))] * len(vectors)
        for batch in batches:
            lengths = batch["vector"].map(len)
            for n, rows in batch.groupby(lengths):
                if n not in queries:
                    continue
                shard, (asked, at) = _matrix(rows["vector"]), queries[n]
                if shard.dtype != asked.dtype or (shard.size and np.abs(shard).max() * np.abs(asked).max() * n >= _EXACT):
                    exact = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
                    shard, asked = exact(shard), exact(asked)
                ids = rows["id"].to_numpy(np.int64)
                for part in _blocks(shard):
                    block = np.ascontiguousarray(shard[part].T)
                    bounded = block, block.min(axis=1), block.max(axis=1)
                    for q, i in zip(asked, at, strict=True):
                        held[i] = _search(bounded, ids[part], q, own[i], held[i], k)
        for i, (scores, ids) in enumerate(held):
            if len(ids):
                yield pd.DataFrame({"number": numbers[i], "query_id": own[i], "vec_id": ids,
                                    "score": [max(-_LONG, min(_LONG, int(s))) for s in scores]})

    return search


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, block: int = QUERIES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; both tables hold ``id`` and ``vector`` (see ``scaled``)."""
    usable = "id is not null and vector is not null"
    asked = stage(queries.where(usable).withColumn("number", F.monotonically_increasing_id()), "queries")
    candidates = vectors.where(usable).select("id", "vector")
    blocks = max(1, -(-asked.count() // block))
    parts = []
    for b in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == b).collect()  # about ``block`` rows
        shared = queries.sparkSession.sparkContext.broadcast(
            ([r["number"] for r in rows], [r["id"] for r in rows], [np.array(r["vector"]) for r in rows]))
        found = candidates.mapInPandas(_shard_search(shared, k), "number long, query_id long, vec_id long, score long")
        parts.append(found if blocks == 1 else stage(found, "found"))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
