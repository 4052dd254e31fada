"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

A tree is a sorted array of long hash strings, one for each vector; each bit says on
which side of a random plane the vector lies. Vectors whose strings agree in a
longer prefix tend to be nearer. A query descends to its longest prefix match in
every tree. Then it climbs in all trees together, one bit at a time, and takes what
shares that prefix until it has enough candidates, whose scores are exact. To search
by inner product, each vector gets one more component that makes all equally long.

How many candidates are enough depends on the data, so a bounded sample decides: the
smallest share of the vectors with which its queries find ``recall`` of their true
neighbours. Data without any structure need about half of all vectors.

Each task builds forests over its own vectors, and every vector is indexed. Queries
go out in blocks of bounded size, each against all forests. Results merge by score,
ties to the smaller id.

Vectors that are null, zero or hold a null or non-finite component take no part, nor
do rows without an id; vectors of different length are not compared. Each query row
is answered by itself, and rows with its id are not among its results. Equal vectors
get equal scores. Without queries or vectors the result is empty.
"""

from __future__ import annotations

import functools
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenml.llm.staging import stage

TREES, BITS = 16, 64
#: Queries sent to all tasks at once.
QUERIES = 8192
#: Components of the vectors of one forest.
FOREST_SIZE = 1 << 22
SAMPLE_VECTORS, SAMPLE_QUERIES = 8192, 512
SHARES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def usable(vector: Column) -> Column:
    """The vector as doubles; null unless all components are finite and one is not zero."""
    values = F.transform(vector, lambda x: x.cast("double"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(values, odd) & F.exists(values, lambda x: x != 0), values)


@functools.cache
def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size + 1, TREES * BITS))


def _hashed(vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Hash strings by tree and vector, as numbers that sort like them."""
    planes = _planes(vectors.shape[1])
    out = np.empty((TREES, len(vectors)), np.uint64)
    for at in range(0, len(vectors), 4096):
        part = slice(at, at + 4096)
        sides = vectors[part] @ planes[:-1] + extra[part, None] * planes[-1] > 0
        out[:, part] = np.packbits(sides, axis=1).view(">u8").astype(np.uint64).T
    return out


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, added up in the same order for every vector, so that equal vectors tie."""
    out = np.zeros(len(vectors))
    for column, x in zip(vectors.T, query.tolist(), strict=True):
        out += column * x
    return out


class Forest:
    """Sorted hash strings of some vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        squares = (scaled**2).sum(axis=1)
        keys = _hashed(scaled, np.sqrt(squares.max() - squares))
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    def _ranges(self, asked: np.ndarray, level: int) -> np.ndarray:
        """By tree, query and end: where the strings that share the query's first ``level`` bits lie."""
        rest = np.uint64((1 << (BITS - level)) - 1)
        return np.stack([np.stack([np.searchsorted(keys, own & ~rest, "left"), np.searchsorted(keys, own | rest, "right")], axis=1)
                         for keys, own in zip(self.keys, asked, strict=True)])

    def _longest(self, asked: np.ndarray) -> int:
        """The longest prefix that any query shares with a string; its neighbours in the order decide."""
        apart = np.uint64(2**BITS - 1)
        for keys, own in zip(self.keys, asked, strict=True):
            at = np.searchsorted(keys, own)
            for near in (np.maximum(at - 1, 0), np.minimum(at, len(keys) - 1)):
                apart = min(apart, (keys[near] ^ own).min())
        return BITS - int(apart).bit_length()

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's position and those of at least ``enough`` vectors (all, if fewer)."""
        asked = _hashed(queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries)))
        active, level = np.arange(len(queries)), self._longest(asked)
        deeper = np.zeros((TREES, len(queries), 2), np.int64)
        while len(active):
            ranges = self._ranges(asked[:, active], level)
            # How many different vectors to expect where trees overlap by chance.
            missed = np.prod(1 - (ranges[:, :, 1] - ranges[:, :, 0]) / len(self.ids), axis=0)
            full = len(self.ids) * (1 - missed) >= 0.95 * enough
            rest = []
            for i in range(len(active)):
                found = self._gathered(deeper[:, i], ranges[:, i], enough) if full[i] or not level else None
                if found is None:
                    rest.append(i)
                else:
                    yield int(active[i]), found
            active, deeper, level = active[rest], ranges[:, rest], level - 1

    def _gathered(self, deeper: np.ndarray, ranges: np.ndarray, enough: int) -> np.ndarray | None:
        """What shares the longer prefix, and tree by tree what shares this one; None if that is not enough."""
        marks = np.zeros(len(self.ids), bool)
        for order, (a, b) in zip(self.order, deeper.tolist(), strict=True):
            marks[order[a:b]] = True
        for order, (a, b) in zip(self.order, ranges.tolist(), strict=True):
            marks[order[a:b]] = True
            if np.count_nonzero(marks) >= enough:
                return np.flatnonzero(marks)
        return np.flatnonzero(marks) if marks.all() else None

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's position, and the ids and scores of the k best candidates, the best first."""
        for i, at in self.candidates(queries, max(2 * k + 1, int(np.ceil(share * len(self.ids))))):
            at = at[self.ids[at] != own[i]]
            if len(at) > 4 * k:
                # Products in any order of addition are close enough to leave out most vectors.
                close = self.vectors[at] @ queries[i]
                least = np.partition(close, len(at) - k)[len(at) - k]
                at = at[~(close < least - 1e-9 * np.abs(close).max())]
            scores = _scores(self.vectors[at], queries[i])
            best = np.lexsort((self.ids[at], -scores))[:k]
            yield i, self.ids[at[best]], scores[best]


def fitted_share(vectors: np.ndarray, k: int, recall: float) -> float:
    """The smallest share of candidates with which sampled queries find ``recall`` of their ``k`` true neighbours."""
    if len(vectors) <= 2 * k + 1:
        return 1.0
    forest = Forest(np.arange(len(vectors)), vectors)
    asked = np.arange(0, len(vectors), max(1, len(vectors) // SAMPLE_QUERIES))
    worst = [scores[-1] for _, _, scores in sorted(forest.nearest(vectors[asked], asked, k, 1.0), key=lambda r: r[0])]

    def suffices(share: float) -> bool:
        found = sum(int((scores >= worst[i]).sum()) for i, _, scores in forest.nearest(vectors[asked], asked, k, share))
        return found >= recall * k * len(asked)

    return SHARES[bisect_left(SHARES[:-1], True, key=suffices)]


def _search(shared, k: int, share: float):
    """Builds forests from a task's vectors and answers all queries of the block."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, own, queries = shared.value
        held: list[pd.DataFrame] = []

        def answered() -> Iterator[pd.DataFrame]:
            rows = pd.concat(held)
            for size, part in rows.groupby(rows["vector"].map(len)):
                asked = np.flatnonzero(np.array([len(q) == size for q in queries]))
                if len(asked):
                    forest = Forest(part["id"].to_numpy(np.int64), np.stack(part["vector"]))
                    for i, ids, scores in forest.nearest(np.stack([queries[a] for a in asked]), own[asked], k, share):
                        yield pd.DataFrame({"number": numbers[asked[i]], "query_id": own[asked[i]], "vec_id": ids, "score": scores})

        for batch in batches:
            held.append(batch)
            if sum(len(b) * len(b["vector"].iloc[0]) for b in held if len(b)) >= FOREST_SIZE:
                yield pd.concat(answered(), ignore_index=True)
                held = []
        found = list(answered()) if held else []
        if found:
            yield pd.concat(found, ignore_index=True)

    return search


def search_nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = 0.95, block: int = QUERIES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; both tables hold ``id`` and ``vector`` (see ``usable``)."""
    kept = "id is not null and vector is not null"
    asked = stage(queries.where(kept).select("id", "vector", F.monotonically_increasing_id().alias("number")), "queries")
    candidates = vectors.where(kept).select("id", "vector")
    total = candidates.count()
    drawn = candidates.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_VECTORS / max(total, 1)) * (1 << 30)))
    sample = [np.array(r["vector"]) for r in drawn.select("vector").limit(2 * SAMPLE_VECTORS).collect()]
    # The sample's nearest few stand for the nearest k of all.
    share = max([fitted_share(np.stack(part), max(1, round(k * len(sample) / total)), recall)
                 for n in {len(v) for v in sample} if (part := [v for v in sample if len(v) == n])], default=1.0)
    blocks, parts = max(1, -(-asked.count() // block)), []
    for b in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == b).collect()  # about ``block`` rows
        shared = queries.sparkSession.sparkContext.broadcast(
            (np.array([r["number"] for r in rows], np.int64), np.array([r["id"] for r in rows], np.int64), [np.array(r["vector"]) for r in rows]))
        found = candidates.mapInPandas(_search(shared, k, share), "number long, query_id long, vec_id long, score double")
        parts.append(found if blocks == 1 else stage(found, "found"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return (functools.reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
