"""Find benchmark items inside documents.

A window as long as an item (in five-word shingles) is compared with it by
SimHash first. Fingerprints are cut into blocks, and an index lists, for each
block value, the items within a few bits of it: if two fingerprints differ in at
most ``RADIUS`` bits, one block differs in at most ``BLOCK_RADIUS``. What the
index returns within the radius is verified exactly, by the weighted Jaccard
similarity of the shingles (each weighs as often as it occurs). Letter case is
ignored. A long document is searched in overlapping pieces, and a large benchmark in
turns, each a pass of its own, so a task holds the index of one turn at a time.

Windows that hold too few shingles of any item at all cannot reach the
similarity and are never hashed; this loses nothing. A document shorter than an
item is one window. Texts of fewer than five words are a single shingle. Null or
empty texts, in either table, match nothing. Of equally similar windows the first
counts. Rows that repeat are judged alike, each by itself; an empty table, on either
side, gives no leaks.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from screenml.llm.staging import stage
from screenml.llm.words import joined, ngrams, words_of

SHINGLE = 5
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
BLOCK_RADIUS = 3
RADIUS = len(BLOCKS) * (BLOCK_RADIUS + 1) - 1
#: Items sent to the tasks at once; a larger benchmark is searched in several turns.
ITEMS = 1024
#: Shingles of a document whose windows are compared at once (about 300 bytes each).
PIECE = 1 << 18
LEAKS = "array<struct<item_id:long,similarity:double,first_word:int>>"


def shingles(texts) -> list[np.ndarray]:
    """Shingle hashes of each text."""
    data, begins = joined(texts)
    words, first = words_of(data, begins)
    grams = ngrams(words, SHINGLE)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        out.append(grams[a : b - SHINGLE + 1] if b - a >= SHINGLE else ngrams(words[a:b], max(1, b - a)))
    return out


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)


def _packed(counts: np.ndarray, n: int) -> np.ndarray:
    return np.packbits(2 * counts > n, axis=-1).view(np.uint64).ravel()


def _block(prints: np.ndarray, at: int, width: int) -> np.ndarray:
    return (prints >> np.uint64(at)) & np.uint64((1 << width) - 1)


class ItemIndex:
    """Shingles, fingerprints and block index of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[bytes], similarity: float):
        pairs = [(i, s) for i, s in zip(ids, shingles(texts), strict=True) if len(s)]
        self.ids = [i for i, _ in pairs]
        self.items = [dict(zip(*np.unique(s, return_counts=True), strict=True)) for _, s in pairs]
        self.sizes = np.array([len(s) for _, s in pairs], np.int64)
        self.prints = np.array([_packed(_bits(s).sum(axis=0, dtype=np.int64), len(s))[0] for _, s in pairs], np.uint64)
        self.known = np.unique(np.concatenate([s for _, s in pairs] or [np.empty(0, np.uint64)]))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True
        self.similarity = similarity
        #: By size, its items and, for each block, which of them are within BLOCK_RADIUS of every value.
        self.blocks: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}

    def near(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint (its position) and an item of ``size`` shingles within RADIUS bits."""
        if size not in self.blocks:
            items = np.flatnonzero(self.sizes == size)
            self.blocks[size] = items, [
                np.bitwise_count(np.arange(1 << width, dtype=np.uint64)[:, None] ^ _block(self.prints[items], at, width)) <= BLOCK_RADIUS
                for at, width in BLOCKS]
        items, tables = self.blocks[size]
        found = np.zeros((len(prints), len(items)), bool)
        for table, (at, width) in zip(tables, BLOCKS, strict=True):
            found |= table[_block(prints, at, width).astype(np.int64)]
        i, j = np.nonzero(found)
        close = np.bitwise_count(prints[i] ^ self.prints[items[j]]) <= RADIUS
        return i[close], items[j[close]]

    def search(self, own: np.ndarray, piece: int = PIECE) -> list[tuple[int, float, int]]:
        """Items that a document's shingles hold: id, similarity and first word of the best window."""
        longest = int(self.sizes.max()) if len(self.sizes) else 0
        best: dict[int, tuple[float, int]] = {}
        for at in range(0, max(1, len(own) - longest + 1), piece):
            for item, (similarity, start) in self._best(own[at : at + piece + longest]).items():
                if item not in best or similarity > best[item][0]:
                    best[item] = (similarity, start + at)
        return [(self.ids[item], s, start) for item, (s, start) in sorted(best.items())]

    def _best(self, own: np.ndarray) -> dict[int, tuple[float, int]]:
        maybe = np.flatnonzero(self.filter[own >> np.uint64(44)])
        if not len(maybe):
            return {}
        at = np.minimum(np.searchsorted(self.known, own[maybe]), len(self.known) - 1)
        maybe = maybe[self.known[at] == own[maybe]]
        if not len(maybe):
            return {}
        hits = np.zeros(len(own) + 1, np.int64)
        hits[maybe + 1] = 1
        hits = np.cumsum(hits)
        best: dict[int, tuple[float, int]] = defaultdict(lambda: (0.0, 0))
        sums = None
        for size in np.unique(self.sizes[self.sizes * self.similarity <= hits[-1]]).tolist():
            window = min(size, len(own))
            # Sharing k of size + window shingles gives k / (size + window - k) at most.
            need = math.ceil(self.similarity * (size + window) / (1 + self.similarity) - 1e-9)
            starts = np.flatnonzero(hits[window:] - hits[: len(hits) - window] >= need)
            if not len(starts):
                continue
            if sums is None:
                sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_bits(own), axis=0, dtype=np.int32)])
            prints = _packed(sums[starts + window] - sums[starts], window)
            held: dict[int, dict] = {}
            for i, item in zip(*map(np.ndarray.tolist, self.near(prints, size)), strict=True):
                start = int(starts[i])
                if start not in held:
                    held[start] = dict(zip(*np.unique(own[start : start + window], return_counts=True), strict=True))
                shared = sum(min(n, held[start].get(h, 0)) for h, n in self.items[item].items())
                similarity = shared / (size + window - shared)
                if similarity >= self.similarity and similarity > best[item][0]:
                    best[item] = (float(similarity), start)
        return {item: found for item, found in best.items() if found[0]}


def leaked_items(text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text",
                 similarity: float = 0.8, items: int = ITEMS) -> list[Column]:
    """Benchmark items that a text column holds, as arrays of structs, one column for each turn.

    A turn searches at most about ``items`` items.
    """
    rows = benchmark.select(F.col(item).alias("item"), F.lower(F.col(item_text)).cast("binary").alias("text")).where("text is not null")
    turns = max(1, math.ceil(rows.count() / items))
    found = []
    for turn in range(turns):
        part = rows.where(F.pmod(F.xxhash64("text", "item"), F.lit(turns)) == turn).orderBy("item", "text").collect()
        shared = benchmark.sparkSession.sparkContext.broadcast(([r["item"] for r in part], [bytes(r["text"]) for r in part]))
        found.append(_searcher(shared, similarity)(F.lower(text).cast("binary")))
    return found


def _searcher(shared, similarity: float):
    index: list[ItemIndex] = []

    @pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(ItemIndex(*shared.value, similarity))
        values, out = texts.tolist(), []
        for at in range(0, len(values), 256):
            for own in shingles(values[at : at + 256]):
                out.append([{"item_id": i, "similarity": s, "first_word": w} for i, s, w in index[0].search(own)])
        return pd.Series(out)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               similarity: float = 0.8, items: int = ITEMS) -> DataFrame:
    """One row per document and leaked item: ``key``, ``item_id``, ``similarity``, ``first_word``."""
    turns = [docs.select(key, leaks.alias("_leaks")).select(key, F.inline("_leaks"))
             for leaks in leaked_items(F.col(text), benchmark, similarity=similarity, items=items)]
    if len(turns) == 1:
        return turns[0]
    return functools.reduce(DataFrame.unionByName, [stage(found, "leaks") for found in turns])


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text: str = "text", similarity: float = 0.8, items: int = ITEMS) -> DataFrame:
    """Documents that hold no benchmark item, unchanged."""
    for turn, leaks in enumerate(leaked_items(F.col(text), benchmark, similarity=similarity, items=items)):
        docs = (stage(docs, "clean") if turn else docs).where(F.size(leaks) == 0)
    return docs
