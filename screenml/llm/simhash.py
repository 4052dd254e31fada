"""Near-duplicate classes of documents by SimHash.

A fingerprint takes a bit where over half of a text's word shingles have it in
their hash. Fingerprints link when few bits differ.

The search embeds a fingerprint as the bit counts (0 to 2) of its 32 segments.
The Manhattan distance between two embeddings is at most the number of
differing bits. The 32 counts are cut into bands; where at most ``bits`` counts
differ, enough bands agree entirely, so each choice of that many bands is a grid
whose cells hold every linked pair. Within a cell the Manhattan bound comes
first, then the exact bit distance. A cell returns a spanning forest of its
links, not its pairs, and a crowded cell is compared block by block in many tasks.

Null texts and texts without words have fingerprint 0 and link like any other.
Rows that repeat are links of distance 0. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from screenml.llm.components import components
from screenml.llm.staging import stage

SEGMENTS = 32
LOW = 0x5555555555555555
SEED = 42
#: Fingerprints of one cell that are compared in one task.
CROWD = 16_384


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of the lower-cased text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in
                       zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)], np.uint64)
    n = len(hashes)
    # Bits as bytes, eight to a word: up to 255 rows add up without a carry.
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(n, 8)
    sums = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column as a long (two's complement)."""
    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def _embedded(x: Column) -> Column:
    """Segment bit counts in unary (00, 01, 11), so that differing bits add up the distances."""
    high = F.shiftrightunsigned(x, 1)
    either, both = x.bitwiseOR(high).bitwiseAND(F.lit(LOW)), x.bitwiseAND(high).bitwiseAND(F.lit(LOW))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _embed(x: np.ndarray) -> np.ndarray:
    high, low = x >> np.uint64(1), np.uint64(LOW)
    return ((x | high) & low) | (((x & high) & low) << np.uint64(1))


def _grids(bits: int) -> list[int]:
    """Masks of the segments that make up each grid's cells: all choices of half the bands."""
    bands = 2 * bits or 1
    edges = [SEGMENTS * i // bands for i in range(bands + 1)]
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(chosen)) for chosen in combinations(masks, bands - bits)]


def _forest(cells: np.ndarray, prints: np.ndarray, bits: int) -> tuple[list[int], list[int]]:
    """Positions of links that connect what is linked within each cell; cells are sorted."""
    root = np.arange(len(cells))
    shown = _embed(prints)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left: list[int] = []
    right: list[int] = []
    at, step = np.arange(len(cells)), 0
    while len(at):
        step += 1
        at = at[at < len(cells) - step]
        at = at[cells[at] == cells[at + step]]
        near = at[np.bitwise_count(shown[at] ^ shown[at + step]) <= bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= bits]
        for i in near[root[near] != root[near + step]].tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
    return left, right


_FOUND = "a long, b long, cell long, block long"


def _search(bits: int, crowd: int):
    """Reads rows sorted by cell; returns links, and crowded cells' rows with a block number."""
    def rows(a, b, cell, block) -> pd.DataFrame:
        return pd.DataFrame({"a": a, "b": b, "cell": cell, "block": block})

    def linked(cells: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        left, right = _forest(cells, prints.view(np.uint64), bits)
        return rows(prints[left], prints[right], 0, -1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, prints, spilled = np.empty(0, np.int64), np.empty(0, np.int64), 0
        for batch in batches:
            cells = np.concatenate([cells, batch["cell"].to_numpy(np.int64)])
            prints = np.concatenate([prints, batch["print"].to_numpy(np.int64)])
            first = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on
            if first and spilled:
                end = int(np.searchsorted(cells, cells[0], "right"))
                yield rows(prints[:end], 0, cells[:end], spilled + 1)
                cells, prints, first, spilled = cells[end:], prints[end:], first - end, 0
            if first:
                yield linked(cells[:first], prints[:first])
                cells, prints = cells[first:], prints[first:]
            while len(cells) > crowd:
                spilled += 1
                yield rows(prints[:crowd], 0, cells[:crowd], spilled)
                cells, prints = cells[crowd:], prints[crowd:]
        if len(cells):
            yield rows(prints, 0, cells, spilled + 1) if spilled else linked(cells, prints)

    return search


def link_fingerprints(prints: DataFrame, bits: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct longs in column ``print`` within ``bits`` differing bits."""
    embedded = _embedded(F.col("print"))
    masks = _grids(bits)
    cells = prints.select("print", F.posexplode(F.array(*[embedded.bitwiseAND(F.lit(m)) for m in masks])))
    cells = cells.select(F.xxhash64("pos", "col").alias("cell"), "print")
    found = stage(cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_search(bits, crowd), _FOUND), "found")

    # Each pair of a crowded cell's blocks meets in one group of at most two blocks.
    crowded = found.where("block > 0")
    blocks = crowded.groupBy("cell").agg(F.max("block").alias("blocks"))
    paired = (crowded.join(blocks, "cell")
              .select(F.col("a").alias("print"), "cell", "block", F.explode(F.sequence(F.lit(1), "blocks")).alias("other"))
              .select("print", "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = group["print"].to_numpy(np.int64)
        left, right = _forest(np.zeros(len(own), np.int64), own.view(np.uint64), bits)
        return pd.DataFrame({"a": own[left], "b": own[right]})

    return (found.where("block < 0").select("a", "b")
            .unionByName(paired.groupBy("cell", "i", "j").applyInPandas(compare, "a long, b long")))


def near_duplicate_classes(rows: DataFrame, bits: int = 3) -> DataFrame:
    """``print`` and ``class`` (a fingerprint that all of its class share) for each distinct ``print`` of ``rows``."""
    prints = stage(rows.select("print").distinct(), "prints")
    roots = components(link_fingerprints(prints, bits))
    return (prints.join(roots, prints["print"] == roots["node"], "left")
            .select("print", F.coalesce("root", "print").alias("class")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``print`` and ``component`` (the smallest non-null key reachable)."""
    rows = stage(docs.select(F.col(key), fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    classes = stage(near_duplicate_classes(rows, bits), "classes")
    least = rows.groupBy("print").agg(F.min(key).alias("least")).join(classes, "print")
    named = least.groupBy("class").agg(F.min("least").alias("component"))
    labels = classes.join(named, "class").select("print", "component")
    return rows.join(labels, "print").select(key, "print", "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """Keep one row of each class: the one with the smallest key (null last), the first in the table among equals."""
    # The document travels in a column of its own, so no name of its columns can clash.
    staged = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                               fingerprint(F.col(text), shingle).alias("print")), "documents")
    name = F.col("doc")[key]
    rows = staged.select("row", "print", F.struct(name.isNull(), name, "row").alias("order"))
    classes = stage(near_duplicate_classes(rows, bits), "classes")
    best = rows.groupBy("print").agg(F.min("order").alias("order")).join(classes, "print")
    kept = best.groupBy("class").agg(F.min("order").alias("order")).select(F.col("order.row").alias("row"))
    return staged.join(kept, "row", "left_semi").select("doc.*")
