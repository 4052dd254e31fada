"""Remove byte passages that occur more than once in the corpus.

Every suffix of every text matters only by its first ``length`` bytes here: two
suffixes that agree on them are a repeat. Any two equal passages choose the same
half-length piece inside them (the one with the smallest hash). Neighbouring
suffixes that choose the same piece overlap, so a run of n of them travels as one
text of n + length - 1 bytes, to the range of its piece. There the suffixes are
sorted by a 64-bit key, and those with equal keys are compared byte by byte. A bit
per suffix comes back that says whether it occurred elsewhere.

Most suffixes never travel: a passage whose chosen piece occurs once in the corpus
cannot repeat. A bit table of fixed size tells which pieces repeat; where it says so
wrongly, a suffix travels for nothing. Of texts that are equal throughout (by
SHA-256), one is searched for all. A run that a pack of texts holds several times is
sent once.

Null and short texts lose nothing; passages never cross texts. Rows that repeat an id
are texts of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenml.llm.staging import stage
from screenml.llm.words import mix, powers, prefix_sums

PACK_BYTES = 1 << 22
CHUNK = 1 << 16
TABLE_BITS = 29
#: Distinct copied texts (about 90 bytes each) that are sent to every task; more are joined by shuffle.
SMALL_COPIES = 1_000_000


def _pack(kind: str, limit: int):
    """Groups of neighbouring texts as single compressed rows."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, texts, copied, held = [], [], [], 0

        def packed() -> pd.DataFrame:
            return pd.DataFrame({"keys": [keys], "copied": [copied], "sizes": [[len(t) for t in texts]],
                                 "data": [zstandard.ZstdCompressor(3).compress(b"".join(texts))]})

        for batch in batches:
            named = batch["key"].astype(object).where(batch["key"].notna(), None)
            for key, text, copy in zip(named, batch["text"], batch["copied"], strict=True):
                keys.append(key)
                copied.append(copy)
                texts.append(text or b"")
                held += len(texts[-1])
                if held >= limit:
                    yield packed()
                    keys, texts, copied, held = [], [], [], 0
        if keys:
            yield packed()

    return pack, f"keys array<{kind}>, copied array<boolean>, sizes array<int>, data binary"


def _unpacked(data: bytes, sizes) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(np.asarray(sizes, np.int64))
    whole = zstandard.ZstdDecompressor().decompress(data, max_output_size=int(ends[-1]) or 1) if ends[-1] else b""
    return np.frombuffer(whole, np.uint8), ends


def _sliding(pick, a: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every n neighbours, by doubling."""
    size = 1
    while 2 * size <= n:
        a = pick(a[:-size], a[size:])
        size *= 2
    return pick(a[: len(a) - (n - size)], a[n - size :]) if n > size else a


def _passages(data: np.ndarray, ends: np.ndarray, length: int):
    """Per chunk: first position, valid starts, chosen pieces, and all pieces."""
    piece, (power, inverse) = length // 2, powers(CHUNK + length)
    starts = np.concatenate([[0], ends[:-1]])
    long = ends - starts >= length
    step = np.zeros(len(data) + 1, np.int32)
    np.add.at(step, starts[long], 1)
    np.add.at(step, ends[long] - length + 1, -1)
    valid = np.cumsum(step) > 0
    for at in range(0, len(data) - length + 1, CHUNK):
        part = data[at : at + CHUNK + length - 1]
        n = len(part) - length + 1
        own = valid[at : at + n]
        if not own.any():
            continue
        sums = prefix_sums(part, power)
        pieces = mix((sums[piece:] - sums[:-piece]) * inverse[: len(part) - piece + 1])
        yield at, own, _sliding(np.minimum, pieces, length - piece + 1), pieces


def _run(keys: np.ndarray) -> np.ndarray:
    """Sorted keys, each at most twice."""
    keys = np.sort(keys)
    if len(keys) < 3:
        return keys
    return keys[np.concatenate([[True, True], keys[2:] != keys[:-2]])]


def front_coded(run: np.ndarray) -> bytes:
    """First key, then differences in as few bytes as the largest takes."""
    steps = np.diff(run)
    width = max(1, (int(steps.max()).bit_length() + 7) // 8) if len(steps) else 1
    return bytes([width]) + run[:1].tobytes() + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def decoded(run: bytes) -> np.ndarray:
    width, steps = run[0], np.frombuffer(run, np.uint8, offset=9).reshape(-1, run[0])
    wide = np.zeros((len(steps) + 1, 8), np.uint8)
    wide[0] = np.frombuffer(run, np.uint8, 8, 1)
    wide[1:, :width] = steps
    return np.cumsum(wide.view(np.uint64).ravel(), dtype=np.uint64)


def _in_ranges(run: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The run cut by the keys' first bits."""
    ranges = (run >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(ranges)) + 1
    for part in np.split(run, cuts) if len(run) else []:
        yield int(part[0] >> np.uint64(64 - bits)), part


def _repeated(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs; the keys that occur more than once."""
    merged = np.sort(np.concatenate(runs), kind="stable")
    return np.unique(merged[1:][merged[1:] == merged[:-1]])


def _repeated_pieces(packs: DataFrame, length: int, bits: int) -> bytes:
    """Bit table of the chosen pieces that occur more than once, compressed."""
    piece = length // 2

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, sizes in zip(batch["data"], batch["sizes"], strict=True):
                found = []
                for _, own, chosen, pieces in _passages(*_unpacked(data, sizes), length):
                    # A piece counts wherever some passage around it has chosen it.
                    wide = np.zeros(len(chosen) + 2 * (length - piece), np.uint64)
                    wide[length - piece : length - piece + len(chosen)] = np.where(own, chosen, np.uint64(0))
                    found.append(pieces[_sliding(np.maximum, wide, length - piece + 1) == pieces])
                rows = [(r, front_coded(part)) for r, part in _in_ranges(_run(np.concatenate(found)), bits)] if found else []
                yield pd.DataFrame(rows, columns=["range", "run"])

    slots = TABLE_BITS - bits

    def table(group: pd.DataFrame) -> pd.DataFrame:
        repeated = _repeated([decoded(r) for r in group["run"]])
        marks = np.zeros(1 << slots, np.uint8)
        marks[((repeated >> np.uint64(64 - TABLE_BITS)) & np.uint64((1 << slots) - 1)).astype(np.int64)] = 1
        return pd.DataFrame({"range": group["range"].iloc[:1], "marks": [zstandard.compress(np.packbits(marks).tobytes())]})

    whole = np.zeros((1 << TABLE_BITS) // 8, np.uint8)  # 64 MB, whatever the corpus
    size = len(whole) >> bits
    found = packs.mapInPandas(choose, "range long, run binary").groupBy("range").applyInPandas(table, "range long, marks binary")
    for row in found.toLocalIterator():
        whole[row["range"] * size : (row["range"] + 1) * size] = np.frombuffer(zstandard.decompress(row["marks"]), np.uint8)
    return zstandard.compress(whole.tobytes())


@dataclass
class Runs:
    """Runs of neighbouring suffixes that go to one range; of equal runs, the first is sent for all."""

    starts: np.ndarray
    sizes: np.ndarray
    sent: list[bytes]
    place: np.ndarray
    twice: np.ndarray

    def positions(self, marks: np.ndarray) -> np.ndarray:
        """Where the marked suffixes begin; ``marks`` has a bit for every suffix sent."""
        own = self.sizes[np.unique(self.place, return_index=True)[1]]
        first = np.repeat((np.cumsum(own) - own)[self.place], self.sizes)
        step = np.arange(len(first)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        return (np.repeat(self.starts, self.sizes) + step)[marks[first + step]]


def _runs(data: np.ndarray, ends: np.ndarray, length: int, table: np.ndarray, bits: int) -> Iterator[tuple[int, Runs]]:
    """Each range that occurs and the runs of suffixes whose chosen piece may repeat."""
    at, chosen = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, own, piece, _ in _passages(data, ends, length):
        slot = piece >> np.uint64(64 - TABLE_BITS)
        marked = own & (table[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        at.append(np.flatnonzero(marked) + first)
        chosen.append(piece[marked])
    at, chosen = np.concatenate(at), np.concatenate(chosen)
    if not len(at):
        return
    begins = np.concatenate([[0], np.flatnonzero((np.diff(at) != 1) | (chosen[1:] != chosen[:-1])) + 1])
    starts, sizes = at[begins], np.diff(np.append(begins, len(at)))
    ranges = (mix(chosen[begins]) >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(ranges, kind="stable")
    whole = data.tobytes()
    for part in np.split(order, np.flatnonzero(np.diff(ranges[order])) + 1):
        known: dict[bytes, int] = {}
        place = np.array([known.setdefault(whole[a : a + n + length - 1], len(known))
                          for a, n in zip(starts[part].tolist(), sizes[part].tolist(), strict=True)], np.int64)
        yield int(ranges[part[0]]), Runs(starts[part], sizes[part], list(known), place, np.bincount(place) > 1)


def _keys(data: np.ndarray, sizes: np.ndarray, length: int, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of all suffixes of the runs that were sent."""
    ends = np.cumsum(sizes + length - 1)
    at = np.repeat(ends - sizes - length + 1, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    power, inverse = powers(CHUNK + length)
    keys = np.empty(len(at), np.uint64)
    for first in range(0, len(data) - length + 1, CHUNK):
        a, b = np.searchsorted(at, [first, first + CHUNK])
        sums, own = prefix_sums(data[first : first + CHUNK + length - 1], power), at[a:b] - first
        keys[a:b] = (sums[own + length] - sums[own]) * inverse[own]
    return at, mix(keys) >> np.uint64(64 - key_bits)


def _equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each a on are those from b on, eight at a time."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data.tobytes(), strides=(1,))
    same = np.ones(len(a), bool)
    for at in sorted({min(i, length - width) for i in range(0, length, width)}):
        same &= words[a + at] == words[b + at]
    return same


def _recurring(data: np.ndarray, at: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with another."""
    order = np.argsort(keys, kind="stable")
    pairs = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    same = np.concatenate([_equal_bytes(data, at[order[p]], at[order[p + 1]], length) for p in np.array_split(pairs, len(pairs) // CHUNK + 1)])
    found = np.zeros(len(at), bool)
    found[order[pairs[same]]] = True
    found[order[pairs[same] + 1]] = True
    # Different passages with one key may lie between equal ones.
    for key in np.unique(keys[order[pairs[~same]]]).tolist():
        own = order[np.searchsorted(keys, key, "left", order) : np.searchsorted(keys, key, "right", order)]
        texts = [data[i : i + length].tobytes() for i in at[own].tolist()]
        times = Counter(texts)
        found[own] = [times[t] > 1 for t in texts]
    return found


def _with_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text``, whether equal texts exist (``copied``), and whether another row stands for this one (``spare``)."""
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(key).alias("key"), body.alias("text"), F.sha2(body, 256).alias("digest"), F.xxhash64(key).alias("order"))
    equal = stage(rows.groupBy("digest").agg(F.count("*").alias("n"), F.min("order").alias("least")).where("n > 1").drop("n"), "copies")
    small = equal.count() <= SMALL_COPIES
    return (rows.join(F.broadcast(equal) if small else equal, "digest", "left")
            .select("key", "text", F.col("least").isNotNull().alias("copied"),
                    F.coalesce(F.col("order") > F.col("least"), F.lit(False)).alias("spare")))


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", key_bits: int = 64) -> DataFrame:
    """One row per document: ``key``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if some ``length`` bytes around it also start at another place.
    ``key_bits`` changes how many bytes are compared, not the result.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    pack, schema = _pack(kind, PACK_BYTES)
    rows = _with_copies(docs, key, text)
    spare = F.col("spare") & (F.octet_length("text") >= length)
    packs = stage(rows.where(~spare).select("key", "text", "copied").mapInPandas(pack, schema)
                  .withColumn("pack", F.monotonically_increasing_id()), "packs", "none")
    bits = min(20, max(2, (packs.count() // 4).bit_length()))  # about four packs' worth a range
    shared = spark.sparkContext.broadcast(_repeated_pieces(packs, length, bits))
    tables: list[np.ndarray] = []

    def runs(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, Runs]]:
        if not tables:
            tables.append(np.frombuffer(zstandard.decompress(shared.value), np.uint8))
        return _runs(data, ends, length, tables[0], bits)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, data, sizes in zip(batch["pack"], batch["data"], batch["sizes"], strict=True):
                out = [(r, pack, zstandard.compress(b"".join(own.sent), 1), [len(t) - length + 1 for t in own.sent], np.packbits(own.twice).tobytes())
                       for r, own in runs(*_unpacked(data, sizes))]
                yield pd.DataFrame(out, columns=["range", "pack", "run", "sizes", "twice"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(map(zstandard.decompress, group["run"])), np.uint8)
        sizes = np.concatenate(group["sizes"].tolist()).astype(np.int64)
        twice = np.concatenate([np.unpackbits(np.frombuffer(t, np.uint8), count=len(n)) for t, n in zip(group["twice"], group["sizes"], strict=True)])
        found = _recurring(data, *_keys(data, sizes, length, key_bits), length) | np.repeat(twice.astype(bool), sizes)
        ends = np.cumsum([sum(n) for n in group["sizes"]])
        marks = [np.packbits(part).tobytes() for part in np.split(found, ends[:-1])]
        return pd.DataFrame({"range": group["range"], "pack": group["pack"], "marks": marks})

    def cut(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = texts.iloc[0]
        data, ends = _unpacked(row["data"], row["sizes"])
        marks = dict(zip(answers["range"], answers["marks"], strict=True))
        step = np.zeros(len(data) + 1, np.int32)
        hits = np.concatenate([np.empty(0, np.int64), *[own.positions(np.unpackbits(np.frombuffer(marks[r], np.uint8)).astype(bool))
                                                        for r, own in runs(data, ends)]])
        step[hits] += 1  # every suffix is in one run
        step[hits + length] -= 1
        gone = np.cumsum(step[:-1]) > 0
        out = []
        begins = np.concatenate([[0], ends[:-1]])
        for name, copied, a, b in zip(row["keys"], row["copied"], begins.tolist(), ends.tolist(), strict=True):
            own = gone[a:b]
            if copied and b - a >= length:
                own[:] = True
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((name, data[a:b][~own].tobytes(), b - a, int(own.sum()), spans))
        return pd.DataFrame(out, columns=[key, "kept", "n_bytes", "n_removed", "n_spans"])

    answers = (packs.mapInPandas(send, "range long, pack long, run binary, sizes array<int>, twice binary").groupBy("range")
               .applyInPandas(answer, "range long, pack long, marks binary"))
    searched = (packs.groupBy("pack").cogroup(answers.groupBy("pack"))
                .applyInPandas(cut, f"`{key}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long"))
    size = F.octet_length("text").cast("long")
    return searched.unionByName(rows.where(spare).select(
        F.col("key").alias(key), F.lit(b"").alias("kept"), size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("long").alias("n_spans")))
