"""Vectorised word hashing over UTF-8 bytes, used inside Python tasks."""

from __future__ import annotations

import functools
import hashlib

import numpy as np

CHUNK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@functools.cache
def byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False)


@functools.cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0..n modulo 2**64, and their inverses."""
    def run(x: int) -> np.ndarray:
        a = np.full(n + 1, x, np.uint64)
        a[0] = 1
        return np.cumprod(a)

    return run(_MULTIPLIER), run(pow(_MULTIPLIER, -1, 2**64))


def prefix_sums(data: np.ndarray, power: np.ndarray) -> np.ndarray:
    """Running polynomial hash: a span's hash is a difference of two entries."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * power[: len(data)], out=out[1:])
    return out


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes; spans are sorted and do not overlap."""
    power, inverse = powers(CHUNK)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + CHUNK, "right"))
        if j <= i:  # a single word longer than a chunk
            out[i] = int.from_bytes(hashlib.blake2b(data[base : ends[i]], digest_size=8).digest())
            i += 1
            continue
        sums = prefix_sums(data[base : ends[j - 1]], power)
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than ASCII white space."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = _IS_SPACE[data]
    step = np.diff(space)
    return np.flatnonzero(step == -1), np.flatnonzero(step == 1)


def joined(texts) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (null: none) with line breaks between; where each begins."""
    parts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(parts), np.uint8)
    sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    return data, np.concatenate([[0], np.cumsum(sizes)])


def words_of(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and the index of each text's first word."""
    starts, ends = word_bounds(data)
    return hash_spans(data, starts, ends), np.searchsorted(starts, begins)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on (across text borders too)."""
    m = max(0, len(words) - n + 1)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out = out * np.uint64(_MULTIPLIER) + words[k : k + m]
    return mix(out)
