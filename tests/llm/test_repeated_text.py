import random
from collections import Counter

import numpy as np
import pytest

from screenml.llm import repeated_text
from tests.llm.tables import documents, prose


def _plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = {}
    for n, t in enumerate(data):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[n] = (bytes(b for b, g in zip(t, gone, strict=True) if not g), len(t), sum(gone), spans)
    return out


@pytest.mark.parametrize(("length", "key_bits"), [(21, 64), (200, 64), (200, 8)])
def test_matches_comparing_all_passages(spark, length, key_bits):
    r = random.Random(length)
    shared = [prose(9000 + i, 60) for i in range(5)]
    texts = [None, "", "short", "a" * 450, "ab" * 150 + "c", "x" * 199, "x" * 200, prose(77, 40_000, 10**6)]
    texts += [prose(i, r.randrange(5, 200)) + r.choice(shared)[r.randrange(40) :] + prose(i + 300, 20) for i in range(60)]
    texts += [texts[-1], texts[-2] + "!"]
    rows = repeated_text.remove_repeats(documents(spark, texts), length, key_bits=key_bits).collect()  # short keys are shared by different passages
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == _plain(texts, length)


def test_front_coding_round_trip():
    keys = np.random.default_rng(0).integers(0, 2**64, 1000, dtype=np.uint64, endpoint=False)
    for some in (keys, keys[:1], np.array([0, 2**64 - 1], np.uint64), np.array([5, 5, 5], np.uint64)):
        run = repeated_text._run(some)
        assert (repeated_text.decoded(repeated_text.front_coded(run)) == run).all()


def test_null_ids_and_empty_table(spark):
    rows = repeated_text.remove_repeats(documents(spark, ["q" * 300, "r s"], ids=[None, None])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(None, 0), (None, 300)]
    assert repeated_text.remove_repeats(documents(spark, [])).count() == 0
