import random
from collections import Counter, defaultdict

import numpy as np

from screenml.llm import mixing
from tests.llm.tables import documents


def _targets(sizes, weights=(1, 2, 3)):
    """Share by weight, stop at three times a source, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        for s in over or open_:
            out[s] = 3.0 * sizes[s] if over else level * weight[s]
        left -= sum(out[s] for s in over)
        open_ = open_ - over if over else set()
    return out


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED", 16)
    r = random.Random(5)
    names = ["b", "a", None, "é", "c", "tiny"]
    rows = [(r.choices(names, [50, 5, 10, 10, 24, 1])[0], r.choice([10, 10, 10, r.randrange(1, 300)])) for _ in range(1500)]
    texts = ["w " * n for _, n in rows] + [None, "", "\x0b \n"]
    docs = documents(spark, texts, sources=[s for s, _ in rows] + ["a", "b", None])
    mixed = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), defaultdict(int)
    for s, n in rows:
        sizes[s] += n
    target, source = _targets(sizes), {i: s for i, (s, _) in enumerate(rows)} | {1500: "a", 1501: "b", 1502: None}
    assert len(mixed) == len(texts)
    for x in mixed:
        s = source[x.doc_id]
        assert x.size == len((texts[x.doc_id] or "").split()) and x.source_size == sizes[s] and abs(x.target - target[s]) < 1e-6 * target[s]
        assert 0 <= x.copies <= 3
        taken[s] += x.size * x.copies
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=lambda x: x.doc_id) == sorted(mixed, key=lambda x: x.doc_id)
    rows_out = mixing.take_mix(docs)
    assert rows_out.columns == docs.columns
    assert Counter(x.doc_id for x in rows_out.collect()) == Counter({x.doc_id: x.copies for x in mixed if x.copies})


def test_lengths_fill_the_budget():
    r = np.random.default_rng(1)
    for _ in range(50):
        sizes = np.unique(r.integers(0, 500, r.integers(1, 60)))
        counts = r.integers(1, 30, len(sizes))
        budget = int(r.integers(0, (sizes * counts).sum() + 1))
        take = mixing.fit_lengths(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all() and 0 <= budget - (take * sizes).sum() <= max(1, sizes[sizes > 0].min(initial=500))


def test_empty_tables_and_texts(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    assert [r.copies * r.size for r in mixing.mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
