import random

import pytest

from screenml.llm.periodic import find_runs, runs_of
from tests.llm.tables import documents, prose


def _plain(words, min_length, periods):
    """All runs, by trying every period from the smallest on."""
    found = []
    for period in range(1, len(words) // periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            run = words[start : start + length]
            if length >= max(min_length, periods * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize(("min_length", "periods"), [(4, 2), (6, 3), (24, 3), (5, 4)])
def test_runs_of_small_alphabets(min_length, periods):
    r = random.Random(min_length)
    for _ in range(400):
        words = [r.randrange(r.choice([1, 2, 3, 5])) for _ in range(r.randrange(50))]
        pattern = [r.randrange(4) for _ in range(r.randrange(1, 12))]
        at = r.randrange(len(words) + 1)
        words[at:at] = (pattern * 9)[: r.randrange(60)]
        assert runs_of(words, min_length, periods) == _plain(words, min_length, periods)


def test_texts_match_plain_search(spark):
    r = random.Random(2)
    pattern = lambda n: [f"é{r.randrange(10**6)}" for _ in range(n)]
    texts = [None, "", " \n\t", "one", "ha " * 23, "ha " * 24, "a b c " * 30, "  x " * 40, prose(1, 3000), prose(2, 500, 3)]
    texts += [" ".join(pattern(9) + (p := pattern(n)) * 3 + p[: n // 2] + pattern(4)) for n in (1, 7, 8, 9, 30, 400)]
    texts += [" ".join((p := pattern(8)) * 3 + (q := pattern(11)) * 4 + p * 3 + q), texts[-1], texts[-1] + "  " + texts[-1]]
    texts += [" ".join(["v", *pattern(3)] * 40 + pattern(20_000) * 3)]  # very long
    rows = {x.doc_id: x for x in find_runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = _plain(words, 24, 3) if len(words) < 5000 else [(0, 160, 4), (160, 60_000, 20_000)]
        assert [tuple(run) for run in rows[i].runs] == expected
        assert rows[i].collapsed == _collapsed(words, expected)


def test_empty_table(spark):
    assert find_runs(documents(spark, [])).count() == 0
