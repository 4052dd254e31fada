import random
from collections import Counter

from screenml.llm import decontamination as d
from tests.llm.tables import documents, prose


def _edited(text, seed, edits):
    r, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = "new"
    return " ".join(words)


def _grams(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _similar(text, item):
    """Best similarity of any window as long as the item."""
    words, other = text.lower().split(), item.lower().split()
    target, best = _grams(other), 0.0
    for a in range(max(1, len(words) - len(other) + 1)):
        own = _grams(words[a : a + len(other)])
        best = max(best, (own & target).total() / (own | target).total())
    return best


def test_finds_what_comparing_all_windows_finds(spark):
    items = [prose(1000 + i, 15 + 5 * (i % 9)) for i in range(40)]
    texts = [prose(i, 50) + "\n" + _edited(items[i % 40], i, i % 4).upper() + " " + prose(i + 500, 30) for i in range(80)]
    texts += [" ".join(items[3].split()[1:]), items[0] + " " + items[1], None, "", "one two", prose(5000, 300)]
    benchmark = spark.createDataFrame([*enumerate([*items, "one two"]), (90, None), (91, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in d.find_leaks(documents(spark, texts), benchmark).collect()}
    exact = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if t and _similar(t, item) >= 0.8}
    exact.add((84, 40))
    assert found <= exact and len(found) >= 0.98 * len(exact)
    clean = {i for i in range(len(texts))} - {i for i, _ in found}
    assert {r.doc_id for r in d.drop_leaking(documents(spark, texts), benchmark).collect()} == clean


def test_large_benchmarks_are_searched_in_turns(spark):
    items = [prose(i, 30) for i in range(20)]
    docs = documents(spark, [*items, prose(900, 200)])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in d.find_leaks(docs, benchmark, items=4).collect()} == {(i, i) for i in range(20)}
    kept = d.drop_leaking(docs, benchmark, items=4)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [20]


def test_long_texts_are_searched_in_pieces():
    items = [prose(1000 + i, 10 + 7 * i).encode() for i in range(12)]
    index = d.ItemIndex(list(range(12)), items, 0.8)
    texts = [b" ".join([prose(i, 40 * i).encode(), items[i], prose(i + 50, 90).encode(), items[i - 1], items[i]]) for i in range(12)]
    for own in d.shingles([*texts, b"a b", items[3][:-4]]):
        assert index.search(own, 32) == index.search(own) == index.search(own, 10**9)
    text = (prose(7, 200_000, 10**6) + " ").encode() * 4 + items[5]  # very long, the item at its end
    assert [(i, s) for i, s, _ in index.search(d.shingles([text])[0])] == [(5, 1.0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert d.find_leaks(documents(spark, ["a b c d e f"]), empty).count() == 0
    assert d.find_leaks(documents(spark, []), empty).count() == 0
