import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from screenml.llm import simhash
from screenml.llm.components import components
from tests.llm.tables import documents, prose


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints, bits):
    root = {p: p for p in prints}
    for _ in prints:
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("text", [None, "", "  \t\n", "One", "one TWO", "ÀB c\x0bd\x0ce\x85f g", prose(1, 300), "a b c " * 700])
def test_fingerprint(text):
    assert simhash.fingerprint_of(None if text is None else text.encode(), 3) == plain_fingerprint(text)


def test_components_of_documents_match_comparing_all(spark):
    texts = [None, "", "\n", *[prose(i, 120) for i in range(12)]]
    texts += [t.replace("w1 ", "w2 ", 1) + " end" for t in texts[3:] for _ in range(2)] + ["x"] * 5
    docs = documents(spark, texts)
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    root = plain_roots(set(prints.values()), 3)
    least = {}
    for i, p in prints.items():
        least[root[p]] = min(i, least.get(root[p], i))
    assert len(rows) == len(texts)
    assert {(r.doc_id, r.print, r.component) for r in rows} == {(i, signed(p), least[root[p]]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


@pytest.mark.parametrize("crowd", [5, 10_000])
def test_links_connect_dense_groups_also_when_cells_are_crowded(spark, crowd):
    r = random.Random(4)
    prints = set()
    for _ in range(4):
        centre = r.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in r.sample(range(64), r.randrange(4))) for _ in range(40)}
        for _ in range(20):  # a chain away from the centre
            centre ^= sum(1 << b for b in r.sample(range(64), 3))
            prints.add(centre)
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = [(x.a, x.b) for x in simhash.link_fingerprints(table, 3, crowd).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    joined = {x.node: x.root for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    exact = plain_roots(prints, 3)
    groups = lambda of: {frozenset(p for p in prints if of(p) == g) for g in map(of, prints)}
    assert groups(lambda p: joined.get(signed(p), signed(p))) == groups(exact.get)


def test_repeated_and_null_ids_and_empty_table(spark):
    docs = documents(spark, ["a b c d"] * 4 + ["z y x"], ids=[None, None, 3, 3, None])
    assert {(r.doc_id, r.component) for r in simhash.near_duplicates(docs).collect()} == {(None, 3), (3, 3), (None, None)}
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == ["a b c d", "z y x"]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in components(chain).collect()} == {(i, 0) for i in range(1, 200)}
