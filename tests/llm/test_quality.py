import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenml.llm import quality
from tests.llm.tables import documents, prose


def _texts(n):
    out = []
    for i in range(n):
        text = prose(i, random.Random(i).randrange(20, 200))
        out.append((text, 1) if i % 2 else (" ".join(w.upper() + "!!" for w in text.split()), 0))
    return out


def test_learns_to_tell_shouting_from_prose(spark):
    rows = _texts(400)
    docs = documents(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows) if i < 300] + [(None, 1), (5, None)], "doc_id long, quality int")
    weights = quality.fit(docs, labels)
    scored = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(F.col("text"), weights).alias("s")).collect()}
    assert np.mean([(scored[i] >= 0.5) == rows[i][1] for i in range(300, 400)]) > 0.97


def test_features_do_not_depend_on_neighbours():
    texts = [b"", b"One two, THREE", None, b"a", b"x y " * 500]
    slots, first = quality.features(texts)
    for i, t in enumerate(texts):
        assert slots[first[i] : first[i + 1]].tolist() == quality.features([t])[0].tolist()


def test_null_and_empty_texts_and_missing_labels(spark):
    docs = documents(spark, [None, "", " \n"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit(docs, none) is None
    assert [r.s for r in docs.select(quality.score(F.col("text"), None).alias("s")).collect()] == [1.0] * 3
    weights = np.zeros(quality.SLOTS + 1, np.float32)
    assert [r.s for r in docs.select(quality.score(F.col("text"), weights).alias("s")).collect()] == [0.5] * 3


def test_a_repeated_document_is_learnt_once(spark):
    texts = [f"{prose(i, 20)} {'good' if i % 2 else 'bad'}" for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    once = quality.fit(documents(spark, texts), labels, tasks=2)
    often = quality.fit(documents(spark, texts + texts[:1] * 200, ids=[*range(40), *[0] * 200]), labels, tasks=2)
    assert (once == often).all()


@pytest.mark.parametrize("label", [0, 1])
def test_labels_of_one_class(spark, label):
    docs = documents(spark, [prose(1, 30), "", None])
    weights = quality.fit(docs, spark.createDataFrame([(0, label)], "doc_id long, quality int"))
    assert [round(r.s, 6) for r in docs.select(quality.score(F.col("text"), weights).alias("s")).collect()] == [label] * 3


def test_equal_texts_score_alike(spark):
    r = np.random.default_rng(1)
    weights = r.standard_normal(quality.SLOTS + 1).astype(np.float32)
    texts = [t for i in range(200) for t in (prose(i, int(r.integers(1, 90))), "the same text, again and again")]
    scores = [s.s for s in documents(spark, texts).where("doc_id % 2 = 1").select(quality.score(F.col("text"), weights).alias("s")).collect()]
    assert len(scores) == 200 and len(set(scores)) == 1
