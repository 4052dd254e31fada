"""Small document tables for the tests; every text is made up here."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, row string, size int, key string, kept string, doc int, print int, `order` int, copies int, draw int, cut int, _row int"


def documents(spark, texts, sources=None, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, s, "x", 1, None, "y", *range(7)) for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}é" if r.random() < 0.1 else f"w{r.randrange(vocabulary)}" for _ in range(words))
