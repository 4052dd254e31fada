import math
import random

import pytest
from pyspark.sql import functions as F

from screenml.llm.vector_search import scaled, search_top_k


def _plain(rows, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, v in whole.items():
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in whole.items() if i != q and len(w) == len(v))
            out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("block", [7, 8192])
@pytest.mark.parametrize("size", [1.0, 1e5])
def test_matches_comparing_all(spark, block, size):
    r = random.Random(3)
    rows = [(i, [size * r.gauss(0, 1) * (j % 7 == i % 7 or 0.05) for j in range(24)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(50)]  # ties
    rows += [(500, None), (510, [None] * 24), (520, [float("nan")] * 24), (530, [float("inf")] + [0.0] * 23), (540, [1.0, 2.0]), (541, [0.5, 0.25])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").repartition(5)
    vectors = table.select("id", scaled(F.col("embedding")).alias("vector"))
    found = search_top_k(vectors.where("id % 10 = 0"), vectors, block=block).collect()
    assert {tuple(x) for x in found} == _plain(rows, 10) and len(found) == len(_plain(rows, 10))


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert search_top_k(vectors, vectors).count() == 0
