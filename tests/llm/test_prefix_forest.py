import numpy as np
import pytest
from pyspark.sql import functions as F

from screenml.llm.prefix_forest import search_nearest, usable


def _plain(rows, k, every=10):
    known = {i: np.array(v, float) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, v in known.items():
        if q % every == 0:
            scores = sorted((-float(np.cumsum(v * w)[-1]), i)
                            for i, w in known.items() if i != q and len(w) == len(v))
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def _found(spark, rows, k, **options):
    table = spark.createDataFrame(rows, "id long, embedding array<double>").repartition(4)
    vectors = table.select("id", usable(F.col("embedding")).alias("vector"))
    out = {}
    for r in search_nearest(vectors.where("id % 10 = 0"), vectors, k, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("clusters", [1, 40])
@pytest.mark.parametrize("block", [60, 8192])
def test_recall_against_comparing_all(spark, clusters, block):
    r = np.random.default_rng(clusters)
    centres = 3 * r.standard_normal((clusters, 24)) * (clusters > 1)
    vectors = (centres[r.integers(clusters, size=3000)] + r.standard_normal((3000, 24))) * r.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found, true = _found(spark, rows, 20, block=block), _plain(rows, 20)
    assert found.keys() == true.keys() and all(len(v) == 20 for v in found.values())
    hits = sum(len(set(found[q]) & set(true[q])) for q in true)  # scores agree to the last bit
    assert hits >= 0.9 * 20 * len(true)


def test_odd_rows(spark):
    r = np.random.default_rng(5)
    same = r.standard_normal(8).tolist()
    rows = [(i, same) for i in range(30)] + [(30 + i, r.standard_normal(8).tolist()) for i in range(6)]
    rows += [(100, None), (110, [None] * 8), (120, [0.0] * 8), (130, [float("nan")] * 8), (140, [float("inf")] * 8), (None, same)]
    rows += [(150, [1.0, 2.0]), (151, [2.0, 1.0]), (160, [1.0]), (170, [])]
    true = _plain(rows, 40)
    found = _found(spark, rows, 40)
    assert found == {q: v for q, v in true.items() if v}  # fewer candidates than asked for: all of them, ties by id
    assert found[150] == [(151, 4.0)] and 160 not in found
    assert _found(spark, [], 5) == {}
