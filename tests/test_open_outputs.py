"""Jobs without a fixed output: tree export and binned chi-square ranking."""

from __future__ import annotations

from screenml.plans import feature_jobs, model_jobs
from screenml.schema import FULL_PREDICTORS


def test_tree_nodes_are_consistent(spark, sf001):
    nodes = {r["node_id"]: r for r in model_jobs.tree_structure(spark, sf001).collect()}
    root = min(nodes)
    children = {c for r in nodes.values() if not r["is_leaf"] for c in (r["left_child"], r["right_child"])}
    assert root not in children and len(children) == len(nodes) - 1
    for r in nodes.values():
        counts = [r["count_1"], r["count_2"], r["count_3"]]
        assert abs(sum(counts) - r["rows"]) < 1e-9
        if r["is_leaf"]:
            assert r["feature"] is None and r["threshold"] is None
            best = max(range(3), key=lambda i: (counts[i], -i))
            assert r["prediction"] == float(best + 1)
        else:
            left, right = nodes[r["left_child"]], nodes[r["right_child"]]
            assert abs(left["rows"] + right["rows"] - r["rows"]) < 1e-9
            assert r["feature"] is not None and r["threshold"] is not None


def test_binned_ranking(spark, sf001):
    rows = feature_jobs.binned_chi_square(spark, sf001).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(FULL_PREDICTORS)))
    assert sum(r["selected"] for r in rows) == 8
    for r in rows:
        assert 0.0 <= r["p_value"] <= 1.0 and r["statistic"] >= 0.0
        if r["binned"]:
            assert r["dof"] <= 9 * 2
    chosen = sorted((r for r in rows), key=lambda r: (r["p_value"], r["slot"]))[:8]
    assert {r["slot"] for r in chosen} == {r["slot"] for r in rows if r["selected"]}
