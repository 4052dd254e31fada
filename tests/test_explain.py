"""Shapley values of the tree against averaging over all orders of the predictors."""

from __future__ import annotations

import pytest

from screenml.operators.explain import leaf_paths, shapley_values


def _value(nodes, row, known, at=0):
    """The tree's expected share of class 1 when only ``known`` predictors are known."""
    node = nodes[at]
    if node["is_leaf"]:
        return node["count_1"] / node["rows"]
    left, right = node["left_child"], node["right_child"]
    if node["feature"] in known:
        return _value(nodes, row, known, left if row[node["feature"]] <= node["threshold"] else right)
    return sum(nodes[c]["rows"] / node["rows"] * _value(nodes, row, known, c) for c in (left, right))


def test_single_leaf(spark):
    nodes = [{"node_id": 0, "is_leaf": True, "count_1": 3.0, "rows": 12.0}]
    base, values = shapley_values(leaf_paths(nodes, 1), ["a", "b"])
    assert base == 0.25 and spark.range(1).select(values).first()[0] == [0.0, 0.0]
