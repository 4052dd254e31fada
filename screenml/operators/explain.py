"""Why a tree predicts what it predicts: Shapley values from its paths.

A leaf is reached with certainty or not at all where a predictor is known, and with
the share of training rows where it is not. So a leaf's part in the values depends
only on which of the few predictors on its path lead to it. All these cases are
worked out once for the tree; a row only looks them up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import factorial, prod

from pyspark.sql import Column, Row
from pyspark.sql import functions as F


@dataclass
class Path:
    """The way to a leaf: by predictor, the values that lead there (above, up to) and the share of training rows."""

    bounds: dict[str, tuple[float, float]] = field(default_factory=dict)
    shares: dict[str, float] = field(default_factory=dict)
    value: float = 0.0


def leaf_paths(nodes: Sequence[Row], code: int) -> list[Path]:
    """Paths to all leaves, with the share of class ``code`` in each. ``nodes`` are those of ``tree_nodes``."""
    known = {n["node_id"]: n for n in nodes}
    found, waiting = [], [(0, Path())] if known else []
    while waiting:
        number, path = waiting.pop()
        node = known[number]
        if node["is_leaf"]:
            found.append(Path(path.bounds, path.shares, node[f"count_{code}"] / node["rows"]))
            continue
        name, cut = node["feature"], node["threshold"]
        above, up_to = path.bounds.get(name, (float("-inf"), float("inf")))
        for child, bounds in ((node["left_child"], (above, min(up_to, cut))), (node["right_child"], (max(above, cut), up_to))):
            share = path.shares.get(name, 1.0) * known[child]["rows"] / node["rows"]
            waiting.append((child, Path({**path.bounds, name: bounds}, {**path.shares, name: share})))
    return found


def _contributions(path: Path, leading: Sequence[bool], features: Sequence[str]) -> list[float]:
    """Each predictor's Shapley value in one leaf, where ``leading`` says which on its path lead there."""
    names, m = list(path.bounds), len(path.bounds)
    out = dict.fromkeys(features, 0.0)
    for i, name in enumerate(names):
        others = [j for j in range(m) if j != i]
        for chosen in range(1 << len(others)):
            known = [bool(chosen >> at & 1) for at in range(len(others))]
            size = sum(known)
            reached = prod(float(leading[j]) if k else path.shares[names[j]] for j, k in zip(others, known, strict=True))
            weight = factorial(size) * factorial(m - size - 1) / factorial(m)
            out[name] += weight * reached * (leading[i] - path.shares[name]) * path.value
    return list(out.values())


def shapley_values(paths: Sequence[Path], features: Sequence[str]) -> tuple[float | None, Column]:
    """The tree's value when nothing is known, and an array of each predictor's contribution to a row's value.

    Both are null without paths, that is, without a tree.
    """
    if not paths:
        return None, F.lit(None).cast("array<double>")
    base = sum(p.value * prod(p.shares.values()) for p in paths)
    # By leaf and case: a case is a number whose bits say which predictors lead to the leaf.
    table = [[_contributions(p, [bool(case >> i & 1) for i in range(len(p.bounds))], features) for case in range(1 << len(p.bounds))] for p in paths]
    case_of = lambda p: sum((F.when((F.col(name) > above) & (F.col(name) <= up_to), 1 << i).otherwise(0)
                             for i, (name, (above, up_to)) in enumerate(p.bounds.items())), F.lit(0))
    rows = lambda values: F.array(*[F.lit(v) for v in values])
    cases = F.array(*[F.array(*[rows(values) for values in leaf]) for leaf in table])
    own = F.zip_with(F.array(*[case_of(p) for p in paths]), cases, lambda case, leaf: F.get(leaf, case))
    return base, F.reduce(own, rows([0.0] * len(features)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
