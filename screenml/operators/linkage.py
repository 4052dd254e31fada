"""One patient under two ids, found by examinations that were entered under both.

Two ids that show nearly the same measurements at one site on one day are
likely one patient. How much an agreement or a difference says is learnt from
the table itself: the chance that two patients agree follows from how often each
value occurs, and expectation-maximisation finds how often entries of one patient
agree. It runs over counts of agreement patterns, at most three to the power of the
number of fields, so its size doesn't follow the table's.

Missing values say nothing. Equal examinations are compared once and linked to the
smallest id among them, so a panel of values that many ids share gives no square of
pairs. An empty table has no links.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of one patient that are taken as known before learning: 9 of 10 agree.
PRIOR_AGREE, PRIOR_DIFFER = 9.0, 1.0


@dataclass
class MatchWeights:
    """Share of matches among all pairs, and per field how often matches and others agree."""

    share: float
    same: dict[str, float]
    chance: dict[str, float]

    def probability(self, agree: Column) -> Column:
        """Probability that a pair is one patient; ``agree`` has a true, false or null field for each comparison."""
        if self.share <= 0:
            return F.lit(0.0)
        weight = F.lit(float(np.log(self.share) - np.log1p(-self.share)))
        for f, m in self.same.items():
            u = self.chance[f]
            weight += (F.when(agree[f], F.lit(float(np.log(m / u))))
                       .when(~agree[f], F.lit(float(np.log((1 - m) / (1 - u))))).otherwise(F.lit(0.0)))
        return 1 / (1 + F.exp(-weight))


def candidate_pairs(exams: DataFrame, key: str, within: Sequence[str], fields: Sequence[str],
                    blocks: Sequence[Sequence[str]]) -> DataFrame:
    """``a`` < ``b``, two keys with examinations that agree on ``within`` and on all fields of some block; ``agree`` by field.

    Rows without a ``within`` value take no part, nor do rows in a block of which they lack a field.
    """
    columns = [*within, *fields]
    rows = (exams.select(F.col(key).alias("id"), F.struct(*columns).alias("exam"))
            .where(reduce(and_, [F.col(f"exam.{c}").isNotNull() for c in within]) & F.col("id").isNotNull())
            .distinct().withColumn("digest", F.sha2(F.to_json("exam"), 256)))
    classes = rows.groupBy("digest").agg(F.first("exam").alias("exam"), F.min("id").alias("id"), F.count("*").alias("n"))
    shared = classes.where("n > 1").select("digest", F.col("id").alias("a"))
    copies = rows.join(shared, "digest").where("id > a").select(
        "a", F.col("id").alias("b"), F.struct(*[F.when(F.col(f"exam.{f}").isNotNull(), True).alias(f) for f in fields]).alias("agree"))

    values = [F.array(*[F.col(f"exam.{c}").cast("string") for c in [*within, *block]]) for block in blocks]
    dealt = (classes.select("id", "exam", "digest", F.posexplode(F.array(*values)).alias("block", "value"))
             .where(~F.exists("value", lambda v: v.isNull())))
    left = dealt.select("block", "value", F.col("id").alias("x"), F.col("exam").alias("l"), F.col("digest").alias("_l"))
    right = dealt.select("block", "value", F.col("id").alias("y"), F.col("exam").alias("r"), F.col("digest").alias("_r"))
    agree = F.struct(*[(F.col(f"l.{f}") == F.col(f"r.{f}")).alias(f) for f in fields])
    # A pair that meets in several blocks counts in the first of them.
    earlier = [(F.col("block") > i) & reduce(and_, [F.coalesce(F.col(f"agree.{f}"), F.lit(False)) for f in block])
               for i, block in enumerate(blocks)]
    met = (left.join(right, ["block", "value"]).where("_l < _r and x != y").withColumn("agree", agree)
           .where(~reduce(or_, earlier)).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "agree"))
    return copies.unionByName(met)


def chance_agreement(exams: DataFrame, fields: Sequence[str]) -> dict[str, float]:
    """Per field, the probability that two rows with a value have the same one."""
    entries = exams.select(F.posexplode(F.array(*[F.col(f).cast("string") for f in fields])).alias("i", "value"))
    counts = entries.where(F.col("value").isNotNull()).groupBy("i", "value").agg(F.count("*").cast("double").alias("n"))
    found = {r["i"]: r["p"] for r in counts.groupBy("i").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n") ** 2).alias("p")).collect()}
    return {f: float(np.clip(found.get(i, 0.5), 1e-6, 1 - 1e-6)) for i, f in enumerate(fields)}


def learn_weights(pairs: DataFrame, exams: DataFrame, within: Sequence[str], fields: Sequence[str],
                  rounds: int = 200) -> MatchWeights:
    """Match weights from the patterns of ``pairs``; all other pairs that agree on ``within`` count as different patients."""
    chance = chance_agreement(exams, fields)
    group = exams.groupBy(*within).agg(F.count("*").cast("double").alias("n"))
    total = group.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0.0
    patterns = pairs.groupBy("agree").agg(F.count("*").alias("n")).collect()
    n = np.array([p["n"] for p in patterns], float)
    total = max(total, n.sum())
    same = np.full(len(fields), PRIOR_AGREE / (PRIOR_AGREE + PRIOR_DIFFER))
    if not len(patterns):
        return MatchWeights(0.0, dict(zip(fields, same.tolist(), strict=True)), chance)
    yes = np.array([[p["agree"][f] is True for f in fields] for p in patterns], float)
    no = np.array([[p["agree"][f] is False for f in fields] for p in patterns], float)
    u = np.array([chance[f] for f in fields])
    by_chance = yes @ np.log(u) + no @ np.log1p(-u)
    share = min(0.5, 1 / total)
    for _ in range(rounds):
        odds = np.log(share) - np.log1p(-share) + yes @ np.log(same) + no @ np.log1p(-same) - by_chance
        expected = n / (1 + np.exp(-np.clip(odds, -700, 700)))
        before, share = share, float(np.clip(expected.sum() / total, 1e-300, 0.5))
        same = (expected @ yes + PRIOR_AGREE) / (expected @ (yes + no) + PRIOR_AGREE + PRIOR_DIFFER)
        if abs(share - before) <= 1e-9 * before:
            break
    return MatchWeights(share, dict(zip(fields, same.tolist(), strict=True)), chance)


def likely_same(pairs: DataFrame, weights: MatchWeights, least: float) -> DataFrame:
    """Pairs of keys whose best shared examination reaches the probability ``least``, with the number of such examinations."""
    scored = pairs.select("a", "b", weights.probability(F.col("agree")).alias("probability")).where(F.col("probability") >= least)
    return scored.groupBy("a", "b").agg(F.count("*").alias("exams"), F.max("probability").alias("probability"))
