"""Mix sources to target sizes by taking whole documents.

Each source's target follows its weight, up to a number of passes over the
source; what a small source cannot take is shared among the others. Per source,
documents are counted by exact length. Whole passes come first, then the same
share of every length, and a bounded-knapsack search over the shortest lengths
fills what remains of the budget. That gives a number of documents per length;
which ones is decided by a seeded hash of the document, so reruns agree.

Null sources form one source, null texts have no words and no taken words. Rows
that repeat both key and text are taken or left together. An empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenml.llm.staging import stage

#: Words that the last step of the search distributes.
LAST_WORDS = 1 << 14
#: Documents ranked together when a length is divided.
RANKED = 1024
#: Rows of a plan that are sent to every task; larger plans are joined by shuffle.
SMALL_PLAN = 500_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Sorts as the source's code points do, with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(lengths: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``, from counts by source and length.

    Sorted by the weight at which they fill up, sources are filled one after
    another until the rest can take their full share.
    """
    everything = Window.partitionBy(F.lit(1))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    turn = (F.row_number().over(everything.orderBy("source")) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    full = (F.col("source_size") * passes).cast("double")
    by_fill = everything.orderBy("fill", "source")
    earlier = F.coalesce(F.sum("full").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - earlier) / rest
    return (weighed.withColumns({"full": full, "fill": full / F.col("weight")}).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("full", F.coalesce(F.col("level") * F.col("weight"), "full")).alias("target")))


def fit_lengths(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length, so that the lengths add up to the budget or just below."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts.tolist()], np.int64)
    take[sizes == 0] = 0
    left = budget - int((take * sizes).sum())
    for i in np.argsort(-sizes, kind="stable").tolist():
        if sizes[i] and left >= sizes[i] and take[i] < counts[i]:
            more = min(int(counts[i] - take[i]), left // int(sizes[i]))
            take[i] += more
            left -= more * int(sizes[i])
    # Give some short documents back, so that there is something to combine.
    order = [i for i in np.argsort(sizes, kind="stable").tolist() if sizes[i]]
    for i in order:
        while take[i] and left + sizes[i] <= LAST_WORDS and left < 8 * sizes[i]:
            take[i] -= 1
            left += int(sizes[i])
    # reachable[k]: bit s is set if the first k parcels can add up to s words.
    parcels, reachable, mask = [], [1], (1 << (left + 1)) - 1
    for i in order:
        free, parcel = min(int(counts[i] - take[i]), left // int(sizes[i])), 1
        while free and not reachable[-1] >> left & 1:
            parcel = min(parcel, free)
            parcels.append((i, parcel))
            reachable.append((reachable[-1] | reachable[-1] << parcel * int(sizes[i])) & mask)
            free, parcel = free - parcel, parcel * 2
    rest = reachable[-1].bit_length() - 1
    for (i, parcel), before in zip(reversed(parcels), reversed(reachable[:-1]), strict=True):
        if not before >> rest & 1:
            take[i] += parcel
            rest -= parcel * int(sizes[i])
    return take


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    sizes, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
    target, total = float(group["target"].iloc[0]), int((sizes * counts).sum())
    passes = int(target // total) if total else 0
    extra = fit_lengths(sizes, counts, round(target - passes * total)) if total else 0 * counts
    return group.assign(passes=passes, extra=extra)


def plan_mix(sized: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """Per ``source`` and ``size``: ``copies`` of every document, and one more where ``draw`` is at most ``cut``."""
    lengths = stage(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    targets = source_targets(lengths, weights, passes)
    chosen = stage(lengths.join(targets, "source").groupBy("source").applyInPandas(
        _choose, "source string, size long, n long, source_size long, target double, passes int, extra long"), "chosen")

    # The cut is the extra-th smallest draw. Long lists are first counted by
    # ranges of the draw, and only the range that holds the cut is ranked.
    ranges = F.ceil(F.col("n") / RANKED)
    divided = (sized.join(chosen.where("extra > 0 and extra < n").select("source", "size", "n", "extra"), ["source", "size"])
               .withColumn("range", F.floor(F.col("draw") / F.lit(2.0**63) * ranges)))
    key = ["source", "size", "range"]
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    holding = (divided.groupBy(*key, "extra").agg(F.count("*").alias("own"))
               .withColumn("nth", F.col("extra") - F.coalesce(F.sum("own").over(before), F.lit(0)))
               .where("nth between 1 and own").select(*key, "nth"))
    cuts = (divided.join(holding, key).withColumn("k", F.row_number().over(Window.partitionBy(*key).orderBy("draw")))
            .where("k = nth").select("source", "size", F.col("draw").alias("cut")))
    whole = F.when(F.col("extra") == F.col("n"), F.lit((1 << 63) - 1))
    return stage(chosen.join(cuts, ["source", "size"], "left")
                 .select("source", "size", "source_size", "target", F.col("passes").alias("copies"),
                         F.coalesce(whole, "cut", F.lit(-1)).alias("cut")), "mix")


def _draw(key: str, text: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.crc32(F.col(text).cast("binary"))), 1)


def _small(plan: DataFrame) -> DataFrame:
    return F.broadcast(plan) if plan.count() <= SMALL_PLAN else plan


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), passes: int = 3, seed: int = 11,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``key``, ``size`` in words, its source's size and target, and ``copies`` in the mix."""
    sized = stage(docs.select(F.col(key).alias("key"), _source_key(F.col(source)).alias("source"),
                              word_count(F.col(text)).alias("size"), _draw(key, text, seed).alias("draw")), "sized")
    plan = plan_mix(sized, weights, passes)
    copies = F.col("copies") + (F.col("draw") <= F.col("cut")).cast("int")
    return (sized.join(_small(plan), ["source", "size"])
            .select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies")))


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), passes: int = 3, seed: int = 11,
             key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    own = [_source_key(F.col(source)).alias("source"), word_count(F.col(text)).alias("size"), _draw(key, text, seed).alias("draw")]
    plan = plan_mix(stage(docs.select(*own), "sized"), weights, passes).select("source", "size", "copies", "cut")
    copies = F.col("copies") + (F.col("draw") <= F.col("cut")).cast("int")
    # The document travels in a column of its own, so no name of its columns can clash.
    return (docs.select(F.struct("*").alias("doc"), *own).join(_small(plan), ["source", "size"])
            .select("doc", F.explode(F.array_repeat(F.lit(1), copies))).select("doc.*"))
