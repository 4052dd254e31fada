"""Quality classifier: logistic regression over hashed word n-grams.

Features are single words and word pairs, each as written and as a shape (runs
of lower case, capitals, digits and each other sign count as one), hashed into
a fixed number of slots. Training follows the regularised leader: every slot
keeps its own learning rate, and slots without evidence stay at zero. Several
tasks learn from their share of the sample, and their weights are averaged. A
text's score is the sparse dot product of its feature shares and the weights.

Null and empty texts score by the intercept alone. With labels of one class only,
every text scores 0 or 1 as they do; without any labels, every text scores 1. Equal
texts score alike. A text is scored whole, however long it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from screenml.llm.words import joined, ngrams, words_of

SLOTS = 1 << 18
#: Slot of all pairs of a word with itself.
REPEATED = 1
SCALE = 20.0


def _shape_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = ord("a")
    table[128:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    table[9:14] = ord(" ")
    return table


_SHAPE = _shape_table()


def features(texts) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the features of all texts in turn, and where each text's begin.

    Feature kinds lie side by side for each word, so a text's slots are one run;
    a pair that crosses into the next text belongs to neither and goes to slot 0.
    """
    data, begins = joined(texts)
    words, first = words_of(data, begins)
    shaped = _SHAPE[data]
    kept = np.ones(len(shaped), bool)
    kept[1:] = shaped[1:] != shaped[:-1]
    shaped = shaped[kept]
    shapes = words_of(shaped, np.array([0]))[0]
    last = np.zeros(len(words) + 1, bool)
    last[first[1:] - 1] = True  # an empty text marks the word before it, which ends a text as well
    slots = np.zeros((len(words), 4), np.int64)
    for k, h in enumerate((words, shapes)):
        slots[:, 2 * k] = (h + np.uint64(k)) % np.uint64(SLOTS - 1) + np.uint64(1)
        pairs = ngrams(h, 2)
        slots[: len(pairs), 2 * k + 1] = (pairs + np.uint64(k)) % np.uint64(SLOTS - 1) + np.uint64(1)
    slots[:-1, 1][words[1:] == words[:-1]] = REPEATED
    slots[last[: len(words)], 1::2] = 0
    return slots.ravel(), first * 4


def _train(texts: list[bytes], labels: np.ndarray, epochs: int, alpha: float = 0.3, beta: float = 1.0,
           l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes; the last slot holds the intercept."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    rows = []
    for text in texts:
        slots, _ = features([text])
        used, counts = np.unique(slots[slots > 0], return_counts=True)
        rows.append((np.append(used, SLOTS), np.append(SCALE * counts / max(1, len(slots)), 1.0)))

    def weights(i) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            i, x = rows[r]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[r]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(SLOTS + 1))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        sample_rows: int = 16_000, tasks: int = 8, epochs: int = 3) -> np.ndarray | None:
    """Learn from about ``sample_rows`` labelled documents at most, chosen by a hash of their key.

    Of rows that share a key, one text is learnt, so that the sample is bounded in texts too.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    share = min(1.0, sample_rows / max(known.count(), 1))
    chosen = known.where(draw < int((1 << 30) * share)).dropDuplicates([key])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_key", kind="stable")
        w = _train(group["_text"].tolist(), group["_label"].to_numpy(), epochs)
        return pd.DataFrame({"w": [w.astype(np.float32).tobytes()], "ones": [int(group["_label"].sum())], "n": [len(group)]})

    # The sample's size is bounded above, so it can be sent to every task.
    sample = (docs.select(F.col(key), F.col(text).cast("binary").alias("_text")).join(F.broadcast(chosen), key)
              .groupBy(F.col(key).alias("_key"), "_label").agg(F.min(F.struct(F.xxhash64("_text"), "_text")).alias("_first"))
              .select("_key", "_label", F.col("_first._text").alias("_text")))
    parts = (sample.groupBy(F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(tasks)).alias("part"))
             .applyInPandas(learn, "w binary, ones long, n long").collect())
    ones, known = sum(p["ones"] for p in parts), sum(p["n"] for p in parts)
    if not known:
        return None
    if ones in (0, known):  # nothing to tell apart
        return np.append(np.zeros(SLOTS), 30.0 if ones else -30.0).astype(np.float32)
    share_of = np.array([p["n"] for p in parts], float)
    return np.average([np.frombuffer(p["w"], np.float32) for p in parts], axis=0, weights=share_of).astype(np.float32)


def score(text: Column, weights: np.ndarray | None, batch_bytes: int = 1 << 22) -> Column:
    """Probability of label 1 for a text column."""
    if weights is None:
        return F.lit(1.0)
    shared = weights.tobytes()  # 1 MB, whatever the corpus

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        w = np.frombuffer(shared, np.float32).astype(np.float64)
        w[0] = 0.0
        out, values = [], texts.tolist()
        sizes = np.cumsum([len(t or b"") for t in values])
        for at in np.split(np.arange(len(values)), np.flatnonzero(np.diff(sizes // batch_bytes)) + 1):
            if not len(at):
                continue
            slots, first = features(values[at[0] : at[-1] + 1])
            size = first[1:] - first[:-1]
            sums = np.zeros(len(size))
            if len(slots):  # each text is added up by itself, so equal texts score alike
                sums[size > 0] = np.add.reduceat(w[slots], first[:-1][size > 0])
            out.append(SCALE * sums / np.maximum(size, 1) + w[SLOTS])
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(out or [np.empty(0)]), -30, 30))))

    return scored(text.cast("binary"))
