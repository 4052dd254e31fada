"""Find stretches of words that repeat themselves, and keep each pattern once.

A run is a stretch of consecutive words that repeats with a smallest period and
that no neighbouring word continues. Runs count from ``periods`` periods and
``min_length`` words on.

A run holds every passage of a certain length at least twice, so only words inside
passages that recur in their text are searched. Such a piece gets a suffix
automaton. The states of a prefix and its suffixes form a path to the root, and
each state remembers where it last ended. Reading a word accesses its path and
recolours it with the new end. Where a segment of the path last ended ``period``
words ago and stands for suffixes at least as long, they overlap or touch: a
square. The segment's longest suffix shows how far the repetition reaches to the
left, and the word that follows whether it goes on to the right.

Words are what white space separates; they are compared exactly. Null, empty and
short texts have no runs. Each row is judged by itself, so repeated rows get equal
results and an empty table an empty one. A text is searched whole by one task,
which holds about half a kilobyte for each word of its longest recurring piece.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from screenml.llm.words import hash_spans, joined, mix, ngrams, word_bounds

RUN = "struct<start:long,length:long,period:long>"
FOUND = f"runs array<{RUN}>, collapsed string"
BATCH_BYTES = 1 << 24


def _automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of every prefix."""
    longest, link, steps, states = [0], [-1], [{}], []
    last = 0
    for symbol in symbols:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            old = steps[at][symbol]
            if longest[old] > longest[at] + 1:  # only its shorter suffixes end here too
                part = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[old])
                steps.append(steps[old].copy())
                while at >= 0 and steps[at].get(symbol) == old:
                    steps[at][symbol] = part
                    at = link[at]
                link[old] = old = part
            link[state] = old
        states.append(state)
        last = state
    return longest, link, states


def _heavy_tops(longest: list[int], link: list[int], states: list[int]) -> list[int]:
    """The top of each state's heavy path; a path to the root meets few of them."""
    order = np.argsort(np.array(longest), kind="stable").tolist()
    weight = [0] * len(longest)
    for state in states:
        weight[state] = 1
    heaviest = [0] * len(longest)
    for state in reversed(order[1:]):
        above = link[state]
        weight[above] += weight[state]
        if not heaviest[above] or weight[state] > weight[heaviest[above]]:
            heaviest[above] = state
    top = list(range(len(longest)))
    for state in order[1:]:
        if heaviest[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def runs_of(symbols: list[int], min_length: int = 24, periods: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    longest, link, states = _automaton(symbols)
    top = _heavy_tops(longest, link, states)
    # Segments of each heavy path as (longest length, last end); the shortest and latest lies on top.
    coloured: dict[int, list[tuple[int, int]]] = {}
    found, final = [], len(symbols) - 1
    for end, state in enumerate(states):
        known = -1
        while state > 0:
            depth, path = longest[state], top[state]
            segments = coloured.setdefault(path, [])
            latest = segments[-1][1] if segments else known
            while segments:
                length, before = segments[-1]
                # A segment that began on the path below was judged there, by its longest suffix.
                if before != known:
                    period, reach = end - before, min(length, depth)
                    if (reach >= (periods - 1) * period and reach + period >= min_length
                            and (end == final or symbols[end + 1] != symbols[end + 1 - period])):
                        found.append((end - reach - period + 1, reach + period, period))
                if length > depth:
                    break
                segments.pop()
                if length == depth:
                    break
            segments.append((depth, end))
            known, state = latest, link[path]
    return sorted(found, key=lambda r: (r[0], r[2]))


def _recurring(words: np.ndarray, first: np.ndarray, gram: int) -> np.ndarray:
    """Starts and ends of the pieces covered by passages of ``gram`` words that recur in their text."""
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = mix(ngrams(words, gram) + owner[: max(0, len(words) - gram + 1)] * np.uint64(0x9E3779B97F4A7C15))
    inside = np.arange(len(keys)) + gram <= first[1:][owner[: len(keys)].astype(np.int64)]
    whole = np.sort(keys[inside])
    twice = np.unique(whole[1:][whole[1:] == whole[:-1]])
    if not len(twice):
        return np.empty((0, 2), np.int64)
    marks = np.zeros(1 << 16, bool)
    marks[twice >> np.uint64(48)] = True
    at = np.flatnonzero(inside & marks[keys >> np.uint64(48)])
    at = at[twice[np.minimum(np.searchsorted(twice, keys[at]), len(twice) - 1)] == keys[at]]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + gram, -1)
    covered = np.cumsum(covered) > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1] | (np.append(owner, owner[-1])[1:] != np.append(owner, owner[-1])[:-1])
    ends = np.zeros(len(covered), bool)
    ends[1:] = covered[:-1] & (~covered[1:] | begins[1:])
    return np.stack([np.flatnonzero(begins), np.flatnonzero(ends)], axis=1)


def _collapse(texts: list[bytes | None], min_length: int, periods: int) -> list[tuple[list[tuple[int, int, int]], str]]:
    data, begins = joined(texts)
    starts, ends = word_bounds(data)
    first = np.searchsorted(starts, begins)
    gram = max(1, math.ceil(min_length * (periods - 1) / periods))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in _recurring(hash_spans(data, starts, ends), first, gram).tolist():
        if b - a >= min_length:
            codes: dict[bytes, int] = {}
            symbols = [codes.setdefault(w, len(codes)) for w in data[starts[a] : ends[b - 1]].tobytes().split()]
            text = int(np.searchsorted(first, a, "right")) - 1
            own = [(a - int(first[text]) + start, length, period) for start, length, period in runs_of(symbols, min_length, periods)]
            runs.setdefault(text, []).extend(own)
    out = []
    for number, text in enumerate(texts):
        words, own = (text or b"").split(), runs.get(number, [])
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        out.append((own, b" ".join(words).decode("utf-8", "replace")))
    return out


def collapse_runs(text: Column, min_length: int = 24, periods: int = 3) -> Column:
    """``runs`` (word number, words and period of each) and ``collapsed``, the text with one period left of each run.

    The collapsed text is joined by single spaces. ``periods`` is 2 or more.
    """
    @pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        values, out = texts.tolist(), []
        sizes = np.cumsum([len(t or b"") for t in values])
        for at in np.split(np.arange(len(values)), np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1):
            if len(at):
                out += _collapse(values[at[0] : at[-1] + 1], min_length, periods)
        named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs, _ in out]
        return pd.DataFrame({"runs": pd.Series(named, dtype=object), "collapsed": pd.Series([c for _, c in out], dtype=object)})

    return found(text.cast("binary"))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 24, periods: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs`` and ``collapsed`` (see ``collapse_runs``)."""
    return (docs.select(F.col(key), collapse_runs(F.col(text), min_length, periods).alias("_found"))
            .select(key, "_found.runs", "_found.collapsed"))
