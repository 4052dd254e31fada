"""Pattern matches with their positions, as DataFrame expressions.

A span is ``struct(start, rank, end, kind, value)`` in code points, end
exclusive; rank orders kinds that start together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def find_spans(text: Column, kind: str, rank: int, pattern: str,
               keep: Callable[[Column], Column], group: int = 0) -> Column:
    """All leftmost, non-overlapping matches whose ``group`` passes ``keep``.

    The text between matches and the matches themselves alternate, so adding up
    their lengths gives every position.
    """
    regex = F.lit(pattern)
    none = F.array().cast(f"array<{SPAN}>")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), x["value"].alias("value"))
        good = x["hit"].isNotNull() & keep(x["value"])
        return F.struct(end.alias("at"),
                        F.when(good, F.concat(acc["found"], F.array(span))).otherwise(acc["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda a: a["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then rank, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(span: Column, spans: Column) -> Column:
    """Whether a span overlaps none of ``spans``."""
    return ~F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
