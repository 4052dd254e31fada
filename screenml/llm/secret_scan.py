"""Secret scanning with corpus-wide ownership frequency.

Credentials are found by their form. Each candidate's digest is then counted
over the distinct repositories and owners that hold it: a value copied widely is
a published example, any other looks live. Copies and near copies of one
document count once, as a mirrored document publishes nothing. Besides the three
strict kinds, long mixed tokens are proposed too; they join the result only if
they look live. Null texts count as empty, a null owner as one owner. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenml.llm.components import components
from screenml.llm.spans import apart_from, find_spans
from screenml.llm.staging import stage

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Long runs that hold a letter and a digit; the look-behind keeps long runs linear.
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{24,}+"


#: Near copies agree in all values of at least one band.
BANDS, BAND_VALUES = 8, 4


def _bands(text: Column) -> Column:
    """Hashes of a text's bands: for each of some fixed points, the word pair whose hash lies nearest."""
    words = F.split(F.lower(text), r"\s+")
    pairs = F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.xxhash64(a, b)))
    nearest = lambda h, i: F.array_min(F.transform(h, lambda x: x.bitwiseXOR(F.xxhash64(F.lit(i)))))
    return F.flatten(F.transform(pairs, lambda h: F.array(*[
        F.xxhash64(F.lit(b), *[nearest(h, b * BAND_VALUES + i) for i in range(BAND_VALUES)]) for b in range(BANDS)])))


def _copies(docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` of each ``print`` that is a near copy of another; ``docs`` has ``print`` and ``bands``."""
    prints = docs.groupBy("print").agg(F.first("bands").alias("bands")).select("print", F.explode("bands").alias("band"))
    least = prints.groupBy("band").agg(F.min("print").alias("a"), F.count("*").alias("n")).where("n > 1")
    return components(prints.join(least, "band").select("a", F.col("print").alias("b")))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text",
                 wide_owners: int = 3, wide_repositories: int = 10) -> DataFrame:
    """One row per document: ``repository``, ``base`` spans, ``added`` spans, ``live`` and ``copied`` spans.

    A value is copied if at least ``wide_owners`` owners or ``wide_repositories``
    repositories hold it in documents that are not copies of each other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    always = lambda v: F.lit(True)
    base = F.concat(find_spans(body, "assign", 0, ASSIGN, lambda v: F.char_length(v) >= 12, group=1),
                    find_spans(body, "access", 1, ACCESS, always), find_spans(body, "hex", 2, HEX, always))
    # Only digests leave the scan, never the credentials.
    hashed = lambda spans: F.transform(spans, lambda s: s.withField("value", F.sha2(s["value"], 256)))
    found = stage(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(repository).alias("repository"),
                    F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), hashed(base).alias("base"),
                    hashed(find_spans(body, "mixed", 3, MIXED, always)).alias("wide"), body.alias("body"))
        .withColumn("wide", F.filter("wide", lambda s: apart_from(s, F.col("base"))))
        .withColumn("bands", F.when(F.size("base") + F.size("wide") > 0, _bands(F.col("body")))).drop("body"), "secrets")

    candidates = found.select("row", "repository", "owner", "bands", F.explode(F.concat("base", "wide")).alias("span"))
    held = stage(candidates.groupBy(F.col("span.value").alias("digest"), F.xxhash64("bands").alias("print"))
                 .agg(F.min(F.struct("repository", "owner")).alias("first"), F.first("bands").alias("bands")), "held")
    # Only documents that share a value need to be told from copies of each other.
    shared = held.groupBy("digest").count().where("count > 1").select("digest")
    copies = _copies(held.join(shared, "digest", "left_semi"))
    spread = (held.join(copies, F.col("print") == F.col("node"), "left")
              .groupBy("digest", F.coalesce("root", "print").alias("document")).agg(F.min("first").alias("first"))
              .groupBy("digest").agg(F.count_distinct("first.owner").alias("owners"),
                                     F.count_distinct(F.struct("first.repository")).alias("repositories")))
    live = (F.col("owners") < wide_owners) & (F.col("repositories") < wide_repositories)
    judged = (candidates.join(spread, F.col("span.value") == F.col("digest"))
              .groupBy("row").agg(F.collect_list(F.when(live, F.col("span"))).alias("live"),
                                  F.collect_list(F.when(~live, F.col("span"))).alias("copied"),
                                  F.max("owners").alias("most_owners"), F.max("repositories").alias("most_repositories")))
    none = F.array().cast(found.schema["base"].dataType)
    return (found.join(judged, "row", "left")
            .withColumns({c: F.coalesce(c, none) for c in ("live", "copied")})
            .withColumn("added", F.filter("live", lambda s: s["kind"] == "mixed"))
            .select("repository", "base", "added", "live", "copied", "most_owners", "most_repositories"))
