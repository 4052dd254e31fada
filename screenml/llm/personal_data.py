"""Personal data detection: strict patterns, and boosted trees for looser ones.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; those spans always count. Looser generators propose further spans,
such as national phone numbers, addresses with the @ spelt out and identity
numbers. Boosted trees judge them by format and surroundings. They learn from
examples made up by rule, in the notations of many countries, and from the
corpus: strict phone numbers and addresses, seen without the marks that only
strict spans bear, are personal, and numbers that their surroundings name as
something else are not. All other proposals have no label, so however many there
are, none is learnt as not personal. Each kind of proposal has its own threshold,
set on notations and sentences that the trees have not seen. Digits in groups
parted by blanks count as personal only after a word such as "call", since
quantities are written so too. Null texts count as empty. Rows that repeat get a row
each, with the same spans; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import random
import re
from collections import Counter

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenml.llm.spans import apart_from, find_spans
from screenml.llm.staging import stage

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where a run begins or the last match ended. Saying so
# keeps the search linear on very long runs without changing what it finds.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE = {
    "loose_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++"
                   r"|\x20at\x20[A-Za-z0-9-]++(?:\x20dot\x20[A-Za-z0-9-]++)++)",
    "loose_phone": r"(?<![0-9])(?:\([0-9]{2,5}\)\x20?[0-9]{2,8}(?:[\x20.-][0-9]{2,8}){0,3}"
                   r"|[0-9]{2,5}([\x20.-])[0-9]{2,8}(?:\1[0-9]{2,8}){0,4})(?![0-9])",
    "loose_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    # What follows a bracket belongs to the number that the bracket began.
    "loose_number": r"(?<![0-9)])(?<!\)\x20)[0-9](?:[\x20-]?[0-9]){8,18}(?![0-9])",
}
CONTEXT = 16
WORDS = r"(?i)tel|phone|call|fax|mobil|mail|contact|card|account|ssn|\bid\b|\b(?:cell|dial|ring|text|sms|whatsapp|reach)\b"
#: Words that name another kind of number.
OTHER = (r"(?i)\b(?:order|invoice|part|item|isbn|serial|version|build|page|batch|lot|sku|model|tracking|population|score|total|sum"
         r"|count|amount|price|cost|revenue|average|about|nearly|over|than|ticket|case|reference|ref|code|row|line|figure|table|range)\b")
#: Words after a number that make it a quantity.
UNITS = (r"(?i)^\W{0,2}(?:people|inhabitants|points|votes|units|items|pieces|copies|times|years|days|hours|seconds|bytes|rows|users|views"
         r"|km|kg|miles|met(?:re|er)s|tons|litres|liters|dollars|euros|pounds|usd|eur|percent|%)")
DATE = r"^(?:19|20)[0-9]{2}[\x20.-]?[01][0-9][\x20.-]?[0-3][0-9]"
#: How addresses end; two letters that are also an English word don't count.
DOMAIN = r"(?i)\.(?:com|org|net|edu|gov|info|example|(?!on|in|at|to|it|is|so|my|of|or|as|we|by|if|me|no|us|be|do|he|an|up|go)[a-z]{2})$"
FEATURES = ("length", "digits", "letters", "dots", "dashes", "blanks", "brackets", "zero_first", "digit_last", "date", "domain",
            "letter_before", "digit_before", "letter_after", "digit_after", "word_before", "other_before", "unit_after",
            *LOOSE)
#: The loose kinds whose format a strict kind shares.
ALIKE = {"loose_email": "email", "loose_phone": "phone"}

#: Country code, and how telephone numbers are written there; # is any digit.
PHONES = {
    "1": ["(###) ###-####", "###-###-####", "###.###.####", "(###) ### ####"],
    "44": ["0## #### ####", "0#### ######", "0##-####-####"],
    "49": ["0### #######", "0###-#######", "0## ########"],
    "33": ["0# ## ## ## ##", "0#.##.##.##.##"],
    "34": ["### ### ###", "### ## ## ##"],
    "39": ["0# #### ####", "### ### ####"],
    "55": ["(##) #####-####", "(##) ####-####"],
    "61": ["(0#) #### ####", "0### ### ###"],
    "81": ["0#-####-####", "0##-###-####"],
    "52": ["## #### ####", "(##) #### ####"],
    "48": ["### ### ###", "## ### ## ##"],
    "90": ["0### ### ## ##", "(0###) ### ## ##"],
}
#: Identity numbers.
IDENTITIES = ["###-##-####", "###-##-####"]
#: Numbers that are nobody's.
NOBODYS = ["2024-01-15 ##", "202401########", "20## 01 15 ####", "2019-11-## 10", "#0 #0 #0 #0 #0", "# # # # # # # # #", "978-#-##-######-#", "979-##-####-###-#",
           "#00 #00 #000", "#0 000 000 000", "#00#00#00#00#00", "################", "#################", "0###############", "00##############", "0################", "0### #### #### ####", "#### #### #### ####", "###.#######", "##.########", "###.#########"]
#: Text that the looser patterns take for addresses.
NO_ADDRESSES = ["lunch @ noon. Then", "tickets @ 5.50", "2 @ 1.5", "open @ 12. Bring", "look (at) 3.5", "dinner @ eight. We", "look at one dot in", "stop at every dot on",
                "sold @ 17.25", "meet @ home. Later"]
NAMES = ["me", "jo.doe", "anna_b", "info", "x99", "sales-team", "maria", "t.smith"]
HOSTS = [("mail", "com"), ("uni-x", "example"), ("shop", "co", "uk"), ("post", "org"), ("firm", "de"), ("my-site", "net")]
#: Ways to spell the signs of an address out.
SIGNS = [(" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" at ", " dot "), (" @ ", ".")]
#: Text before and after a value, by what it says about a number.
SURROUNDINGS = {
    "called": [("call ", " now"), ("phone: ", "."), ("my id is ", ", yes"), ("Tel. ", "\n"), ("a text to ", " helps"), ("mobile ", " or"), ("my contact: ", ""), ("fax ", ", thanks")],
    "open": [("", ""), ("we met and ", " then"), ("so (", ")"), ("left; ", "; right"), ("end.\n", "\nnew"), ("it was ", " again"), ("Maria, ", ", at home"), ("- ", " -")],
    "denied": [("order ", " was sent"), ("part no. ", " and"), ("invoice ", "."), ("serial ", ", ok"), ("see ", "x is"), ("see k", " is"), ("sums 17, ", ", 23"),
               ("total of ", " so far"), ("there are ", " people"), ("we counted ", " votes"), ("score ", " points"), ("it took ", " seconds"), ("ticket ", " is open"),
               ("row 4, ", ", 5"), ("price ", " dollars"), ("file z", " was")],
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _byte(value: Column) -> Column:
    number = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return value.rlike(rf"^{number}(?:\.{number}){{3}}$")


def strict_spans(text: Column) -> Column:
    """Spans of the four strict kinds; a match that fails its check is dropped."""
    def card(v: Column) -> Column:
        d = _digits(v)
        return F.char_length(d).between(12, 19) & F.call_function("luhn_check", d)

    always = lambda v: F.lit(True)
    return F.concat(find_spans(text, "email", 0, EMAIL, always), find_spans(text, "ip", 1, IP, _byte),
                    find_spans(text, "card", 2, CARD, card),
                    find_spans(text, "phone", 3, PHONE, lambda v: F.char_length(_digits(v)).between(9, 15)))


def _count(value: Column, chars: str) -> Column:
    return (F.char_length(value) - F.char_length(F.regexp_replace(value, f"[{chars}]", ""))).cast("double")


def _features(span: Column, before: Column, after: Column) -> list[Column]:
    # Neither a spelt-out sign nor a country code tells strict spans from others.
    v = F.regexp_replace(F.regexp_replace(span["value"], r"\x20?[(\[]at[)\]]\x20?|\x20at\x20|\x20@\x20", "@"), r"\x20?[(\[]dot[)\]]\x20?|\x20dot\x20", ".")
    before = F.regexp_replace(before, r"(?:\+[0-9]{1,3}|(?<![0-9])1)[\x20.()-]{1,2}$", "")
    flag = lambda c: c.cast("double")
    near = lambda c: flag(c & (span["kind"] != "loose_email"))  # what stands next to an address says nothing about it
    columns = [F.char_length(v).cast("double"), _count(v, "0-9"), _count(v, "A-Za-z"), _count(v, "."), _count(v, r"\-"),
               _count(v, r"\x20"), _count(v, r"()\[\]"), flag(v.rlike(r"^\(?0")), flag(v.rlike("[0-9]$")), flag(v.rlike(DATE)), flag(v.rlike(DOMAIN)),
               near(before.rlike(r"\p{L}$")), near(before.rlike(r"(?:^|[^\p{L}0-9])[0-9]+\W*$")), near(after.rlike(r"^\p{L}")),
               near(after.rlike(r"^\W*[0-9]")), near(before.rlike(WORDS)), near(before.rlike(OTHER)), near(after.rlike(UNITS)),
               *[flag(span["kind"] == kind) for kind in LOOSE]]
    return [c.alias(name) for name, c in zip(FEATURES, columns, strict=True)]


def _proposed(body: Column) -> Column:
    good = lambda kind: (lambda v: F.char_length(_digits(v)).between(8, 15) if kind == "loose_phone" else F.lit(True))
    return F.concat(*[find_spans(body, kind, 4 + i, pattern, good(kind)) for i, (kind, pattern) in enumerate(LOOSE.items())])


def _surrounded(spans: Column, body: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s.alias("span"),
        F.substring(body, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(body, s["end"] + 1, F.lit(CONTEXT)).alias("after")))


def _known(span: Column, base: Column) -> Column:
    """1.0 for a proposal like the strict span it overlaps, 0.0 for a number named or written as something else, else null."""
    alike = F.lit(False)
    for loose, strict in ALIKE.items():
        alike |= (span["kind"] == loose) & ~apart_from(span, F.filter(base, lambda b: b["kind"] == strict))
    # Without its country code, a number in plain groups could be anything.
    alike &= (span["kind"] != "loose_phone") | (F.col("dashes") + F.col("dots") + F.col("brackets") + F.col("zero_first") + F.col("word_before") > 0)
    other = (F.greatest("other_before", "unit_after") > F.col("word_before")) | (F.col("letter_before") + F.col("letter_after") > 0)
    return (F.when(alike, 1.0)
            .when(apart_from(span, base) & (span["kind"] != "loose_email") & other, 0.0))


def _made_up_values() -> list[tuple[str, str, bool]]:
    """Values, when they are personal, and whether they are kept from the trees.

    That is ``always``, ``mostly`` (unless their surroundings deny it), only when
    ``called``, or ``never``. Every third notation is kept for the thresholds.
    """
    r = random.Random(3)
    fill = lambda notation: re.sub("#", lambda _: r.choice("23456789"), notation)
    values = []
    for i, (country, notations) in enumerate(PHONES.items()):
        for notation in notations:
            national = fill(notation)
            telling = notation[0] in "(0" or "-" in notation or "." in notation
            abroad = f"00{country} " + re.sub("[()]", "", fill(notation)).removeprefix("0")
            values += [(national, "mostly" if telling else "called", i % 3 == 2), (abroad, "mostly", i % 3 == 2),
                       (re.sub("[^0-9]", "", national), "called", i % 3 == 2)]
    values += [(fill(notation), "mostly", i % 2 == 1) for i, notation in enumerate(IDENTITIES)]
    values += [(fill(notation), "never", i % 3 == 2) for i, notation in enumerate(NOBODYS * 3)]
    values += [(text, "never", i % 3 == 2) for i, text in enumerate(NO_ADDRESSES)]
    for i, (name, host) in enumerate((name, host) for name in NAMES for host in HOSTS):
        at, dot = SIGNS[i % len(SIGNS)]
        values.append((name + at + dot.join(host), "always", i % 3 == 2))
    return values


def made_up_examples(spark: SparkSession) -> DataFrame:
    """Features, ``personal`` (1.0 or 0.0) and ``held`` of the proposals found in made-up values in made-up surroundings.

    Held examples share neither notation nor surroundings with the others.
    """
    values = [{"value": value, "says": says, "held": held} for value, says, held in _made_up_values()]
    around = [{"before": before, "after": after, "around": kind, "apart": i % 3 == 2}
              for kind, texts in SURROUNDINGS.items() for i, (before, after) in enumerate(texts)]
    table = lambda rows, schema: F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    personal = F.expr("says = 'always' or (says = 'mostly' and around != 'denied') or (says = 'called' and around = 'called')")
    return (spark.range(1).select(table(values, "value:string,says:string,held:boolean"))
            .select("*", table(around, "before:string,after:string,around:string,apart:boolean")).where("held = apart")
            .select("held", personal.cast("double").alias("personal"), F.concat("before", "value", "after").alias("body"))
            .select("held", "personal", F.inline(_surrounded(_proposed(F.col("body")), F.col("body"))))
            .select("held", "personal", *_features(F.col("span"), F.col("before"), F.col("after"))))


def _weights(sizes: dict[tuple[float, bool], int]) -> dict[tuple[float, bool], float]:
    """Weight of one example by ``personal`` and ``found``; the weights of a class add up to 1.

    Found examples weigh no more than made-up ones, neither one by one nor all together.
    """
    weights = {(personal, found): 1 / max(n, sizes[personal, False]) for (personal, found), n in sizes.items()}
    totals = Counter()
    for (personal, found), n in sizes.items():
        totals[personal] += n * weights[personal, found]
    return {k: w / totals[k[0]] for k, w in weights.items()}


def _threshold(bins: list, precision: float) -> float:
    """The score that best parts personal examples from others, where at least ``precision`` of what passes is personal."""
    sizes, passed = Counter(), Counter()
    for b in bins:
        sizes[b["personal"], b["found"]] += b["n"]
    weights = _weights(sizes)
    best = (0.0, 1.01)
    levels = sorted({b["bin"] for b in bins}, reverse=True)
    for at, below in zip(levels, [*levels[1:], -1], strict=True):
        for b in bins:
            if b["bin"] == at:
                passed[b["personal"]] += b["n"] * weights[b["personal"], b["found"]]
        if passed[1.0] >= precision * (passed[1.0] + passed[0.0]):
            # Halfway through the gap to the next lower example.
            best = max(best, (round(passed[1.0] - passed[0.0], 9), (at + below + 1) / 100))
    return best[1]


def fit_proposals(proposals: DataFrame, sample_rows: int = 20_000,
                  precision: float = 0.9) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Model, and threshold of each loose kind, from the proposals and the made-up examples.

    ``proposals`` holds the features and ``personal`` (1.0, 0.0, or null if not
    known). The trees learn from at most about ``sample_rows`` of them; all
    others whose class is known, a quarter at least, decide the thresholds, with
    the made-up examples that are held back.
    """
    known = proposals.where("personal IS NOT NULL")
    total = known.count()
    draw = F.pmod(F.xxhash64("row", "span.start", "span.kind"), F.lit(1 << 20))
    drawn = (draw < int((1 << 20) * min(1.0, sample_rows / max(total, 1)))) & (draw % 4 != 0)
    labelled = known.select(*FEATURES, "personal", F.lit(True).alias("found"), drawn.alias("drawn"))
    made_up = made_up_examples(proposals.sparkSession).select(*FEATURES, "personal", F.lit(False).alias("found"), "held")
    sample = stage(labelled.where("drawn").drop("drawn").unionByName(made_up.where("NOT held").drop("held")), "proposals")
    sizes = {(r["personal"], r["found"]): r["count"] for r in sample.groupBy("personal", "found").count().collect()}
    weight = F.lit(0.0)
    for (personal, found), w in _weights(sizes).items():  # at most four
        weight = F.when((F.col("personal") == personal) & (F.col("found") == found), 1000 * w).otherwise(weight)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    model = GBTClassifier(labelCol="personal", weightCol="weight", maxIter=12, maxDepth=6, stepSize=0.4, seed=7).fit(
        vectors.transform(sample).withColumn("weight", weight))
    held = labelled.where("NOT drawn").drop("drawn").unionByName(made_up.where("held").drop("held"))
    kind = F.coalesce(*[F.when(F.col(k) == 1, k) for k in LOOSE])
    bins = (model.transform(vectors.transform(held))
            .groupBy(kind.alias("kind"), "personal", "found", F.floor(vector_to_array("probability")[1] * 50).alias("bin"))
            .agg(F.count("*").alias("n")).collect())  # at most 51 rows for each kind and class
    return model, {k: _threshold([b for b in bins if b["kind"] == k], precision) for k in LOOSE}


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = 20_000) -> DataFrame:
    """One row per document: ``key``, ``base`` and ``added`` spans (which overlap no base span)."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                              strict_spans(body).alias("base"), _proposed(body).alias("loose"), body.alias("body"))
                  .select("row", "key", "base", _surrounded(F.col("loose"), F.col("body")).alias("loose")), "personal")
    proposals = (found.select("row", "base", F.inline("loose"))
                 .select("row", "span", "base", *_features(F.col("span"), F.col("before"), F.col("after")))
                 .select("row", "span", *FEATURES, apart_from(F.col("span"), F.col("base")).alias("apart"),
                         _known(F.col("span"), F.col("base")).alias("personal")))
    none = F.array().cast(found.schema["base"].dataType)
    model, thresholds = fit_proposals(proposals, sample_rows)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    threshold = F.coalesce(*[F.when(F.col("span.kind") == kind, at) for kind, at in thresholds.items()])
    # Two kinds may propose the same place, which counts once.
    once = lambda spans: F.filter(spans, lambda s, i: (i == 0) | (F.get(spans, i - 1)["start"] != s["start"]) | (F.get(spans, i - 1)["end"] != s["end"]))
    added = (model.transform(vectors.transform(proposals.where("apart")))
             .where(vector_to_array("probability")[1] >= threshold)
             .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("added"))
             .select("row", once(F.col("added")).alias("added")))
    return (found.join(added, "row", "left")
            .select(F.col("key").alias(key), "base", F.coalesce("added", none).alias("added")))
