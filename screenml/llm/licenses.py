"""Licence detection by canonical digest.

A text, and each of its lines, is reduced to a canonical form: lower case,
copyright lines dropped, equivalent spellings unified, punctuation removed. Its
SHA-256 is then joined to the digests of known licence texts and notices, put
through the same expressions. Null, empty and purely decorative texts match nothing.
Rows that repeat are looked up each by itself; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence identifier, and a text or notice that states it.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
]

#: Further identifiers, whose texts are not in the folder ``license_texts``.
WITHOUT_TEXT = ["AGPL-3.0-only", "AGPL-3.0-or-later", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "EPL-2.0", "ISC", "LGPL-3.0-or-later", "MIT"]
END = "END OF TERMS AND CONDITIONS"


def _variants(name: str, text: str) -> set[str]:
    """A whole text as it is also found: without its title, its appendix or the numbers of its clauses."""
    found = {text}
    if END in text:
        found |= {text[: text.index(END)], text[: text.index(END) + len(END)]}
    if name.startswith("BSD"):
        found.add(re.sub(r"(?m)^\s*[0-9]\. ", "", text))
    title, _, rest = text.strip().partition("\n\n")
    if rest and "\n" not in title and len(title) < 80:
        found |= {t.strip().partition("\n\n")[2] for t in found}
    return found


def whole_texts() -> list[tuple[str, str]]:
    """Identifier and text of each file in ``license_texts``; what follows a + in a file name tells texts of one licence apart."""
    folder = sorted(files("screenml.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt").split("+")[0], f.read_text(encoding="utf-8")) for f in folder if f.name.endswith(".txt")]


KNOWN = [*((name, f"SPDX-License-Identifier: {name}") for name in sorted({*WITHOUT_TEXT, *(name for name, _ in whole_texts())})),
         *whole_texts(), *KNOWN]

#: Lines that name a holder; clauses that begin with the same words stay.
HOLDER = (r"(?m)^[\s#*/;-]*+(?:copyright\b(?!\s+(?:notice|licen[cs]e|owner|holder|law|on the)|s)"
          r"|\(c\)(?!\s+(?:you must|the licen[cs]es|representations|under patent))|©|all rights reserved)[^\n]*+$")
#: Spellings that mean the same in a licence.
EQUIVALENT = [(r"\blicen[cs]e?(?=s?\b|d\b)", "license"), (r"\bsub-licen[cs]e\b", "sublicense"),
              (r"\bnon-?commercial\b", "nc"), (r"https://", "http://"), (r"\bcopyright owner\b", "copyright holder")]


def canonical(text: Column) -> Column:
    """Letters and digits of the lower-cased text, single spaces between words."""
    text = F.regexp_replace(F.lower(text), HOLDER, " ")
    for pattern, spelling in EQUIVALENT:
        text = F.regexp_replace(text, pattern, spelling)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]++", " "))


def known_licenses(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """``license`` and ``digest`` of each known text."""
    row = lambda name, text: F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
    texts = [row(name, variant) for name, text in known for variant in sorted(_variants(name, text))]
    digests = (spark.range(1).select(F.inline(F.array(*texts)))
               .select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct().collect())
    # Only digests enter the plan of the scan, not the long texts.
    return spark.range(1).select(F.inline(F.array(*[row(*d) for d in digests]))).withColumnRenamed("text", "digest")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """One row per document, licence and unit (``text`` or ``line``): ``key``, ``license``, ``unit``, ``hits``.

    Every line is digested; a licence that a document states several times counts
    once per statement in ``hits``.
    """
    whole = F.transform(F.array(text), lambda x: F.struct(F.lit("text").alias("unit"), F.sha2(canonical(x), 256).alias("digest")))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.char_length(x) > 0),
                        lambda x: F.struct(F.lit("line").alias("unit"), F.sha2(canonical(x), 256).alias("digest")))
    found = F.when(F.instr(text, "\n") > 0, F.concat(whole, lines)).otherwise(whole)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key), found.alias("units"))
    units = rows.select("row", key, F.inline("units"))
    # The list above is part of the code, so its size is bounded.
    table = F.broadcast(known_licenses(docs.sparkSession, known))
    return (units.join(table, "digest").groupBy("row", key, "license", "unit")
            .agg(F.count("*").alias("hits")).drop("row"))
