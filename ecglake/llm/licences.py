"""Licence scan: whole texts looked up among known licence digests, and notices inside texts, in DataFrame functions only.

Texts are reduced to a canonical form first: lower case, no copyright statements, one
spelling for equivalent words, no punctuation, single spaces. Two texts with
the same canonical form have the same digest.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecglake.llm import licence_notices

# Folder of full licence texts, one file per SPDX identifier. The GNU texts don't say whether later versions are
# allowed, so they stand for "only".
TEXTS = Path(__file__).parent / "licence_texts"

# Where copies of long licences often end: around the end of the terms, and before notices to fill in.
_ENDS = r"(?im)^\s*END OF TERMS AND CONDITIONS|(?<=END OF TERMS AND CONDITIONS)|^\s*(?:ADDENDUM: How|EXHIBIT A\b)|^ *Licensed under the Apache License"

# Spellings that count as the same word, as patterns on lower-case text.
SPELLINGS = (
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("organisation", "organization"),
    ("copyright owner", "copyright holder"),
    ("per cent", "percent"),
    ("https?://", ""),
    ("&", " and "),
    (r"(gpl\W?v?\d(?:\.\d)?)\+", "$1 or later"),
)

# What a copyright statement begins with: a mark with a year, a field for one or a second mark, or a line's first word before a name.
_MARK = (
    r"(?i:\bcopyright\s*(?:\(c\)|©)|(?:\bcopyright|\(c\)|©)\s*(?:by\s+)?(?=\d{4}|[<\[{]))"
    r"|^\W*(?:Copyright\s+(?:by\s+)?|©\s*)(?=\p{Lu}|\w+,? (?:Inc|Ltd|LLC|GmbH)\b)"
)
# First words of licences, which may follow a holder's name without a full stop.
_OPENING = (
    r"(?i:permission (?:is|to)\b|redistribution and use\b|(?:dual[- ])?licen[sc]ed under\b|released under\b|everyone is permitted\b"
    r"|spdx-licen[sc]e|all rights reserved\b|th(?:is|e) (?:software|program|library|work|file|document|source code|font software)\b)"
)
# The full stop that ends a sentence, not the one of an initial or title; after a company's "Inc." a capital must follow.
_STOP = r"(?:(?<!\b(?i:inc|ltd|co|corp|llc|dr|jr|sr|st|\p{L}))\.(?=\s|$)|(?<=\b(?i:inc|ltd|co|corp|llc))\.(?=\s+\p{Lu}))"
_COPYRIGHT = rf"(?:{_MARK}).*?(?:{_STOP}|(?=\b{_OPENING})|$)|(?i:\ball rights reserved\b)"

# Parts of canonical texts that differ between copies of one licence: addresses, sample names, and the holder's name in BSD terms.
_VARIABLE = (
    r" (?:(?:51 franklin st|59 temple pl|675 mass)\w*(?: \w+){2,8}? usa|write to the free software foundation inc"
    r"|see (?:www )?gnu org licenses|fsf org|www gnu org (?:licenses|philosophy)(?= why )|www apache org licenses(?: license 2 0)?"
    r"|ty coon|moe ghoul|appendix(?= how to apply )|(?:owner|holder)(?<= copyright \w{5,6})"
    r"|neither the names? of(?: \S+){1,12}?(?= nor the names of )"
    r"|provided by(?: \S+){1,10}?(?= and contributors as is )"
    r"|in no event shall(?: \S+){1,10}?(?= or contributors be liable ))(?= |$)"
)


def canonical(line: Column) -> Column:
    """Canonical form of one line without copyright statements; empty for null and for lines without letter or digit."""
    out = F.lower(F.regexp_replace(F.coalesce(line, F.lit("")), _COPYRIGHT, " "))
    for pattern, word in SPELLINGS:
        out = F.regexp_replace(out, pattern, word)
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def _canonical_lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), canonical), lambda line: line != "")


def _digest(lines: Column) -> Column:
    return F.sha2(F.regexp_replace(F.array_join(lines, " "), _VARIABLE, ""), 256)


def _copies(text: str) -> set[str]:
    """The forms in which a licence text is passed on: cut at its end, under other titles, with plain list marks, on one line."""
    text = text.strip()
    forms = {text, text.replace("GNU Lesser General", "GNU Library General"), *(text[:end.start()] for end in re.finditer(_ENDS, text))}
    if len(forms) == 1:
        title, terms = text.split("\n", 1)
        name = title.removesuffix(" License")
        titles = {"", title, f"The {title}", f"{title} ({name})", f"The {title} ({name})"}
        if name.startswith("BSD "):
            titles |= {"BSD License", "The BSD License", f"The {name[4:]} BSD License", "New BSD License", "Software License Agreement (BSD License)"}
        forms = {f"{title}\n{terms}" for title in titles}
    forms |= {re.sub(r"(?m)^\s*(?:\d+\.|\([a-z]\))\s", "", form) for form in forms} | {re.sub(r"(?m)^\s*\([a-z]\)\s", "", form) for form in forms}
    return forms | {" ".join(form.split()) for form in forms}


def known_digests(spark: SparkSession) -> DataFrame:
    """Digest and licence of every known text: a fixed list of a few hundred rows."""
    texts = [(path.stem, form) for path in sorted(TEXTS.glob("*.txt")) for form in sorted(_copies(path.read_text("utf-8")))]
    rows = spark.createDataFrame(texts, "licence string, text string")
    return rows.select(_digest(_canonical_lines(F.col("text"))).alias("digest"), "licence").distinct()


def scan(docs: DataFrame, text: str = "text", known: DataFrame | None = None) -> DataFrame:
    """Append text_digest, licence (the whole text is a known one) and notices.

    Notices are the licences named by standard headers, by SPDX identifier
    lines, and by single lines that hold a known text.

    `known` has the columns digest and licence and is read on the driver, so
    keep it to thousands of rows. A null or blank text has the digest of the
    empty text and no licence. Columns of these names are replaced.
    """
    known = known if known is not None else known_digests(docs.sparkSession)
    by_digest = {r.digest: r.licence for r in known.orderBy(F.desc("licence")).collect()}
    table = docs.sparkSession.createDataFrame(list(by_digest.items()), "_digest string, licence string")
    names = F.create_map(*(F.lit(x) for item in by_digest.items() for x in item))
    return (
        docs.drop("text_digest", "licence", "notices")
        .withColumn("_lines", _canonical_lines(F.col(text)))
        .withColumn("text_digest", _digest(F.col("_lines")))
        .withColumn("notices", F.array_sort(F.array_distinct(F.concat(
            F.filter(F.transform("_lines", lambda line: names[F.sha2(line, 256)]), lambda name: name.isNotNull()),
            licence_notices.in_headers(F.array_join("_lines", " ")),
            licence_notices.in_identifiers(F.col(text))))))
        .join(F.broadcast(table), F.col("text_digest") == F.col("_digest"), "left")
        .drop("_lines", "_digest")
    )


def scan_documents(spark, folder: str) -> DataFrame:
    """Licences of every document: of its whole text and of its single lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return scan(docs).select("doc_id", "text_digest", "licence", "notices")
