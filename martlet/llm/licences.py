"""Licence texts among documents, found by the digest of a canonical form.

Copies of a licence differ in case, punctuation, line breaks, the copyright
line and some spellings.  Without these, all copies have the same digest, so a
hash join finds them.  The same join finds documents in which a whole line is
a known licence or notice.  The usual notices in source files run over several
lines that break anywhere, so they are searched in the words of the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.licence_texts import HEADERS, TEXTS, full_texts, titled_texts
from martlet.llm.texts import stored

# Spellings that mean the same, in lower case.
EQUIVALENT = [
    ("licence", "license"), ("©", "(c)"), ("acknowledgement", "acknowledgment"), ("authoris", "authoriz"),
    ("organis", "organiz"), ("recognis", "recogniz"), ("favour", "favor"), ("fulfill", "fulfil"), ("whilst", "while"),
    ("judgement", "judgment"), ("non-infringement", "noninfringement"), ("and/or", "or"), ("&", " and "),
    ("https://", "http://"),
]
_COPYRIGHT = r"(?:copyright|\(c\))[ \t]*+(?:\(c\)|[0-9]{4}|by |the |[\[{<])"
_COPYRIGHT_LINE = rf"(?m)^[^\n\p{{L}}]*+{_COPYRIGHT}[^\n]*+$"
# First words of what a licence or notice says after the copyright statement.
GRANTS = [
    "permission is hereby granted", "permission to use, copy", "redistribution and use in source", "everyone is permitted to copy",
    "released under the", "licensed under ", "licensed to the apache", "this work is licensed", "this program is free software",
    "this library is free software", "this file is part of", "this source code form is subject", "spdx-license-identifier",
]
# A statement with the names of its holders, up to a grant on the same line.
_COPYRIGHT_BEFORE_GRANT = rf"{_COPYRIGHT}[^\n]{{0,1000}}?(?={'|'.join(GRANTS)})"
_RESERVED_LINE = r"(?m)^[^\n\p{L}]*+all rights reserved[^\n\p{L}]*+$"

# The third clause of BSD licences names the holder.
_NAMED = r"neither\s++the\s++names?+\s++of\s[^.;]{1,200}?\snor\s"


def canonical_lines(text: Column) -> Column:
    """Lines of a text in lower case: words only, usual spelling, no copyright line or holder's name and no blank line."""
    plain = F.lower(text)
    for written, usual in EQUIVALENT:
        plain = F.replace(plain, F.lit(written), F.lit(usual))

    def without_statements(plain: Column) -> Column:
        bare = plain
        for statement in (_COPYRIGHT_BEFORE_GRANT, _COPYRIGHT_LINE, _RESERVED_LINE):
            bare = F.regexp_replace(bare, statement, "")
        return F.when(F.contains(plain, F.lit("(c)")) | F.contains(plain, F.lit("copyright")), bare).otherwise(plain)

    def without_name(plain: Column) -> Column:
        unnamed = F.regexp_replace(plain, _NAMED, "neither the name of the copyright holder nor ")
        return F.when(F.contains(plain, F.lit("neither")), unnamed).otherwise(plain)

    # Each function uses its argument several times; as an array's element it is computed once.
    plain = F.transform(F.transform(F.array(plain), without_statements), without_name)[0]
    words = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]++", " ")
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences and notices that come with the library."""
    return spark.createDataFrame(TEXTS + titled_texts() + full_texts(), "licence string, text string")


def folded(text: Column) -> Column:
    """The text as it is, with one line for each paragraph, and as a single line."""
    return F.array(text, F.regexp_replace(text, r"(?<!\n)\n(?![ \t]*\n)", " "), F.replace(text, F.lit("\n"), F.lit(" ")))


def find_licences(
    docs: DataFrame, licences: DataFrame | None = None, headers: Sequence[tuple[str, str]] = HEADERS
) -> DataFrame:
    """Documents that are a known licence, or carry its notice.

    ``licences`` has ``licence`` and ``text`` (by default
    ``known_licences``); texts that say nothing but a copyright line are left
    out.  ``headers`` are pairs of a licence and a part of its notice.

    Returns one row per row of ``docs``: ``doc_id``, ``licence`` (of the
    entire text, or null) and ``notices`` (sorted licences of which a line is
    the entire text, or of which a header stands anywhere, however its lines
    break).  Null and empty texts have neither.  If several licences
    share a text, the first by name counts.  Other columns are not read.
    """
    spark = docs.sparkSession

    def digest(line: Column) -> Column:
        return F.sha2(line, 256)

    known = stored(
        (licences if licences is not None else known_licences(spark))
        .select("licence", F.explode(folded(F.col("text"))).alias("text"))  # copyright statements end with their line
        .select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("words")).where("words <> ''")
        .groupBy(digest(F.col("words")).alias("digest")).agg(F.min("licence").alias("licence"), F.max(F.length("words")).alias("size")),
        "known-licences",
    )
    longest = known.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    parts = (
        spark.createDataFrame(list(headers), "licence string, text string")
        .select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("words")).where("words <> ''").collect()
    )
    carried = F.array(*(F.when(F.contains("padded", F.lit(f" {words} ")), F.lit(licence)) for licence, words in parts))
    # Most texts lack a word that all headers have.
    shared = " license " if all(" license " in f" {words} " for _, words in parts) else " "
    read = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", canonical_lines(F.col("text")).alias("lines"))
        .select("row", "doc_id", "lines", F.array_join("lines", " ").alias("words"))
        .select("*", F.concat(F.lit(" "), "words", F.lit(" ")).alias("padded"))
        .select(
            "row", "doc_id", digest(F.col("words")).alias("digest"),
            F.when(F.contains("padded", F.lit(shared)), F.array_compact(carried.cast("array<string>"))).alias("headers"),
            # A longer line has more words than any known text.
            F.array_distinct(F.transform(F.filter("lines", lambda x: F.length(x) <= longest), digest)).alias("line_digests"),
        ),
        "licence-digests",
    )
    lines = read.select("row", F.explode("line_digests").alias("digest")).join(known, "digest").select("row", "licence")
    notices = lines.union(read.select("row", F.explode("headers"))).groupBy("row").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    return (
        read.select("row", "doc_id", "digest").join(known.select("digest", "licence"), "digest", "left")
        .join(notices, "row", "left")
        .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
