"""Recognise licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and a few spellings. The canonical form removes these differences, so
that whole texts are compared by joining digests. Everything is done with
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import unused

# Spellings that mean the same in a licence, and the one that stands for them.
SAME_WORDS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled",
    "centre": "center", "favour": "favor", "fulfil": "fulfill", "judgement": "judgment", "labour": "labor", "licence": "license",
    "licenced": "licensed", "offence": "offense", "organisation": "organization", "organise": "organize", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "sublicence": "sublicense", "whilst": "while", "wilful": "willful",
}


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, each run of other characters than letters and digits one space, one spelling for each word."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\r\n]*(?:copyright\b|\(c\)|©)[^\r\n]*(?:\d{4}|©|\(c\))[^\r\n]*$", " ")
    text = F.regexp_replace(text, r"(?m)^\W*all rights reserved\W*$|https?://", " ")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))  # each word has spaces of its own
    for word, one in SAME_WORDS.items():
        text = F.replace(text, F.lit(f" {word} "), F.lit(f" {one} "))
    return F.trim(F.replace(text, F.lit("  "), F.lit(" ")))


def scan_licenses(docs: DataFrame, licenses: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `license` to each row of `docs`: the name of the licence whose text its whole text is, NULL if none.

    `licenses` has columns `name` and `text`. Of several names for one text the
    first in alphabetical order counts. Texts without letters or digits match
    nothing, as do NULL texts. A column `license` of `docs` is replaced.
    """
    digest = unused("license_digest", docs)
    code = lambda text: F.when(canonical(text) != "", F.sha2(canonical(text), 256))
    known = licenses.select(code(F.col("text")).alias(digest), "name").where(F.col(digest).isNotNull()).groupBy(digest).agg(F.min("name").alias("license"))
    return docs.drop("license").withColumn(digest, code(F.col(text_col))).join(known, digest, "left").drop(digest)


def notices(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines of `docs` that are known licence notices: `id_col` and `license`, once for each document.

    Every text in `licenses` must hold licence or license, or a word that begins
    so; only lines that do are compared.
    """
    lines = docs.where(F.col(text_col).rlike("(?i)licen[cs]")).select(id_col, F.explode(F.split(text_col, r"\R")).alias("line"))
    return scan_licenses(lines.where(F.col("line").rlike("(?i)licen[cs]")), licenses, "line").where("license is not null").select(id_col, "license").distinct()
