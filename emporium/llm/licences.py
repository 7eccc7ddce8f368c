"""Recognising documents that are a known licence, whatever their spelling or line breaks.

A text is brought to a canonical form - lower case, no copyright lines, no punctuation, one
spelling per word - and its digest is looked up among the digests of known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).with_name("licence_texts")
# Spellings that mean the same in a licence; the first of each pair is read as the second.
EQUAL_SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("licencing", "licensing"),
    ("sublicence", "sublicense"), ("sub license", "sublicense"), ("organisation", "organization"),
    ("organisations", "organizations"), ("authorised", "authorized"), ("favour", "favor"),
    ("fulfil", "fulfill"), ("merchantibility", "merchantability"), ("non infringement",
    "noninfringement"), ("per cent", "percent"), ("recognised", "recognized"),
    ("copyright holder", "copyright owner"), ("copyright holders", "copyright owners"),
    ("whilst", "while"), ("wilful", "willful"), ("judgement", "judgment"), ("https", "http"),
    ("modelled", "modeled"), ("programme", "program"), ("analyse", "analyze"),
)

# Words that follow "copyright" in a sentence of a licence, not in a line that names an owner.
SENTENCE_WORDS = (
    "notices?|holders?|owners?|licen[sc]es?|laws?|statements?|interests?|rights?|protection|treaty|"
    "treaties|act|status|disclaimers?|permissions?|information|infringement|ownership|claims?|"
    "and|or|if|in|on|of|to|for|by the|is|are|as|that|which|the|this|these|those|under|with|may|shall|"
    "will|can|doctrines?|exceptions?|material|works?|years?|lines?|like|also|date|patents?|trademarks?|assignments?")
# Where a text stands on one line, its copyright notice ends at these words.
LICENCE_OPENINGS = (
    "permission is hereby granted|permission to use|redistribution and use|all rights reserved|licensed under|"
    "this (?:software|program|library|work|source code) is|the software is provided")
OWNER_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?:\(c\)[ \t]*|portions[ \t]+(?:are[ \t]+)?)?copyright"
    r"(?:\s*(?:\(c\)|©|[0-9<\[{])|[^\p{L}\p{N}\n]+(?!(?:" + SENTENCE_WORDS + r")(?![\p{L}\p{N}]))[\p{L}\p{N}])"
    r"|\(c\)\s*[0-9<\[{]|©|all rights reserved).*?(?=$|" + LICENCE_OPENINGS + ")")


def canonical(text: Column) -> Column:
    """The text with everything removed that may differ between copies of one licence.

    The order of the steps matters: copyright lines need their line breaks and signs.
    """
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    kept = F.regexp_replace(lowered, OWNER_LINE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(kept, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, common in EQUAL_SPELLINGS:
        words = F.replace(words, F.lit(f" {spelling} ".replace(" ", "  ")[1:-1]), F.lit(f" {common} "))
    return F.trim(words)


def known_licences(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``digest`` and ``licence`` of known texts; by default those that ship with the library.

    Copies often lack the title, so each text counts with and without its first paragraph.
    """
    if texts is None:
        texts = {file.stem: file.read_text(encoding="utf-8") for file in sorted(TEXTS.glob("*.txt"))}
    forms = [(name, form) for name, text in texts.items()
             for form in (text, text.partition("\n\n")[2]) if form.strip()]
    table = spark.createDataFrame(forms, "licence string, text string")
    return table.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).groupBy(
        "digest").agg(F.min("licence").alias("licence"))


def match_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, canonical ``digest`` and ``licence`` (null if unknown) for every row.

    The whole text has to match. Null and empty texts, and texts of nothing but copyright lines,
    have an empty canonical form and no licence. Repeated rows keep a row each; further columns
    play no part.
    """
    known = known if known is not None else known_licences(docs.sparkSession)
    form = canonical(docs["text"])
    digests = docs.select("doc_id", F.when(form != "", F.sha2(form, 256)).alias("digest"))
    return digests.join(known, "digest", "left").select("doc_id", "digest", "licence")


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document of ``folder`` is, if any."""
    return match_licences(spark.read.parquet(f"{folder}/documents.parquet"))
