"""Known licences in texts, found by digests of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.llm.licence_texts import NOTICES, TEXTS

# Spellings that count as the same in licence texts.
SPELLINGS = [
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("copyright holder", "copyright owner"), ("copyright holders", "copyright owners"), ("authors", "author"),
    ("acknowledgement", "acknowledgment"), ("non infringement", "noninfringement"), ("favour", "favor"),
    ("organisation", "organization"), ("https", "http"), ("per cent", "percent"), ("version", "v"),
]
# Every notice has one of these on its line; only such lines are put into canonical form.
_NOTICE_LINE = "(?i)licen[cs]e|rights reserved"


def plain_words(text: Column) -> Column:
    """Lower-case words separated by one space, without punctuation and copyright lines."""
    words = F.regexp_replace(F.lower(text), r"(?m)^\W*copyright\b.*$|^\W*(©|\(c\)).*$", " ")
    return F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))


def canonical(words: Column) -> Column:
    """``plain_words`` in one spelling; a leading "all rights reserved" goes with the copyright line above it."""
    for spelling, chosen in SPELLINGS:
        words = F.regexp_replace(words, rf"\b{spelling}\b", chosen)
    return F.regexp_replace(words, "^all rights reserved (?=.)", "")


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """(licence, digest, n_chars) of the canonical forms of (licence, text) pairs."""
    words = spark.createDataFrame(texts, "licence string, text string").select("licence", plain_words(F.col("text")).alias("words"))
    return words.select("licence", F.sha2(canonical(F.col("words")), 256).alias("digest"), F.length("words").alias("n_chars")) \
        .dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text: str = "text", texts: list[tuple[str, str]] = TEXTS,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(id, licence, digest, notices) for each row of ``docs``.

    ``licence`` names the known licence that the entire text is, else null; ``digest`` is
    that of the canonical text, null where the text is so much longer than all known ones
    that no respelling makes them equal.  ``notices`` lists, in order, the licences named by
    entire lines.  Null and empty texts have neither; null ids and repeated rows stay; an
    empty table gives no rows.  The known texts are a list in the code or the caller's hands,
    so they are small enough to be joined by broadcast.
    """
    spark = docs.sparkSession
    known = known_digests(spark, texts)
    longest = 2 * max(len(t) for _, t in texts)
    by_digest = {r["digest"]: r["licence"] for r in known_digests(spark, notices).collect()}  # a row for each notice
    names = F.create_map(*[F.lit(x) for pair in by_digest.items() for x in pair])
    lines = F.filter(F.split(F.col("text"), "\n"), lambda line: line.rlike(_NOTICE_LINE))
    found = F.transform(lines, lambda line: F.try_element_at(names, F.sha2(canonical(plain_words(line)), 256)))
    scanned = docs.select(F.col(id_col), F.col(text).alias("text")).select(
        id_col, plain_words(F.col("text")).alias("words"),
        F.when(F.col("text").rlike(_NOTICE_LINE), F.filter(found, lambda name: name.isNotNull())).alias("found"))
    digests = scanned.select(
        id_col, F.when(F.length("words").between(1, longest), F.sha2(canonical(F.col("words")), 256)).alias("digest"),
        F.coalesce("found", F.array().cast("array<string>")).alias("notices"))
    return digests.join(F.broadcast(known.drop("n_chars")), "digest", "left").select(id_col, "licence", "digest", "notices")
