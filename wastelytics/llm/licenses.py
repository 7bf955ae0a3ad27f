"""Licence texts and notices found by the digests of their canonical forms.

A text is reduced to its lower-case words: copyright lines, punctuation and list marks go, and
equivalent spellings become one. The digest of what is left is looked up in a table of known
licences. Whole documents are compared, and likewise each of their paragraphs and lines, so
that a notice inside other text is found too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import samples

# Spellings that licence texts use for the same word; the second is kept.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense", "non commercial": "noncommercial",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners", "fulfilment": "fulfillment", "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability", "v2": "version 2", "v3": "version 3", "https": "http", "per cent": "percent", "programme": "program",
}
_COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\b|\(c\)|©)(?=.*(?:\d{4}|\(c\)|©|<|\[)).*$|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"


def _plain_lines(text: Column) -> Column:
    """Lower-case words in their lines, without copyright lines and punctuation."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}\n]+", " ")


def _one_spelling(lines: Column) -> Column:
    """The words of plain lines in their kept spelling, divided by single spaces."""
    out = F.regexp_replace(F.concat(F.lit(" "), lines, F.lit(" ")), r"\s+", " ")
    for spelling, kept in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {kept} "))
    return F.trim(out)


def canonical(text: Column) -> Column:
    """The words of a text that decide which licence it is, divided by single spaces."""
    return _one_spelling(_plain_lines(text))


def known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """(license, text) of the texts in ``folder``, one file for each form of a licence.

    File names are the licence's identifier, which may be followed by ``--`` and a note. The
    default is the collection beside this module, read on the driver; it is under 300 kilobytes. Its long
    licences are also known without the advice that follows their terms.
    """
    if folder:
        files = spark.read.text(folder, wholetext=True).withColumn("file", F.element_at(F.split(F.input_file_name(), "/"), -1))
        return files.select(F.regexp_replace("file", r"(--.*)?\.txt$", "").alias("license"), F.col("value").alias("text"))
    own = os.path.join(os.path.dirname(os.path.abspath(__file__)), "license_texts")
    rows = []
    for name in sorted(os.listdir(own)):
        with open(os.path.join(own, name), encoding="utf-8") as f:
            text = f.read()
        # A file of notices has one per line.
        forms = text.splitlines() if name.endswith("--notices.txt") else [text]
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms += [terms, terms + end] if end else []
        rows += [(name.removesuffix(".txt").split("--")[0], form) for form in forms if form.strip()]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, whole, places) for each document row and licence found in it.

    ``whole`` says that the entire document is the licence, ``places`` counts the documents,
    paragraphs and lines that equal one of its forms. Null and empty texts have none. Repeated
    rows count as one document if their ids are equal. If two licences have equal forms, both
    are found. ``known`` (license, text) is a collection of licences: a few digests for each,
    whatever the size of the corpus, so every task gets all of them and no text is shuffled.
    """
    digests = known.select("license", canonical(F.col("text")).alias("words")).where("words != ''")
    digests = digests.select("license", F.sha2("words", 256).alias("digest")).distinct()
    # Every text is made plain once, by paragraph; the whole text and the lines come from that.
    plain = docs.where("text is not null").select("doc_id", F.transform(F.split("text", r"\n\s*\n"), _plain_lines).alias("paragraphs"))
    several = F.size("paragraphs") > 1
    paragraphs = F.filter("paragraphs", lambda p: several & p.contains("\n"))
    lines = F.flatten(F.transform("paragraphs", lambda p: F.split(p, "\n")))
    lines = F.filter(lines, lambda line: (several | F.col("paragraphs")[0].contains("\n")) & (F.trim(line) != ""))
    part = lambda whole: lambda unit: F.struct(F.lit(whole).alias("whole"), unit.alias("unit"))
    units = F.concat(F.array(part(True)(F.array_join("paragraphs", " "))), F.transform(F.concat(paragraphs, lines), part(False)))
    cut = plain.select("doc_id", F.explode(units).alias("u")).select("doc_id", "u.whole", F.sha2(_one_spelling(F.col("u.unit")), 256).alias("digest"))
    return cut.join(F.broadcast(digests), "digest").groupBy("doc_id", "license").agg(F.max("whole").alias("whole"), F.count("*").alias("places"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents consist of or mention in their standard notices."""
    return scan_licenses(samples.table(spark, root, "documents").select("doc_id", "text"), known_licenses(spark))
