"""Prepares raw documents for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it keeps;
the last one returns token ids. ``run`` writes what every stage returns and reads it back, so a
lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelytics.llm import decontamination, language, near_duplicates, quality, samples, sentence_pieces
from wastelytics.session import run_dir

# Texts less like every known language than this are no prose in any of them.
LEAST_COSINE = 0.05

# A short benchmark item that a larger share of the documents holds is an everyday phrase.
COMMON_SHARE = 0.01


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep texts in a language of the corpus; texts without letters go, null ones too.

    Profiles are learned from these documents' own lang column.
    """
    found = language.identify(docs.select(F.struct("*").alias("row"), "text"), language.fit_profiles(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_COSINE)).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep texts that the network trained on ``labels`` doesn't score as poor."""
    model = quality.fit_quality(docs, samples.table(spark, root, "labels"))
    found = quality.score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return found.where(F.col("score") >= quality.KEEP_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of least doc_id of each class of equal or nearly equal texts."""
    # Other columns get names that the operator doesn't use; the text is stored only once.
    own = {name: f"own {n}" for n, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
    found = near_duplicates.classes(docs.withColumnsRenamed(own)).where("is_first")
    return found.select([F.col(f"`{own.get(name, name)}`").alias(name) for name in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of an item of ``benchmark``, or a complete shorter item.

    Shorter items that are common phrases condemn no document: those that more than ten documents
    and more than COMMON_SHARE of all hold.
    """
    items = samples.table(spark, root, "benchmark").withColumn("item_id", F.md5("text"))
    size = F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    short = items.where((size > 0) & (size < decontamination.WINDOW_WORDS)).distinct()
    if not short.isEmpty():
        held = decontamination.find_passages(docs.select("text"), short).select(F.explode(F.array_distinct("passages.item_id")).alias("item_id"))
        common = held.groupBy("item_id").count().where(F.col("count") > max(10, COMMON_SHARE * docs.count()))
        items = items.join(common, "item_id", "left_anti")
    found = decontamination.find_passages(docs.select(F.struct("*").alias("row"), "text"), items)
    return found.where(F.size("passages") == 0).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, ids) with the SentencePiece ids of each text."""
    return sentence_pieces.encode_texts(docs.select("doc_id", "text"), sentence_pieces.default_model()).select("doc_id", "ids")


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; the result is read from the last stage's files."""
    docs, folder = samples.table(spark, root, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
