"""Reading corpus tables and drawing bounded labelled samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fold that no model learns from; rows without an id belong to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS, F.lit(0)) == 0


def class_counts(rows: DataFrame, label: str) -> dict:
    """Rows of each class; null is no class."""
    return {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def balanced_sample(rows: DataFrame, label: str, per_class: int, counts: dict) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of their id.

    The choice doesn't depend on the partitioning, so a task that runs again draws the same
    rows. Classes with fewer rows keep all of them.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003.0
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_class / count)).otherwise(share)
    return rows.where(F.col(label).isNotNull() & (place < share))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """(text, lang, label) of a balanced sample outside the held-out fold, and the class counts.

    The sample's ids, about twice ``per_class`` of them, are sent to the scan of the texts.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", label)
    counts = class_counts(known, label)
    chosen = balanced_sample(known, label, per_class, counts)
    return docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang", label), counts
