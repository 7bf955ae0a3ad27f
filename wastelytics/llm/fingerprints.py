"""Document fingerprints from closed syncmers, in Spark's own functions.

A text's words are hashed. Of all runs of four words, those are anchors whose least word hash
is the first or the last: a choice that depends on the run alone, so an edit moves no anchors
but those that it touches. A fingerprint is the least anchor hashes of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import samples

RUN_WORDS = 4
SKETCH_SIZE = 128  # anchor hashes kept; estimates of likeness have a standard error of about 0.04


def _hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits without regard to case."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda word: word != ""), lambda word: F.xxhash64(word))


def _anchors(text: Column, make) -> Column:
    """``make(run hash, place)`` for each anchor of a text, in order.

    Wrapping the word hashes in a one-element array binds them to a name, so that they are
    computed once and not for each place.
    """

    def of(words: Column) -> Column:
        def run(word: Column, place: Column) -> Column:
            second, third, last = (F.get(words, place + n) for n in range(1, RUN_WORDS))
            closed = last.isNotNull() & (F.least(word, last) <= F.least(second, third))
            return F.when(closed, make(F.xxhash64(word, second, third, last), place))

        whole = F.array(make(F.xxhash64(words), F.lit(0)))
        found = F.array(F.array_compact(F.transform(words, run)))
        return F.when(F.size(words) > 0, F.transform(found, lambda runs: F.when(F.size(runs) > 0, runs).otherwise(whole))[0])

    return F.transform(F.array(_hashes(text)), of)[0]


def anchors(text: Column) -> Column:
    """array<struct<anchor, place>> of a text, place being the number of words before the run.

    Anchors that two texts share, at places that differ by the same number, mark a common
    passage. A text without such a run, of at most five words, is one anchor; null and texts without words have null.
    """
    return _anchors(text, lambda run, place: F.struct(run.alias("anchor"), place.alias("place")))


def sketch(text: Column) -> Column:
    """The least distinct anchor hashes of a text, ascending; empty for texts without words."""
    found = F.coalesce(_anchors(text, lambda run, place: run), F.array().cast("array<bigint>"))
    return F.slice(F.sort_array(F.array_distinct(found)), 1, SKETCH_SIZE)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: sixteen hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketched, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common anchors of two sketches' texts; 1 if neither has words."""

    def of(least: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(a, b), least)) / F.size(least)

    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.transform(F.array(union), of)[0])


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with next_<column> from the row that follows in doc_id order; the last gets the first's.

    Rows of equal doc_id are ordered by text. The ids are cut into as many ranges as there are
    shuffle partitions, at estimated quantiles. Each range also gets a copy of the first row of
    the range after it, so no task sees more than one range.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [n / count for n in range(1, count)] or [0.5], 100 * count)).first()[0]
    cuts = sorted(set(cuts or []))
    place = F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("doc_id"))), F.lit(0)) if cuts else F.lit(0)
    ranges = {r[0]: r[1] for r in docs.select(place.alias("p"), "doc_id").groupBy("p").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))).collect()}
    order = sorted(ranges)
    before = {order[n]: order[n - 1] for n in range(len(order))}
    firsts = spark.createDataFrame([(before[p], first[1]) for p, first in ranges.items()] or [(0, None)], docs.select(F.lit(0).alias("__range"), F.col("doc_id").alias("__id")).schema)
    heads = docs.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id").withColumn("__head", F.lit(True))
    least = Window.partitionBy("__range").orderBy("text")
    heads = heads.withColumn("__n", F.row_number().over(least)).where("__n = 1").drop("__n")
    rows = docs.withColumn("__range", place).withColumn("__head", F.lit(False)).unionByName(heads)
    following = Window.partitionBy("__range").orderBy("__head", "doc_id", "text")
    return rows.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns}).where("not __head").drop("__range", "__head")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies that end like the next document starts."""
    docs = samples.table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(docs.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    size = F.length("text")
    changed = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - changed), F.substring("next_text", F.lit(1), changed))
    found = both.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return found.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"), fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"), likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
