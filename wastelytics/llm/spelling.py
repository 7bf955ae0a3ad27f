"""Spelling variants: words that differ from a more frequent one by a single character.

Words that near words share are found by an index of grams of variable length. Short grams are
extended to longer ones only where they are too frequent to tell words apart, so that all lists
of the index stay short. For every word there is a bound on the number of its grams that one
edit can change. Two near words hence share one of their rarest grams, and enough of all.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import samples

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# A gram is extended if it makes up more than this share of all. At most 20,000 grams of a length
# can, and each has fewer than a hundred letters to go on with, which bounds the dictionary.
FREQUENT_SHARE = 1 / 20_000
LEAST_LENGTH, LEAST_COUNT = 6, 5
FORM_FACTOR = 5
TYPO_EVERY = 199

START, END = "<", ">"  # mark the ends of a word; no word contains them
GRAMS = "array<struct<gram:string,place:int>>"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every maximal run of Latin letters in the texts, A-Z in lower case."""
    found = F.regexp_extract_all("text", F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def with_typos(runs: DataFrame, every: int = TYPO_EVERY) -> DataFrame:
    """``runs`` with one letter left out of about one word in ``every``, the same ones each time."""
    chance = F.crc32(F.concat("doc_id", F.lit(":"), "word"))
    at = (chance % F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return runs.withColumn("word", F.when(chance % every == 0, shorter).otherwise(F.col("word")))


def count_words(runs: DataFrame, length: int = LEAST_LENGTH, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the distinct words of at least ``length`` letters that occur ``least`` times."""
    return runs.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def gram_dictionary(words: DataFrame) -> DataFrame:
    """(gram): the grams longer than the shortest whose own start is too frequent to be listed."""
    padded = F.concat(F.lit(START), "word", F.lit(END))
    sizes = F.array(*[F.lit(n) for n in range(SHORTEST_GRAM, LONGEST_GRAM + 1)])
    of = lambda size: F.transform(F.sequence(F.lit(1), F.length(padded) - size + 1), lambda at: F.substring(padded, at, size))
    counts = words.select(F.explode(F.flatten(F.transform(sizes, of))).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    frequent = counts.where((F.col("n") > total * FREQUENT_SHARE) & (F.length("gram") < LONGEST_GRAM)).select(F.col("gram").alias("start"))
    starts = F.expr("substring(gram, 1, length(gram) - 1)")
    return counts.where(F.length("gram") > SHORTEST_GRAM).join(F.broadcast(frequent), starts == F.col("start"), "left_semi").select("gram")


def decompose(word: str, known: set[str]) -> tuple[list[tuple[str, int]], int]:
    """A word's grams with their places, and how many of them one edit changes at most.

    From each place goes the longest known gram, unless an earlier one covers it. An edit at a
    place can only change grams that lie within one gram's reach on both sides of it.
    """
    word, grams, covered = START + word + END, [], 0
    for at in range(len(word) - SHORTEST_GRAM + 1):
        size = next((n for n in range(LONGEST_GRAM, SHORTEST_GRAM, -1) if word[at : at + n] in known and at + n <= len(word)), SHORTEST_GRAM)
        if at + size > covered:
            grams.append((word[at : at + size], at))
            covered = at + size
    reach = LONGEST_GRAM - 1
    touched = lambda edit: sum(at >= edit - reach and at + len(gram) - 1 <= edit + reach for gram, at in grams)
    return grams, max(touched(edit) for edit in range(1, len(word)))


def with_grams(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``words`` with their grams and bound. The dictionary's size is limited, see FREQUENT_SHARE."""
    known = {row["gram"] for row in dictionary.toLocalIterator()}

    @F.arrow_udf(f"struct<grams:{GRAMS},bound:int>")
    def split(found: pa.Array) -> pa.Array:
        rows = [decompose(word, known) for word in found.to_pylist()]
        kind = pa.struct([("grams", pa.list_(pa.struct([("gram", pa.string()), ("place", pa.int32())]))), ("bound", pa.int32())])
        return pa.array([{"grams": [{"gram": g, "place": at} for g, at in grams], "bound": bound} for grams, bound in rows], kind)

    return words.withColumn("split", split("word")).select("*", "split.*").drop("split")


def _probes(longer: Column) -> Column:
    """Where a gram may lie in a word that is one letter ``longer``: in place or one further on."""
    return F.when(longer == 0, F.array(F.col("place"))).otherwise(F.array(F.col("place"), F.col("place") + 1))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): both directions of all pairs of ``words`` at one insertion, deletion or replacement.

    Two near words share all but their bounds' number of grams. Ordered by rarity, the first
    grams of both, one more than the bound, therefore have one in common. Only words that share
    such a rare gram at a fitting place, and have fitting lengths, are compared.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "spelling")
    with_grams(words.select("word"), gram_dictionary(words)).write.parquet(f"{folder}/grams")
    split = spark.read.parquet(f"{folder}/grams")
    listed = split.select("word", "bound", F.explode("grams").alias("g")).select("word", "bound", "g.*")
    sizes = listed.groupBy("gram").agg(F.count("*").alias("size"))
    order = F.array_sort(F.collect_list(F.struct("size", "gram", "place")))
    rare = listed.join(sizes, "gram").groupBy("word", "bound").agg(order.alias("grams"))
    rare = rare.select("word", F.length("word").alias("letters"), F.explode(F.slice("grams", F.lit(1), F.col("bound") + 1)).alias("g")).select("word", "letters", "g.gram", "g.place")
    rare.write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")

    probes = rare.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("place", F.explode(_probes(F.col("longer"))))
    probes = probes.select("gram", "place", (F.col("letters") + F.col("longer")).alias("letters"), F.col("word").alias("one"))
    pairs = probes.join(rare.withColumnRenamed("word", "two"), ["gram", "place", "letters"])
    pairs = pairs.where((F.length("one") < F.length("two")) | (F.col("one") < F.col("two"))).where(F.levenshtein("one", "two", 1) == 1)
    pairs = pairs.select("one", "two").distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("one").alias("word"), F.col("two").alias("near")), F.struct(F.col("two").alias("word"), F.col("one").alias("near")))).alias("p")).select("p.*")


def group_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """``words`` (word, n) with form, root, n_near and form_n.

    A word's form is the most frequent of the words near it, if that is at least ``factor`` times
    as frequent; of equals the first in code-point order. Its root is where its forms lead in the
    end, the word itself if it has none. Since counts grow by the factor with every step, chains are
    short, and each round of joins doubles the steps taken. Words are distinct and have at least six letters;
    an empty table gives an empty result.
    """
    spark = words.sparkSession
    folder = run_dir(spark, "variants")
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = F.col("best.less") * -1 >= F.col("n") * factor
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n"),
    )
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    most = words.agg(F.max("n")).first()[0] or 1
    steps = next(k for k in range(1, 100) if factor**k > most)  # no chain is longer

    def further(links: DataFrame, _: int) -> DataFrame:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        return links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))

    links = reduce(further, range(steps.bit_length()), found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of ``documents``, some of them misspelt on purpose, with the form that each varies."""
    docs = samples.table(spark, root, "documents")
    return group_variants(count_words(with_typos(letter_runs(docs))))
