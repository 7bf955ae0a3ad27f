"""Phrases whose words occur together far more often than apart, for each language.

Every phrase that reaches the least frequency must be counted exactly, but most phrases of a
corpus occur once. Misra-Gries summaries tell them apart: phrases are dealt by hash into groups,
and a group's summary holds more counters than its mass (all its occurrences) divided by the
least frequency. No phrase that frequent can then be crowded out, and summaries of parts of the
corpus merge into one with the same guarantee. Those that survive are marked in a bitmap of
fixed size, and a second pass counts them exactly. Phrases of three words and more enter a
summary only if all pairs of words in them have survived the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from . import samples
from .text import blocks, mix, runs, utf8

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000

GROUP_BYTES = 16 << 20  # text for each group of phrases
HELD_PHRASES = 4_000_000  # hashes that a task gathers before it sends them on
SLACK = 4  # counters for each phrase that could be frequent; with more, fewer rare ones survive
MARK_BITS = 27  # the bitmap has 2^27 places, 16 MB, however large the corpus

# Pieces end at these bytes, words also at blanks and tabs. Only A-Z are lower-cased.
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(65, 91)).astype(np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def marked(marks: np.ndarray, hashes: np.ndarray, groups: int) -> np.ndarray:
    """Whether phrases are marked; some are by chance, which the exact counts mend."""
    at = _places(_group(hashes, groups), hashes & np.uint64(0xFFFFFFFF))
    return (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _group(hashes: np.ndarray, groups: int) -> np.ndarray:
    return (hashes >> _HALF) * np.uint64(groups) >> _HALF


def _places(group: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Where the bitmap marks phrases, given their group and the low half of their hash."""
    return (mix(low + group * _ODD) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


class Block:
    """The words of some texts: hashes, places and limits."""

    def __init__(self, rows: pa.RecordBatch):
        raw, limits = utf8(rows["text"])
        self.raw = _LOWER[raw]
        self.words, self.starts, self.lengths, own = runs(self.raw, limits, ~_ENDS_WORD[raw])
        row = np.repeat(np.arange(len(rows)), np.diff(own))
        self.piece = np.cumsum(_ENDS_PIECE[raw])[self.starts] + row
        languages = rows["lang"].dictionary_encode()
        self.languages = languages.dictionary
        self.language = languages.indices.to_numpy()[row]
        self.seeds = mix(np.array([crc32(name.encode()) + 1 for name in self.languages.to_pylist()], np.uint64))

    def phrases(self, marks: np.ndarray | None, groups: int, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, first words, hashes) of the phrases of up to ``longest`` words within pieces.

        Phrases of up to ``known`` words must be marked, and longer ones must hold no shorter
        one that isn't: no phrase is more frequent than a part of it.
        """
        hashed, alive = self.seeds[self.language], np.ones(len(self.words) + 1, bool)
        for size in range(1, min(longest, len(self.words)) + 1):
            count = len(self.words) - size + 1
            hashed = mix(hashed[:count] * _ODD + self.words[size - 1 :])
            alive = alive[:-1] & alive[1:] & (self.piece[:count] == self.piece[size - 1 :])
            if size <= known:
                alive[alive] = marked(marks, hashed[alive], groups)
            first = np.flatnonzero(alive)
            yield size, first, hashed[first]

    def texts(self, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The phrases that start at the words ``first``, their words joined by single blanks."""
        limits = np.concatenate(([0], np.cumsum(self.lengths + 1)))
        joined = self.raw[np.minimum(_ranges(self.starts, self.lengths + 1), len(self.raw) - 1)]
        joined[limits[1:] - 1] = ord(" ")
        lengths = limits[first + sizes] - 1 - limits[first]
        data = joined[_ranges(limits[first], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        at = 0
        for part in blocks(batch["text"]):
            yield Block(batch.slice(at, len(part)))
            at += len(part)


def _parts(batches, marks, groups: int, known: int, sizes: range) -> Iterator[pa.RecordBatch]:
    """Exact summaries of some texts for each group: phrases met once, the others, and their counts."""

    def summary(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        limits = np.searchsorted(_group(found, groups), np.arange(groups + 1))
        rows = []
        for group in np.flatnonzero(np.diff(limits)):
            own = slice(limits[group], limits[group + 1])
            low, many = found[own].astype(np.uint32), counts[own] > 1
            rows.append((group, low[~many].tobytes(), low[many].tobytes(), counts[own][many].astype(np.uint32).tobytes()))
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["group", "once", "often", "counts"])

    held, size = [], 0
    for block in _by_block(batches):
        for length, _, hashes in block.phrases(marks, groups, known, sizes[-1]):
            if length in sizes and len(hashes):
                held.append(hashes)
                size += len(hashes)
        if size >= HELD_PHRASES:
            yield summary(held)
            held, size = [], 0
    if held:
        yield summary(held)


def merge(items: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of several: at most ``capacity`` items, their counts, and by how
    much each count may have become too small."""
    items, at = np.unique(items, return_inverse=True)
    counts = np.bincount(at, counts, len(items)).astype(np.int64)
    if len(items) <= capacity:
        return items, counts, 0
    lost = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    left = counts > lost
    return items[left], counts[left] - lost, lost


def _survivors(table: pa.Table, least: int) -> pa.Table:
    """The places in the bitmap of a group's phrases that may occur ``least`` times."""
    rows = [[np.frombuffer(row[c], np.uint32) for c in ("once", "often", "counts")] for row in table.to_pylist()]
    mass = sum(len(once) + int(counts.sum(dtype=np.int64)) for once, _, counts in rows)
    capacity = SLACK * mass // least + 1
    items, counts, error = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    waiting, size = [], 0
    for n, (once, often, some) in enumerate(rows):
        waiting += [(once, np.ones(len(once), np.int64)), (often, some.astype(np.int64))]
        size += len(once) + len(often)
        if size > capacity or n == len(rows) - 1:
            waiting.append((items, counts))
            items, counts, lost = merge(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]), capacity)
            error, waiting, size = error + lost, [], 0
    frequent = items[counts + error >= least].astype(np.uint64)
    group = np.uint64(table["group"][0].as_py())
    return pa.table({"place": np.unique(_places(np.full(len(frequent), group), frequent))})


def _counted(batches, marks, groups: int, longest: int) -> Iterator[pa.RecordBatch]:
    """(lang, size, phrase, n) of the marked phrases in each block; size 0 counts all its words."""
    for block in _by_block(batches):
        found = [(np.full(len(first), size), first, hashes) for size, first, hashes in block.phrases(marks, groups, longest, longest)]
        words = np.bincount(block.language, minlength=len(block.languages))
        parts = [(block.languages, np.zeros(len(words), np.int32), pa.array([""] * len(words)), words)]
        if found:
            sizes, first, hashes = (np.concatenate(c) for c in zip(*found))
            _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            for n in range(0, len(at), 100_000):
                some = at[n : n + 100_000]
                parts.append((block.languages.take(pa.array(block.language[first[some]])), sizes[some], block.texts(first[some], sizes[some]), counts[n : n + 100_000]))
        for lang, size, phrase, n in parts:
            yield pa.RecordBatch.from_arrays([lang, pa.array(size, pa.int32()), phrase, pa.array(n, pa.int64())], ["lang", "size", "phrase", "n"])


def _mark(texts: DataFrame, marks: np.ndarray, groups: int, known: int, sizes: range, least: int) -> np.ndarray:
    """``marks`` with the phrases of ``sizes`` that may occur ``least`` times marked as well."""
    parts = texts.mapInArrow(partial(_parts, marks=marks, groups=groups, known=known, sizes=sizes), "group int, once binary, often binary, counts binary")
    places = parts.groupBy("group").applyInArrow(lambda table: _survivors(table, least), "place bigint").select(F.expr("place + 1").alias("place"))
    bits = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marks = marks.copy()
    for row in bits.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        marks[(row["bucket"] - 1) * len(own) :][: len(own)] |= own
    return marks


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, size, phrase, n): exact counts of all phrases of up to ``longest`` words that occur
    ``least`` times in a language, and of all its words (size 0, an empty phrase).

    Words end at white space and at ``.,;:!?``; a phrase doesn't go beyond such a mark or a line's
    end. A-Z count as a-z. Null texts are empty, a null language is ``und``. Repeated rows count
    each time. Phrases within a block of texts are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    marks = _mark(texts, marks, groups, 0, range(1, min(longest, 2) + 1), least)
    if longest > 2:
        marks = _mark(texts, marks, groups, 2, range(3, longest + 1), least)
    counts = texts.mapInArrow(partial(_counted, marks=marks, groups=groups, longest=longest), "lang string, size int, phrase string, n bigint")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of two words and more that occur ``least``
    times and aren't merely a part of a longer one.

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its two parts at the weakest cut, ``n``
    counts the language's words. The score is the whole part of 1000 a n / (l r): a thousand times
    how much more often the parts meet than by chance. Equal cuts are settled by the shorter first
    part. A phrase goes if a longer one that contains it is as frequent. An empty table has none.
    """
    folder = run_dir(docs.sparkSession, "phrases")
    frequent_phrases(docs, least, longest).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    words = counts.where("size = 0").select("lang", F.col("n").alias("all_words"))
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    part = lambda name, count: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    both = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(F.broadcast(words), "lang")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = both.withColumn("top", exact("a") * exact("all_words") * 1000).withColumn("score", F.expr("top div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "all_words")).alias("cut"))

    longer = phrases.where("size > 2").select("lang", "a", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    whole = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(whole, ["lang", "phrase"], "left").where("longer is null or longer < cut.a")
    return kept.select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.all_words").alias("n"), "cut.score")


def best(found: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language, with their rank from 1.

    They are ordered by score, then frequency, both falling, then by the phrase's UTF-8 bytes. Each
    language is ranked in random shares first, so that no task sorts all of its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    ahead = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return best(collocations(samples.table(spark, root, "documents")))
