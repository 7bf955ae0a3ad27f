"""Finding benchmark passages in a corpus with a positional inverted index.

The index is split by document: each task stores, for the terms that the benchmark uses, the
positions at which its documents have them. A phrase is looked up from its rarest term there:
that term's positions, less its place in the phrase, are the possible starts, and each
further term's list keeps those starts at which it has its own place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import samples
from .text import by_block, words

WINDOW_WORDS = 10
ITEM_BLOCK_BYTES = 16 << 20  # benchmark text that is sent to the executors at once
_INDEX_BYTES = 16 << 20  # text of one index


@dataclass
class Phrases:
    """Windows of benchmark items as places in ``terms``, the sorted word hashes in use."""

    terms: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def phrases(item_ids: pa.Array, texts: pa.Array, size: int = WINDOW_WORDS) -> Phrases:
    """All runs of ``size`` words of each text; a shorter text that has words is one phrase."""
    hashes, limits = words(texts)
    counts = np.diff(limits)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    items = np.repeat(np.arange(len(texts)), kept)
    starts = limits[items] + np.arange(len(items)) - np.repeat(np.cumsum(kept) - kept, kept)
    lengths = np.minimum(size, counts[items])
    terms, place = np.unique(hashes, return_inverse=True)
    at = starts[:, None] + np.arange(size)
    windows = np.where(np.arange(size) < lengths[:, None], np.append(place, 0)[np.minimum(at, len(place))], -1)
    return Phrases(terms, windows, lengths, items, item_ids)


def _matches(wanted: Phrases, hashes: np.ndarray, limits: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, word position) of each match in the documents that ``limits`` delimit."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(wanted.terms) or not len(hashes):
        return none
    # A gap after each document keeps a phrase from matching across two of them.
    gap = wanted.windows.shape[1] + slack
    place = np.arange(len(hashes)) + gap * (1 + np.repeat(np.arange(len(limits) - 1), np.diff(limits)))
    span = np.int64(place[-1] + 2 * gap)
    term = np.minimum(np.searchsorted(wanted.terms, hashes), len(wanted.terms) - 1)
    known = wanted.terms[term] == hashes
    postings = np.sort(term[known] * span + place[known])
    counts = np.bincount(term[known], minlength=len(wanted.terms))
    firsts = np.concatenate(([0], np.cumsum(counts)))

    frequency = np.where(wanted.windows >= 0, counts[wanted.windows], np.iinfo(np.int64).max)
    alive = np.flatnonzero(frequency.min(axis=1) > 0)
    if not len(alive):
        return none
    order = np.argsort(frequency[alive], axis=1, kind="stable")
    rarest = wanted.windows[alive, order[:, 0]]
    repeats = counts[rarest]
    row = np.repeat(np.arange(len(alive)), repeats)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    starts = postings[firsts[rarest][row] + nth] - rarest[row] * span - order[row, 0]
    for rank in range(1, wanted.windows.shape[1]):
        offset = order[row, rank]
        other = wanted.windows[alive[row], offset]
        least = other * span + starts + offset - slack
        found = postings[np.minimum(np.searchsorted(postings, least), len(postings) - 1)]
        fits = (other < 0) | ((found >= least) & (found <= least + 2 * slack))
        row, starts = row[fits], starts[fits]
    owners = np.searchsorted(limits[1:] + gap * np.arange(1, len(limits)), np.maximum(starts, gap), side="right")
    return alive[row], starts - gap * (1 + owners)


def _spans(wanted: Phrases, texts: pa.Array, slack: int) -> pa.Array:
    """Each document's number of words, and its matches merged to passages by item."""
    hashes, limits = words(texts)
    window, start = _matches(wanted, hashes, limits, slack)
    owner = np.searchsorted(limits, np.clip(start, 0, max(len(hashes) - 1, 0)), side="right") - 1
    end = np.minimum(start + wanted.lengths[window], limits[owner + 1]) if len(start) else start
    start = np.maximum(start, limits[owner]) if len(start) else start
    item = wanted.items[window]
    order = np.lexsort((start, item, owner))
    owner, item, start, end = owner[order], item[order], start[order], end[order]
    if len(owner):
        new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])))
        heads = np.flatnonzero(new)
        owner, item, start, end = owner[heads], item[heads], start[heads], np.maximum.reduceat(end, heads)
    passages = pa.StructArray.from_arrays(
        [wanted.item_ids.take(pa.array(item)), pa.array(start - limits[owner], pa.int32()), pa.array(end - limits[owner], pa.int32())],
        ["item_id", "start", "end"],
    )
    bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays([pa.array(np.diff(limits), pa.int64()), pa.ListArray.from_arrays(bounds, passages)], ["n_words", "passages"])


def _item_blocks(items: DataFrame) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size; its caller holds all of them in the driver's memory."""
    ids, texts, size = [], [], 0
    kind = pa.int64() if items.schema["item_id"].dataType.typeName() in ("long", "integer", "short", "byte") else pa.string()
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row[0] if kind == pa.int64() or row[0] is None else str(row[0]))
        texts.append(row[1])
        size += len(row[1])
        if size >= ITEM_BLOCK_BYTES:
            yield phrases(pa.array(ids, kind), pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield phrases(pa.array(ids, kind), pa.array(texts, pa.string()))


def find_passages(docs: DataFrame, items: DataFrame, slack: int = 0) -> DataFrame:
    """``docs`` with n_words and passages: the runs of words that come from benchmark items.

    A passage (item_id, start, end; word positions, end excluded) is a run of overlapping
    matches of the item's ten-word windows; an item of fewer words is one window. With
    ``slack`` over 0 every word of a window may lie that many places off its own (proximity
    matches). Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as
    a-z. Null and empty texts have no words. Items that repeat are reported each; rows of
    ``docs`` that repeat stay. Columns of the same names are replaced; all others stay.

    Documents are neither shuffled nor joined. The benchmark is searched in blocks of bounded
    size, each over all documents.
    """
    kind = "bigint" if items.schema["item_id"].dataType.typeName() in ("long", "integer", "short", "byte") else "string"
    passage = f"array<struct<item_id:{kind},start:int,end:int>>"

    def search(wanted: Phrases):
        def over(texts: pa.Array) -> pa.Array:
            part = lambda block: _spans(wanted, block, slack)
            struct = pa.struct([("item_id", wanted.item_ids.type), ("start", pa.int32()), ("end", pa.int32())])
            return by_block(texts, part, pa.struct([("n_words", pa.int64()), ("passages", pa.list_(struct))]), _INDEX_BYTES)

        return F.arrow_udf(over, f"struct<n_words:bigint,passages:{passage}>")

    blocks = list(_item_blocks(items)) or [phrases(pa.array([], pa.int64() if kind == "bigint" else pa.string()), pa.array([], pa.string()))]
    found = [f"__found{n}" for n in range(len(blocks))]
    out = docs.withColumns({name: search(block)("text") for name, block in zip(found, blocks)})
    passages = F.concat(*[F.col(f"{name}.passages") for name in found])
    return out.withColumns({"n_words": F.col("__found0.n_words"), "passages": passages}).drop(*found)


def covered_words(passages: F.Column) -> F.Column:
    """How many word positions lie inside at least one passage."""
    ordered = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].cast("long").alias("start"), p["end"].cast("long").alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach"))

    def add(sofar, p):
        new = F.greatest(F.lit(0).cast("long"), p["end"] - F.greatest(p["start"], sofar["reach"]))
        return F.struct((sofar["total"] + new).alias("total"), F.greatest(sofar["reach"], p["end"]).alias("reach"))

    return F.aggregate(ordered, none, add, lambda sofar: sofar["total"])


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    docs, items = samples.table(spark, root, "documents"), samples.table(spark, root, "benchmark")
    found = find_passages(docs.select("doc_id", "text"), items)
    ids = F.array_sort(F.array_distinct(F.transform(F.filter("passages", lambda p: p["item_id"].isNotNull()), lambda p: p["item_id"].cast("string"))))
    hit = covered_words(F.col("passages"))
    counted = found.select("doc_id", "n_words", hit.alias("n_hit"), ids.alias("ids"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
