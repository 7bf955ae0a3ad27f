"""Near-duplicate documents from ProbMinHash signatures of weighted word shingles.

Every shingle of a text sends points at the rate of its weight (a Poisson process) to random
registers; a register keeps the shingle whose point arrived first. Two texts agree in a
register with the probability Jaccard similarity of their weighted shingles. Bands of
registers put texts into buckets. Each text is compared with two members of its buckets, which
links most copies; buckets that still hold several classes are then compared pair by pair. All
similarities are exact ones of the whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from ..session import run_dir
from . import samples
from .components import components
from .text import by_block, mix, shingles, unit_interval, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 5  # a pair of similarity 0.8 misses all bands once in 14,000 times

# Buckets are compared pair by pair in blocks of about this many bytes of text, and of so many texts.
BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 1000

_ELEMENT_BITS = np.uint64(42)


def _elements(texts: pa.Array) -> np.ndarray:
    """A number for each shingle of each text: the text's place, then 42 bits of the hash."""
    found, limits = shingles(*words(texts), SHINGLE_WORDS)
    owners = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(limits))
    return (owners << _ELEMENT_BITS) | (found >> (np.uint64(64) - _ELEMENT_BITS))


def signatures(texts: pa.Array) -> np.ndarray:
    """ProbMinHash registers (rows: texts) holding shingle hashes; 0 for texts without words.

    A shingle that occurs n times has weight 1 + ln n, so that repeated lines count, but not in
    proportion. An element stops as soon as its next point is later than all registers' first.
    """
    size = BANDS * BAND_ROWS
    elements, counts = np.unique(_elements(texts), return_counts=True)
    owners, weights = (elements >> _ELEMENT_BITS).astype(np.int64), 1 + np.log(counts)
    first, held = np.full(len(texts) * size, np.inf), np.zeros(len(texts) * size, np.uint64)
    seeds = mix(elements & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)))
    arrived, worst = np.zeros(len(elements)), np.full(len(texts), np.inf)
    active, turn = np.arange(len(elements)), 0
    while len(active):
        turn += 1
        drawn = mix(seeds[active] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        arrived[active] -= np.log(unit_interval(drawn)) / weights[active]
        early = arrived[active] < worst[owners[active]]
        active, drawn = active[early], drawn[early]
        slots = owners[active] * size + ((drawn & np.uint64(0x7FF)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, slots, arrived[active])
        won = first[slots] == arrived[active]
        held[slots[won]] = seeds[active[won]]
        still = np.unique(owners[active]) if turn > 4 else np.arange(len(texts))
        worst[still] = first.reshape(-1, size)[still].max(axis=1)
    return held.reshape(-1, size)


def _bands(texts: pa.Array) -> pa.Array:
    """One hash per band of each text; none for texts without words."""
    registers = signatures(texts).reshape(len(texts), BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS)).copy()
    for row in range(BAND_ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, row])
    some = registers.any(axis=(1, 2))
    limits = np.concatenate(([0], np.cumsum(np.where(some, BANDS, 0)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(limits), pa.array(out[some].ravel().view(np.int64)))


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact Jaccard similarity of the shingle sets of paired texts."""
    a, b = np.unique(_elements(left)), np.unique(_elements(right))
    count = lambda x: np.bincount((x >> _ELEMENT_BITS).astype(np.int64), minlength=len(left))
    shared = count(np.intersect1d(a, b, assume_unique=True))
    return shared / np.maximum(count(a) + count(b) - shared, 1)


@F.arrow_udf(ArrayType(LongType()))
def _bands_of(texts: pa.Array) -> pa.Array:
    return by_block(texts, _bands, pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    step = 500  # pairs at a time
    return pa.array(np.concatenate([similarities(left.slice(at, step), right.slice(at, step)) for at in range(0, len(left), step)] or [[]]), pa.float64())


def links_between(block: pa.Table) -> pa.Table:
    """(a, b) pairs of roots that similar texts of ``block`` (root, side, text) connect.

    Every two texts of different roots are compared, unless an earlier link already connects
    them; if the block has two sides, only texts of different sides are. Texts that share most with the
    others come first, so that an original connects its copies. A similar text lacks at most a
    fifth of a text's shingles: it is found by the rarest of them, one more than that.
    """
    roots, sides = block["root"].to_numpy().copy(), block["side"].to_numpy()
    elements = np.unique(_elements(block["text"].combine_chunks()))
    owners = (elements >> _ELEMENT_BITS).astype(np.int64)
    _, ids, holders = np.unique(elements & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)), return_inverse=True, return_counts=True)
    sizes = np.bincount(owners, minlength=len(roots))
    starts, id_starts = np.cumsum(sizes) - sizes, np.cumsum(holders) - holders
    by_id = owners[np.argsort(ids, kind="stable")]
    waiting, marked, links = sizes > 0, np.zeros(len(holders), bool), []
    two_sided = len(np.unique(sides)) > 1
    for n in np.argsort(-np.bincount(owners, holders[ids], len(roots)) / np.maximum(sizes, 1)):
        waiting[n] = False
        others = waiting & (roots != roots[n]) & (np.minimum(sizes, sizes[n]) / np.maximum(sizes, max(sizes[n], 1)) >= SIMILARITY)
        if two_sided:
            others &= sides != sides[n]
        if not others.any():
            continue
        own = ids[starts[n] : starts[n] + sizes[n]]
        rare = own[np.argsort(holders[own])][: len(own) - int(SIMILARITY * len(own)) + 1]
        sharing = np.zeros(len(roots), bool)
        sharing[np.concatenate([by_id[id_starts[r] : id_starts[r] + holders[r]] for r in rare])] = True
        found = np.flatnonzero(sharing & others)
        if not len(found):
            continue
        marked[own] = True
        ends = np.cumsum(sizes[found])
        places = np.repeat(starts[found] - ends + sizes[found], sizes[found]) + np.arange(ends[-1])
        shared = np.add.reduceat(marked[ids[places]].astype(np.int64), ends - sizes[found])
        marked[own] = False
        near = np.unique(roots[found[shared / (sizes[found] + sizes[n] - shared) >= SIMILARITY]])
        links += [(root, roots[n]) for root in near]
        roots[np.isin(roots, near)] = roots[n]
    return pa.table(np.array(links, np.int64).reshape(-1, 2).T.tolist(), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _open_links(shared: DataFrame, rooted: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the roots of texts that share a bucket and aren't compared yet.

    ``shared`` has (band, node, bytes, low, hub), ``rooted`` (node, root). A bucket's texts are dealt
    into blocks, and every two blocks meet in one group, so no task holds a whole large bucket.
    """
    left = shared.where("node <> low and node <> hub").join(rooted, "node", "left").select("band", "node", "bytes", F.coalesce("root", "node").alias("root"))
    count = F.ceil(F.greatest(F.sum("bytes") / BLOCK_BYTES, F.count("*") / BLOCK_TEXTS)).cast("int")
    several = left.groupBy("band").agg(count.alias("blocks"), F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    dealt = left.join(several.select("band", "blocks"), "band").withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("node", "root", "side", "band", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"))
    return dealt.join(texts, "node").groupBy("band", "one", "two").applyInArrow(links_between, "a bigint, b bigint")


def classes(docs: DataFrame) -> DataFrame:
    """``docs`` (at least doc_id and text) with class_id, the least doc_id of its class, and is_first.

    Texts are linked if they are equal or their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a class is a connected component of these links. Exactly one row
    of each class has is_first, also if rows or ids repeat. Texts of under five words are one
    shingle. Null texts and texts without words only equal their exact copies; null is a class
    of its own for each row. Columns of the same names are replaced; all others stay.

    Equal texts are one node, however many there are. In each bucket all nodes are compared with
    the first one and with the hub, the one that shares buckets with most others. Any two nodes of
    a bucket that this leaves in different classes are then compared as well. That work grows with the
    square of a bucket only where its texts resemble each other without being near copies.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    inner = docs.drop("class_id", "is_first").withColumns({"__row": F.monotonically_increasing_id(), "__bands": _bands_of("text")})
    inner = inner.withColumns({"__key": F.coalesce(F.md5("text"), F.concat(F.lit("row "), "__row")), "__bytes": F.octet_length("text")})
    inner.write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    nodes = signed.groupBy("__key").agg(F.min("__row").alias("node"), F.max("__bytes").alias("bytes"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    banded = signed.select(F.col("__row").alias("node"), "__bands").join(nodes.select("node", "bytes"), "node")
    banded = banded.select("node", "bytes", F.explode("__bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("size")).where("size > 1")
    banded.join(buckets, "band").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    company = shared.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = shared.join(company, "node").groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("hub"))
    shared.join(hubs, "band").select("band", "node", "bytes", "low", "hub").write.parquet(f"{folder}/compared")
    shared = spark.read.parquet(f"{folder}/compared")

    near = shared.select("node", F.explode(F.array("low", "hub")).alias("end")).where("node <> end")
    pairs = near.select(F.greatest("node", "end").alias("a"), F.least("node", "end").alias("b")).distinct()
    texts = signed.select("__row", "text")
    left = pairs.join(texts.select(F.col("__row").alias("a"), F.col("text").alias("left")), "a")
    both = left.join(texts.select(F.col("__row").alias("b"), F.col("text").alias("right")), "b")
    links = both.select("a", "b", _similarity("left", "right").alias("similarity")).where(F.col("similarity") >= SIMILARITY)

    linked = components(links)
    joined = components(_open_links(shared, linked, texts.withColumnRenamed("__row", "node"))).select(F.col("node").alias("root"), F.col("root").alias("joined"))
    rooted = nodes.join(linked, "node", "left").select("__key", F.coalesce("root", "node").alias("root"))
    rooted = rooted.join(joined, "root", "left").select("__key", F.coalesce("joined", "root").alias("__class"))
    placed = signed.select("__row", "__key", "doc_id").join(rooted, "__key")
    firsts = placed.groupBy("__class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "__row")).alias("__first"))
    decided = placed.join(firsts, "__class").select("__row", F.col("__first.doc_id").alias("class_id"), (F.col("__row") == F.col("__first.__row")).alias("is_first"))
    return signed.drop("__key", "__bands", "__bytes").join(decided, "__row").drop("__row")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return classes(samples.table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "class_id", "is_first")
