"""Token ids in directly addressable files.

An id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id; a bitmap tells
which ids go on, and the next level holds those ids' next chunks, and so forth. A directory of
the bitmap's counts leads from an id's place in one level to its place in the next, so any
token is read without decoding its neighbours.

A file's rows are segments of whole documents in ascending doc_id order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_dir
from . import samples
from .text import blocks, runs, utf8

END_ID = 2
_DIRECTORY_BITS = 512  # one stored count for so many bits of a bitmap
_REMEMBERED_WORDS = 2_000_000
_NO_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_LEVELS = "array<struct<chunks:binary,more:binary,counts:binary>>"
_SEGMENT = f"part int, place int, first bigint, doc_ids array<string>, ends array<bigint>, levels {_LEVELS}"


def pack(ids: np.ndarray) -> list[dict]:
    """The levels of an array of ids."""
    levels, left = [], ids.astype(np.uint32)
    while True:
        more = left > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.concatenate(([0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), _DIRECTORY_BITS), dtype=np.uint32)))) if len(more) else np.zeros(1)
        levels.append({"chunks": (left & 255).astype(np.uint8).tobytes(), "more": bits.tobytes(), "counts": counts.astype("<u4").tobytes()})
        left = left[more] >> 8
        if not len(left):
            return levels


def tokens_at(levels: list[dict], places: np.ndarray) -> np.ndarray:
    """The ids at any ``places`` of a packed array."""
    out, rows, at = np.zeros(len(places), np.uint32), np.arange(len(places)), np.asarray(places, np.int64)
    for depth, level in enumerate(levels):
        chunks, more = np.frombuffer(level["chunks"], np.uint8), np.frombuffer(level["more"], np.uint8)
        out[rows] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
        on = (more[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        rows, at = rows[on], at[on]
        if not len(at):
            break
        at = np.frombuffer(level["counts"], "<u4")[at // _DIRECTORY_BITS] + _bits_before(more, at)
    return out


def _bits_before(more: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bits are set between a place's directory entry and the place itself."""
    words = np.concatenate((more, np.zeros(-len(more) % 8, np.uint8))).view("<u8")
    word, out = at // 64, np.bitwise_count(words[at // 64] & ((np.uint64(1) << (at % 64).astype(np.uint64)) - np.uint64(1))).astype(np.int64)
    for back in range(1, _DIRECTORY_BITS // 64):
        inside = word % (_DIRECTORY_BITS // 64) >= back
        out += np.where(inside, np.bitwise_count(words[np.maximum(word - back, 0)]), 0)
    return out


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _encode_words(path: str, words: list[str]) -> list[np.ndarray]:
    """The ids of each word.

    Many words go through the tokenizer as one text, divided by a special token, which is
    several times faster than one by one. If a word holds that token's text, each goes alone.
    """
    tokenizer, out = _tokenizer(path), []
    special = next(((n, t.content) for n, t in tokenizer.get_added_tokens_decoder().items() if t.special), None)
    for at in range(0, len(words), 500):
        some = words[at : at + 500]
        if special is None or any(special[1] in word for word in some):
            out += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        else:
            ids = np.array(tokenizer.encode_batch_fast([f" {special[1]} ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == special[0])
            out += [ids[a:b] for a, b in zip(np.append(0, ends + 1).tolist(), np.append(ends, len(ids)).tolist())]
    return out


class _Known:
    """The ids of words met so far, by the words' 64-bit hashes, up to a fixed number of words."""

    def __init__(self, path: str):
        self.path, self.hashes = path, np.zeros(0, np.uint64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, hashes: np.ndarray, words: list[str]) -> None:
        """``hashes`` are sorted and none of them is known."""
        if len(self.hashes) > _REMEMBERED_WORDS:
            self.__init__(self.path)
        ids = _encode_words(self.path, words)
        sizes = np.array([len(x) for x in ids], np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.hashes = np.insert(self.sizes, at, sizes), np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, *ids])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)


_known = cache(_Known)  # a worker process keeps it from task to task


def encode(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids, each text followed by the end id, and the limits of the texts.

    The tokenizer has no tokens across white space, so each distinct word is encoded once.
    """
    raw, limits = utf8(texts)
    hashes, starts, lengths, rows = runs(raw, limits, _NO_SPACE[raw])
    distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    known = _known(path)
    for _ in range(2):  # adding words may first have dropped all others
        at, there = known.places(distinct)
        new, data = first[~there], raw.tobytes() if not there.all() else b""
        if len(new):
            known.add(distinct[~there], [data[s : s + n].decode() for s, n in zip(starts[new].tolist(), lengths[new].tolist())])
    at, _ = known.places(distinct)
    sizes = known.sizes[at][word] if len(word) else np.zeros(0, np.int64)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    source = np.repeat((known.starts[at][word] if len(word) else sizes) - ends[:-1], sizes) + np.arange(ends[-1])
    own = ends[rows] + np.arange(len(rows))
    out = np.full(own[-1], END_ID, np.uint32)
    out[np.arange(len(source)) + np.repeat(np.arange(len(texts)), np.diff(ends[rows]))] = known.ids[source]
    return out, own


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode the texts of ``docs`` (doc_id, text) into a new folder of token files.

    ``tokenizer`` is a file of the tokenizers library that all executors can read. Documents are
    sorted by doc_id (null first), then text; a null text is an empty one and has the end id
    only. A segment holds about 4 MB of text, or one longer document.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            at = 0
            for texts in blocks(batch["text"]):
                ids, limits = encode(tokenizer, texts)
                row = {"part": part, "place": place, "first": first, "doc_ids": batch["doc_id"].slice(at, len(texts)).to_pylist(), "ends": limits[1:], "levels": pack(ids)}
                yield pa.RecordBatch.from_pylist([row], schema=_arrow_schema())
                place, first, at = place + 1, first + len(ids), at + len(texts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(segments, _SEGMENT).write.parquet(path)


def _arrow_schema() -> pa.Schema:
    level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())])
    return pa.schema([("part", pa.int32()), ("place", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.string())), ("ends", pa.list_(pa.int64())), ("levels", pa.list_(level))])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a folder of token files, with start, the number of ids before each.

    Each file holds one range of documents, so the totals of the files are enough to number
    all ids: one row per file.
    """
    segments = spark.read.parquet(path)
    totals = segments.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return segments.join(F.broadcast(totals.select("part", before.alias("before"))), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id as text, start, tokens) of every document of a folder of token files."""
    kind = "doc_id string, start bigint, tokens array<bigint>"

    def documents(batches):
        for start, doc_ids, limits, ids in _decoded(batches):
            values = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + limits[:-1]), values], ["doc_id", "start", "tokens"])

    return read_segments(spark, path).select("start", "doc_ids", "ends", "levels").mapInArrow(documents, kind)


def token_sums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id as text, start, n_tokens, ids_crc32) of every document of a folder of token files."""
    kind = "doc_id string, start bigint, n_tokens bigint, ids_crc32 bigint"

    def sums(batches):
        for start, doc_ids, limits, ids in _decoded(batches):
            raw = ids.astype("<u4")
            crc = [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(limits[:-1], limits[1:])]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + limits[:-1]), pa.array(np.diff(limits)), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_segments(spark, path).select("start", "doc_ids", "ends", "levels").mapInArrow(sums, kind)


def _decoded(batches):
    """(start, doc_ids, limits, ids) of each segment."""
    for batch in batches:
        for n in range(batch.num_rows):
            limits = np.concatenate(([0], batch["ends"][n].values.to_numpy()))
            yield batch["start"][n].as_py(), batch["doc_ids"][n].values.cast(pa.string()), limits, tokens_at(batch["levels"][n].as_py(), np.arange(limits[-1]))


def look_up(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``wanted`` (place, counted over all ids of the folder) with token; null past the end."""
    index = read_segments(spark, path)
    last = F.col("start") + F.element_at("ends", -1)

    @F.arrow_udf("bigint")
    def token(levels: pa.Array, at: pa.Array) -> pa.Array:
        return pa.array([int(tokens_at(x.as_py(), np.array([i]))[0]) if i is not None else None for x, i in zip(levels, at.to_pylist())], pa.int64())

    ranges = index.select("start", last.alias("last"), "levels")
    found = wanted.join(ranges, (F.col("place") >= F.col("start")) & (F.col("place") < F.col("last")), "left")
    return found.withColumn("token", token("levels", F.col("place") - F.col("start"))).drop("start", "last", "levels")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all documents and return each one's place and checksum as read back.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    docs, path = samples.table(spark, root, "documents"), run_dir(spark, "tokens")
    write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return token_sums(spark, path).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
