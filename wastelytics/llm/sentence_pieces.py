"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The search finds the last piece of every prefix of a text, and keeps only as many positions as
the longest piece has characters. As soon as the paths from all of them agree on a boundary, the
pieces before it are final and are given out, so a text of any length needs the same memory.

Unigram models choose the last piece by likelihood. Models built by merges have no likelihoods.
There, a row of pieces is what the merges give if that holds for each two neighbours alone, so
the last piece is the one that stands beside the piece before it.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import samples
from .text import by_block

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0  # how much worse than the worst piece a character without a piece is
_REMEMBERED = 600_000  # words, and pairs of pieces
_DECODED_ROWS = 100  # at a time
# Letters, or other characters, with the spaces before them.
_WORD = regex.compile(rf"{SPACE}*(?:\p{{L}}+|[^\p{{L}}{SPACE}]+)|{SPACE}+")


@dataclass
class Pieces:
    """A model's pieces.

    ``scores`` holds score and id of each piece. ``by_merges`` says that the scores are the order
    of merges, not log probabilities. ``bytes_`` are the ids of its byte pieces.
    ``written`` is what each id stands for in a text; null if that depends on its neighbours.
    """

    model: sentencepiece.SentencePieceProcessor
    scores: dict[str, tuple[float, int]]
    by_merges: bool
    bytes_: list[int]
    longest: int
    unknown: float
    words_apart: bool
    written: pa.Array
    remembered: _Words = field(init=False)
    neighbours: _Neighbours = field(init=False)

    def __post_init__(self):
        self.remembered, self.neighbours = _Words(self), _Neighbours(self)


class _Remembered(dict):
    """What was found of late. Frequent keys stay: one in ``older`` is taken over when it is asked for."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces, self.older = pieces, {}

    def keep(self, key, found) -> None:
        if len(self) >= _REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[key] = found


class _Words(_Remembered):
    """The packed ids of words, each searched when it is first asked for."""

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or array("i", _ids(word, self.pieces)).tobytes()
        if len(word) <= 2 * self.pieces.longest:
            self.keep(word, ids)
        return ids


class _Neighbours(_Remembered):
    """Whether the merges leave two pieces as they are when one follows the other."""

    def __missing__(self, pair: tuple[str, str]) -> bool:
        found = self.older.get(pair)
        if found is None:
            found = merged("".join(pair), self.pieces) == [piece for piece in pair if piece]
        self.keep(pair, found)
        return found


@cache
def load_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece model file.

    Unigram models hold log probabilities, models built by merges the negative rank of each piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): (model.get_score(i), i) for i in plain}
    by_merges = len(plain) > 1 and all(score <= 0 and score == int(score) for score, _ in scores.values())
    bytes_ = [i for i in range(model.vocab_size()) if model.is_byte(i)]
    apart = all(len(_WORD.findall(piece)) == 1 for piece in scores)
    unknown = min((s for s, _ in scores.values()), default=0.0) - _UNKNOWN_PENALTY
    written: list[bytes | None] = [None] * model.vocab_size()
    for piece, (_, i) in scores.items():
        written[i] = piece.replace(SPACE, " ").encode()
    for i in bytes_:
        written[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])  # <0x41>
    return Pieces(model, scores, by_merges, bytes_, max(map(len, scores), default=1), unknown, apart, pa.array(written, pa.binary()))


def merged(text: str, pieces: Pieces) -> list[str]:
    """The pieces of a short text by merging: the best-ranked pair first, the leftmost of equals."""
    parts, scores, none = list(text), pieces.scores, (-math.inf, -1)
    ranks = [scores.get(pair, none)[0] for pair in map(str.__add__, parts, parts[1:])]  # of each part with the next
    while ranks and (best := max(ranks)) > -math.inf:
        at = ranks.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del ranks[at]
        for changed in range(max(at - 1, 0), min(at + 1, len(ranks))):
            ranks[changed] = scores.get(parts[changed] + parts[changed + 1], none)[0]
    return parts


def viterbi(text: str, pieces: Pieces) -> Iterator[str]:
    """The pieces of a normalised text; equally likely paths go to the longer last piece.

    A character that no piece covers is a piece of its own. A piece ends at most ``longest``
    positions after its start, so only the paths to that many positions survive.
    """
    scores, neighbours, longest, by_merges = pieces.scores, pieces.neighbours, pieces.longest, pieces.by_merges
    best, last, done = {0: 0.0}, {0: ""}, 0  # score and last piece of each prefix, by its length
    for end in range(1, len(text) + 1):
        first = end - longest if end > longest else 0
        if by_merges:
            # Exactly one piece fits: mostly the one before with this character added, or else a short one.
            piece = last[end - 1] + text[end - 1]
            if not (piece in scores and neighbours[last[end - len(piece)], piece]):
                for start in range(end - 1, first - 1, -1):
                    piece = text[start:end]
                    if (piece in scores or start == end - 1) and neighbours[last[start], piece]:
                        break
            last[end] = piece
        else:
            for start in range(first, end):
                piece = text[start:end]
                if piece in scores or start == end - 1:
                    score = best[start] + (scores[piece][0] if piece in scores else pieces.unknown)
                    if score > best.get(end, -math.inf):
                        best[end], last[end] = score, piece
        if end - done >= 3 * longest:
            # Walk all surviving paths back until they meet.
            alive = set(range(end - longest + 1, end + 1))
            while len(alive) > 1:
                at = max(alive)
                alive.remove(at)
                alive.add(at - len(last[at]))
            common = alive.pop()
            yield from _path(last, done, common)
            kept = range(min(common, end - longest + 1), end + 1)
            best, last, done = {at: best.get(at) for at in kept}, {at: last[at] for at in kept}, common
    yield from _path(last, done, len(text))


def _path(last: dict[int, str], start: int, end: int) -> list[str]:
    out = []
    while end > start:
        out.append(last[end])
        end -= len(last[end])
    return out[::-1]


def _ids(text: str, pieces: Pieces) -> list[int]:
    """Ids of a normalised text; runs of unknown characters are bytes, or one unknown id."""
    out, unknown = [], pieces.model.unk_id()
    for piece in viterbi(text, pieces):
        if piece in pieces.scores:
            out.append(pieces.scores[piece][1])
        elif pieces.bytes_:
            out += [pieces.bytes_[b] for b in piece.encode()]
        elif not out or out[-1] != unknown:
            out.append(unknown)
    return out


def _packed_ids(text: str | None, pieces: Pieces) -> bytes:
    """Ids of a text as 32-bit integers, normalised as the model says.

    If no piece reaches from one word into the next, or from letters into other characters, all
    paths meet there; each distinct word is then searched once and remembered.
    """
    normal = pieces.model.normalize(text or "")
    if not pieces.words_apart or not pieces.bytes_:
        return array("i", _ids(normal, pieces)).tobytes()
    return b"".join(map(pieces.remembered.__getitem__, _WORD.findall(normal)))


def encode(text: str | None, pieces: Pieces) -> list[int]:
    """Ids of a text."""
    return array("i", _packed_ids(text, pieces)).tolist()


def _encode_all(texts: pa.Array, pieces: Pieces) -> pa.Array:
    packed = [_packed_ids(text, pieces) for text in texts.to_pylist()]
    limits = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(limits), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of ids; the space that the model puts before a text is taken off again."""
    return pieces.model.decode(ids)


def _decode_all(ids: pa.Array, pieces: Pieces) -> list[str | None]:
    """The text of each row, joined from what its ids stand for where that is plain."""
    limits = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))).astype(np.int32)
    parts = pa.ListArray.from_arrays(pa.array(limits), pieces.written.take(ids.flatten()))
    prefix = pieces.model.normalize("a").startswith(SPACE)
    out = []
    for row, text in enumerate(pc.binary_join(parts, b"").to_pylist()):
        try:
            plain = None if text is None else text.decode()
        except UnicodeDecodeError:  # byte pieces that are no character
            plain = None
        if not ids[row].is_valid:
            out.append(None)
        elif plain is None:
            out.append(decode(ids[row].as_py(), pieces))
        else:
            out.append(plain.removeprefix(" ") if prefix else plain)
    return out


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ids, the SentencePiece ids of each whole text.

    ``model`` is a model file that all executors can read. Null and empty texts have no ids.
    Columns of the same name are replaced; all others stay.
    """

    def ids(texts: pa.Array) -> pa.Array:
        pieces = load_pieces(model)
        return by_block(texts, lambda part: _encode_all(part, pieces), pa.list_(pa.int32()))

    return docs.withColumn("ids", F.arrow_udf(ids, "array<int>")("text"))


def decode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with decoded, the text of each row's ids; null ids give null."""

    def texts(ids: pa.Array) -> pa.Array:
        pieces = load_pieces(model)
        return pa.array([text for at in range(0, len(ids), _DECODED_ROWS) for text in _decode_all(ids.slice(at, _DECODED_ROWS), pieces)], pa.string())

    return docs.withColumn("decoded", F.arrow_udf(texts, "string")("ids"))


def default_model() -> str:
    """piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives back its text."""
    docs = samples.table(spark, root, "documents").select("doc_id", "text")
    found = decode_texts(encode_texts(docs, default_model()), default_model())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", same.alias("round_trip"))
