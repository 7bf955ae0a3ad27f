import os
import random
import struct
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wastelytics.llm import sentence_pieces as sp


def field(number, kind, payload):
    key = bytes([number << 3 | kind])
    return key + (bytes([len(payload)]) + payload if kind == 2 else payload)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """A hand-written unigram model (no training): pieces over a, b, c and the space mark."""
    random.seed(2)
    parts = ["<unk>", "<s>", "</s>", "▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "aab", "cabca", "bb"]
    out = b""
    for n, piece in enumerate(parts):
        kind = 2 if n == 0 else 3 if n < 3 else 1
        body = field(1, 2, piece.encode()) + field(2, 5, struct.pack("<f", 0 if n < 3 else -random.uniform(1, 6))) + field(3, 0, bytes([kind]))
        out += field(1, 2, body)
    out += field(2, 2, field(3, 0, bytes([1]))) + field(3, 2, field(1, 2, b"identity") + field(3, 0, b"\x01") + field(4, 0, b"\x00") + field(5, 0, b"\x01"))
    path = tmp_path_factory.mktemp("model") / "tiny.model"
    path.write_bytes(out)
    return str(path)


def test_unigram_ids_equal_the_library(unigram):
    pieces = sp.load_pieces(unigram)
    random.seed(5)
    for size in [0, 1, 2, 5, 30, 400]:
        for _ in range(20):
            text = "".join(random.choice("aaabbcc x") for _ in range(size))
            assert sp.encode(text, pieces) == pieces.model.encode(text)


def test_odd_documents_come_back(odd_docs, no_docs):
    model = sp.default_model()
    rows = sp.decode_texts(sp.encode_texts(odd_docs, model), model).collect()
    assert len(rows) == odd_docs.count() and all(r["decoded"] == (r["text"] or "") for r in rows)
    assert sp.encode_texts(no_docs, model).count() == 0


def test_search_keeps_a_bounded_window():
    pieces = sp.load_pieces(sp.default_model())
    text = "internationalisation" * 2000
    steps = sp.viterbi(text, pieces)
    first = next(steps)
    assert text.startswith(first) and len(steps.gi_frame.f_locals["last"]) < 20 * pieces.longest
    assert first + "".join(steps) == text


def test_joined_texts_equal_the_library():
    """Random ids (made up here) hold control pieces, broken characters and leading spaces."""
    pieces = sp.load_pieces(sp.default_model())
    random.seed(7)
    rows = [[random.randrange(top) for _ in range(size)] for top in (3, 300, 32000) for size in (0, 1, 2, 9, 50) for _ in range(20)]
    rows += [pieces.model.encode(t) for t in ("  two  spaces ", "é ▁ 漢字 🙂", " ", "\n\t x")]
    assert sp._decode_all(pa.array([*rows, None], pa.list_(pa.int32())), pieces) == [*map(pieces.model.decode, rows), None]


def test_words_apart_give_the_ids_of_whole_texts(odd_docs):
    pieces = sp.load_pieces(sp.default_model())
    assert pieces.words_apart
    texts = [r["text"] or "" for r in odd_docs.collect()] + ["It's 3.5 m² at.\nHe_x  (ab)--c 漢字🙂!! ", "x" * 100 + "1" * 100]
    for text in texts:
        assert sp.encode(text, pieces) == sp._ids(pieces.model.normalize(text), pieces)


def test_ids_of_a_merged_model_equal_the_library(odd_docs):
    """Whole sample documents, and random texts (made up here) full of equal letters and pairs."""
    pieces = sp.load_pieces(sp.default_model())
    assert pieces.by_merges
    random.seed(11)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    texts = [text or "" for text in pq.read_table(folder, columns=["text"])["text"].to_pylist()] + [r["text"] or "" for r in odd_docs.collect()]
    texts += ["".join(random.choice(letters) for _ in range(size)) for letters in ("a", "ab", "aeinrst ", "=-_ 01", "é漢🙂 x") for size in (1, 2, 3, 9, 60, 3000)]
    for text in texts:
        assert sp.encode(text, pieces) == pieces.model.encode(text)


def test_search_tries_few_pieces_for_a_character():
    pieces = sp.load_pieces(sp.default_model())
    tried = []

    class Counted(dict):
        def __missing__(self, pair):
            tried.append(pair)
            return neighbours[pair]

    neighbours, pieces = pieces.neighbours, replace(pieces)
    pieces.neighbours = Counted()
    text = "▁internationalisation▁counterrevolutionaries▁straightforwardness"
    assert "".join(sp.viterbi(text, pieces)) == text
    assert len(tried) < 2.2 * len(text)


def test_frequent_words_are_searched_once(monkeypatch):
    pieces = replace(sp.load_pieces(sp.default_model()))
    searched, search = [], sp._ids
    monkeypatch.setattr(sp, "_REMEMBERED", 8)
    monkeypatch.setattr(sp, "_ids", lambda word, pieces: searched.append(word) or search(word, pieces))
    text = " ".join(f"often {'x' * n}" for n in range(1, 25))
    assert sp.encode(text, pieces) == pieces.model.encode(text)
    assert searched.count("▁often") == 1
