import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wastelytics.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_random_access_to_packed_ids():
    ids = np.random.default_rng(1).choice([1, 255, 256, 70_000, 2**31], 5000)
    packed = token_files.pack(ids)
    assert len(packed) == 4
    places = np.array([4999, 0, 17, 17, 512, 511])
    assert (token_files.tokens_at(packed, places) == ids[places]).all()
    assert (token_files.tokens_at(packed, np.arange(5000)) == ids).all()


def test_round_trip_of_odd_documents(spark, odd_docs, no_docs, tokenizer, scratch):
    token_files.write_tokens(odd_docs.repartition(4), tokenizer, f"{scratch}/t")
    rows = token_files.read_documents(spark, f"{scratch}/t").orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer)
    ordered = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = [plain.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in ordered]
    assert [r["tokens"] for r in rows] == expected
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(x) for x in expected])[:-1].tolist()
    sums = token_files.token_sums(spark, f"{scratch}/t").orderBy("start").collect()
    assert [r["ids_crc32"] for r in sums] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in expected]
    flat = sum(expected, [])
    wanted = spark.createDataFrame([(0,), (len(flat) - 1,), (50,), (len(flat),), (None,)], "place bigint")
    found = {r["place"]: r["token"] for r in token_files.look_up(spark, f"{scratch}/t", wanted).collect()}
    assert found == {0: flat[0], len(flat) - 1: 2, 50: flat[50], len(flat): None, None: None}
    token_files.write_tokens(no_docs, tokenizer, f"{scratch}/none")
    assert token_files.token_sums(spark, f"{scratch}/none").count() == 0
