import re

from wastelytics.llm import decontamination, samples

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain(texts, items):
    """For each text: covered word positions and matching items, by trying every place."""
    windows = {}
    for item, text in items:
        words = WORD.findall(lowered(text))
        for at in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = WORD.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= own
        out.append((len(words), len(hit), len(found)))
    return out


def check(spark, docs, items):
    found = decontamination.find_passages(docs, items)
    rows = found.select("text", "n_words", decontamination.covered_words(found["passages"]).alias("hit"), "passages").collect()
    expected = plain([r["text"] for r in rows], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert [(r["n_words"], r["hit"], len({p["item_id"] for p in r["passages"]})) for r in rows] == expected
    return expected


def test_passages_of_sample_documents(spark, sf001):
    expected = check(spark, samples.table(spark, sf001, "documents"), samples.table(spark, sf001, "benchmark"))
    assert sum(hit > 0 for _, hit, _ in expected) > 5


def test_odd_documents_and_items(spark, odd_docs, no_docs, monkeypatch):
    items = [(1, "quick brown fox jumps over the lazy dog near the quiet"), (2, "ONE-two"), (3, None), (4, "..."), (5, "lazy dog"), (6, "lazy dog"), (7, "ß vu")]
    items = spark.createDataFrame(items, "item_id int, text string")
    expected = check(spark, odd_docs, items)
    assert (14 + 1, 11, 3) in expected
    assert decontamination.find_passages(no_docs, items).count() == 0
    assert check(spark, odd_docs, items.limit(0))
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 10)  # several blocks of items
    assert check(spark, odd_docs, items) == expected


def test_proximity_matches_allow_moved_words(spark):
    docs = spark.createDataFrame([(1, "x alpha beta new gamma y"), (2, "alpha beta"), (3, "gamma one two three alpha beta")], "doc_id int, text string")
    items = spark.createDataFrame([("i", "alpha beta gamma")], "item_id string, text string")
    near = decontamination.find_passages(docs, items, slack=1).orderBy("doc_id").collect()
    assert [len(r["passages"]) for r in near] == [1, 0, 0]
    assert all(not r["passages"] for r in decontamination.find_passages(docs, items).collect())
