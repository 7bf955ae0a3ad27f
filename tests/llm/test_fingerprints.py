import hashlib

from pyspark.sql import functions as F

from wastelytics.llm import fingerprints, samples

from .conftest import texts_of


def test_edited_copies_of_sample_documents(spark, sf001):
    docs = samples.table(spark, sf001, "documents").orderBy("doc_id").toPandas()
    rows = fingerprints.document_fingerprints(spark, sf001).orderBy("doc_id").toPandas()
    texts = docs["text"].fillna("").tolist()
    for n, text in enumerate(texts):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(n + 1) % len(texts)][:cut]
        assert rows["edited_sha256"][n] == hashlib.sha256(edited.encode()).hexdigest()
    long = rows["n_chars"] > 300
    assert rows["near_edited"][long].median() > 0.5 and rows["near_next"][long].median() < 0.05
    assert rows["fingerprint"].groupby(texts).nunique().max() == 1


def test_anchors_are_the_runs_with_their_least_word_at_an_edge(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away from the big bad wolf tonight"
    found = spark.createDataFrame([(text,)], "text string").select(
        fingerprints.anchors(F.col("text")).alias("a"), fingerprints._hashes(F.col("text")).alias("h"), fingerprints.anchors(F.concat(F.lit("so now "), "text")).alias("moved")
    ).first()
    words = found["h"]
    places = [n for n in range(len(words) - 3) if min(words[n : n + 4]) in (words[n], words[n + 3])]
    assert [a["place"] for a in found["a"]] == places
    assert {(a["anchor"], a["place"] + 2) for a in found["a"]} <= {tuple(m) for m in found["moved"]}


def test_texts_of_few_words_have_fingerprints_of_their_own(spark):
    texts = [" ".join(f"word{size}x{n}x{k}" for k in range(size)) for size in (1, 3, 4, 5, 6) for n in range(60)]
    rows = texts_of(spark, *texts).select(fingerprints.sketch(F.col("text")).alias("s")).collect()
    assert all(r["s"] for r in rows) and len({tuple(r["s"]) for r in rows}) == len(texts)


def test_odd_documents(spark, odd_docs, no_docs):
    rows = odd_docs.select("text", fingerprints.sketch(F.col("text")).alias("s")).collect()
    assert all(bool(r["s"]) == any(c.isalnum() for c in r["text"] or "") for r in rows)
    docs = odd_docs.select("doc_id", "text")
    following = fingerprints.with_next(docs, ["text"]).collect()
    key = lambda i, t: (i is not None, i or 0, t is not None, t or "")
    ordered = sorted(following, key=lambda r: key(r["doc_id"], r["text"]))
    assert [r["next_text"] for r in ordered] == [r["text"] for r in ordered[1:] + ordered[:1]]
    assert fingerprints.with_next(no_docs.select("doc_id", "text"), ["text"]).count() == 0
    assert fingerprints.with_next(texts_of(spark, "alone"), ["text"]).first()["next_text"] == "alone"
