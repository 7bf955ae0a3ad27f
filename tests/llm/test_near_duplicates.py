import random

import pyarrow as pa

from wastelytics.llm import near_duplicates
from wastelytics.llm.components import components

from .conftest import texts_of


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_classes_equal_all_pairs_comparison(spark):
    random.seed(4)
    texts = []
    for _ in range(25):
        words = [f"w{random.randrange(4000)}" for _ in range(random.choice([12, 60, 300]))]
        texts.append(" ".join(words))
        for _ in range(random.choice([0, 1, 6])):
            words = list(words)
            for _ in range(random.choice([0, 1, 4])):
                words[random.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    root = list(range(len(texts)))
    sets = [shingle_set(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root = [root[a] if r == root[b] else r for r in root]
    expected = [min(i for i, r in enumerate(root) if r == root[n]) for n in range(len(texts))]
    rows = near_duplicates.classes(texts_of(spark, *texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in rows] == expected
    assert [r["is_first"] for r in rows] == [e == n for n, e in enumerate(expected)]


def test_copies_that_resemble_only_their_original(spark):
    random.seed(5)
    original = [f"w{n}" for n in range(400)]
    copies = []
    for _ in range(600):
        words = list(original)
        for start in random.sample(range(0, 400, 20), 7):
            words[start + 5] = f"edit{random.random()}"
        copies.append(" ".join(words))
    sets = [shingle_set(t) for t in copies[:40]]
    assert sum(len(a & b) >= 0.8 * len(a | b) for a in sets for b in sets) < 300
    texts = copies[:300] + [" ".join(original)] + copies[300:]
    assert {r["class_id"] for r in near_duplicates.classes(texts_of(spark, *texts)).collect()} == {0}


def test_near_pairs_among_texts_of_one_template(spark, monkeypatch):
    random.seed(6)
    template, texts = " ".join(f"t{n}" for n in range(200)), []
    for n in range(150):
        own = [f"own{n}x{k}" for k in range(70)]
        texts += [f"{template} {' '.join(own)}", f"{template} {' '.join(own[:-3])}"]
    places = random.sample(range(300), 300)
    docs = texts_of(spark, *[texts[n] for n in places])
    expected = [min(places.index(n), places.index(n ^ 1)) for n in places]
    assert [r["class_id"] for r in near_duplicates.classes(docs).orderBy("doc_id").collect()] == expected
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    assert [r["class_id"] for r in near_duplicates.classes(docs).orderBy("doc_id").collect()] == expected


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates.classes(odd_docs).toPandas()
    assert len(rows) == odd_docs.count() and set(odd_docs.columns) < set(rows.columns)
    by_text = rows.groupby("text")
    assert (by_text["is_first"].sum() == 1).all()  # one row of each set of equal texts, repeated rows included
    assert rows[rows["text"].isna()]["is_first"].all()  # null is no copy of null
    assert rows.loc[rows["doc_id"] == 10, "class_id"].tolist() == [1]
    assert near_duplicates.classes(no_docs).count() == 0


def test_similarities_and_signatures_agree():
    words = [f"w{n}" for n in range(600)]
    a, b = " ".join(words), " ".join(words[60:])
    exact = near_duplicates.similarities(pa.array([a, "", None]), pa.array([b, "", "x"]))
    assert abs(exact[0] - 536 / 596) < 1e-9 and exact[1] == exact[2] == 0
    registers = near_duplicates.signatures(pa.array([a, b]))
    assert abs((registers[0] == registers[1]).mean() - exact[0]) < 0.12


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(0, 60)] + [(100, 101), (103, 101), (7, 7)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {n: 0 for n in range(61)} | {n: 100 for n in (100, 101, 103)}
