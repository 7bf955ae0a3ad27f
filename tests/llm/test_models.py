"""Held-out accuracy and odd inputs of language ID, toxicity and quality."""

import numpy as np
import pyarrow as pa
import pytest

from wastelytics.llm import language, quality, samples, toxicity


@pytest.fixture(scope="module")
def sample_root(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def auc(scores, labels):
    ranks = np.argsort(np.argsort(scores)) + 1
    ones = labels.sum()
    return (ranks[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones))


def test_languages_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001)
    docs = samples.table(spark, sf001, "documents").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.98
    assert rows["score"].between(0, 1).all()


@pytest.mark.parametrize(("label", "query", "least"), [("toxic", toxicity.document_toxicity, 0.95), ("quality", quality.document_quality, 0.97)])
def test_held_out_ranking(spark, sample_root, label, query, least):
    labels = samples.table(spark, sample_root, "labels").select("doc_id", label)
    rows = query(spark, sample_root).select("doc_id", "held_out", "score").join(labels, "doc_id").where("held_out").toPandas()
    assert auc(rows["score"].to_numpy(), rows[label].to_numpy()) > least


def test_language_of_odd_documents(odd_docs, no_docs):
    profiles = language.fit_profiles(odd_docs)
    assert profiles.names == ["en"]
    rows = language.identify(odd_docs, profiles).toPandas()
    assert len(rows) == odd_docs.count() and list(rows.columns[:5]) == ["doc_id", "text", "lang", "source", "n_chars"]
    none = ~rows["text"].fillna("").map(lambda t: any(c.isalpha() for c in t))
    assert (rows["lang_pred"][none] == "und").all() and (rows["score"][none] == 0).all() and (rows["lang_pred"][~none] == "en").all()
    nothing = language.fit_profiles(no_docs)
    assert language.identify(no_docs, nothing).count() == 0
    assert {r[0] for r in language.identify(odd_docs, nothing).select("lang_pred").distinct().collect()} == {"und"}


def test_text_vector_is_the_sum_of_bound_letters():
    signs = language._letter_vectors()[0].astype(int)
    gap, a, b = (signs[language._symbols()[ord(c)] if c != " " else 0] for c in " ab")
    expected = sum(x * np.roll(y, 1) * np.roll(z, 2) for x, y, z in [(gap, a, b), (a, b, gap)])
    assert (language.text_vector("AB!") == expected).all()


@pytest.mark.parametrize("module", [toxicity, quality])
def test_scores_of_odd_documents(spark, odd_docs, no_docs, module):
    labels = spark.createDataFrame([(n, n % 2, n % 2) for n in range(1, 11)] + [(None, 1, 1), (1, None, None)], "doc_id bigint, quality int, toxic int")
    fit = {toxicity: toxicity.fit_toxicity, quality: quality.fit_quality}[module]
    score = {toxicity: toxicity.score_toxicity, quality: quality.score_quality}[module]
    for model in (fit(odd_docs, labels), fit(no_docs, labels)):
        rows = score(odd_docs, model).toPandas()
        assert len(rows) == odd_docs.count() and rows["score"].between(0, 1).all()
        assert rows["score"][rows["text"].isna()].nunique() == 1
        assert score(no_docs, model).count() == 0


def test_text_is_scored_alike_alone_and_in_a_batch():
    texts = pa.array(["good plain words " * 60, "", "LOUD!! " * 90, None, "x", "some more text here " * 300])
    labels = np.array([1, 0, 0, 0, 1, 1])
    for model in (quality.train(texts, labels, 0.5, epochs=2), toxicity.train(texts, labels, 0.5, epochs=2)):
        together = model.score(texts)
        alone = np.concatenate([model.score(texts.slice(n, 1)) for n in range(len(texts))])
        assert np.allclose(together, alone, atol=1e-5)
