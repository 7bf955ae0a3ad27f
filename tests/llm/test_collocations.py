import re
from collections import Counter

import numpy as np
import pytest

from wastelytics.llm import collocations, samples


def plain_counts(rows, longest=5):
    """Counts of all phrases and words of each language by plain search."""
    found, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = found.setdefault(lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            parts = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(parts)
            own.update(tuple(parts[i : i + k]) for k in range(1, longest + 1) for i in range(len(parts) - k + 1))
    return found, words


def plain_collocations(rows, least):
    found, words = plain_counts(rows)
    out = {}
    for lang, counts in found.items():
        kept = []
        inside = {}
        for p, a in counts.items():
            if a >= least and len(p) > 2:
                for k in range(2, len(p)):
                    for i in range(len(p) - k + 1):
                        inside[p[i : i + k]] = max(inside.get(p[i : i + k], 0), a)
        for p, a in counts.items():
            if a >= least and len(p) > 1 and inside.get(p, 0) < a:
                score, k = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out[lang] = [(n + 1, p.decode(), -a, l, r, words[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(kept))]
    return out


def by_language(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["lang"], r["rank"])):
        out.setdefault(r["lang"], []).append((r["rank"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]))
    return out


@pytest.mark.parametrize("least", [20, 100])
def test_equal_to_a_plain_count_of_the_sample_documents(spark, sf001, least):
    docs = samples.table(spark, sf001, "documents")
    expected = plain_collocations([(r["text"], r["lang"]) for r in docs.collect()], least)
    found = by_language(collocations.best(collocations.collocations(docs, least), 10**9))
    assert found == {lang: rows for lang, rows in expected.items() if rows}
    if least == 100:
        assert by_language(collocations.document_collocations(spark, sf001)) == {lang: rows[:2000] for lang, rows in expected.items() if rows}


def test_small_summaries_lose_no_frequent_phrase(spark, sf001, monkeypatch):
    """Many groups, parts of a few phrases and little slack give the same counts."""
    docs = samples.table(spark, sf001, "documents").limit(150)
    expected = {tuple(r) for r in collocations.frequent_phrases(docs, 30).collect()}
    monkeypatch.setattr(collocations, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 5_000)
    monkeypatch.setattr(collocations, "SLACK", 1)
    assert {tuple(r) for r in collocations.frequent_phrases(docs, 30).collect()} == expected and len(expected) > 50


def test_merged_summaries_keep_what_exceeds_its_share():
    rng = np.random.default_rng(7)
    stream = np.concatenate([np.repeat(np.arange(20), 500), rng.integers(1000, 10**9, 30_000)]).astype(np.uint32)
    rng.shuffle(stream)
    items, counts, error = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in np.array_split(stream, 37):
        items, counts, lost = collocations.merge(np.concatenate([items, part]), np.concatenate([counts, np.ones(len(part), np.int64)]), 100)
        error += lost
        assert len(items) <= 100
    held = dict(zip(items.tolist(), counts.tolist()))
    assert error < 500 and all(held[n] <= 500 <= held[n] + error for n in range(20))


def test_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "'x' as phrase", "1 as size", "2 as n")
    found = by_language(collocations.best(collocations.collocations(docs, 2), 10**9))
    expected = plain_collocations([(r["text"], r["lang"]) for r in docs.collect()], 2)
    assert found == {lang: rows for lang, rows in expected.items() if rows}
    assert collocations.best(collocations.collocations(no_docs)).count() == 0


def test_marks_white_space_and_ties(spark):
    rows = [("A\tb  c.a b\vc a b", None), ("é É Ab", "fr"), ("x y x y x y", "fr"), ("x y", "fr"), ("u v", "fr"), ("u v", "fr"), ("v u", "fr")]
    docs = spark.createDataFrame([(n, t, lang) for n, (t, lang) in enumerate(rows)], "doc_id bigint, text string, lang string")
    found = by_language(collocations.best(collocations.collocations(docs, 1), 10**9))
    assert found == {lang: out for lang, out in plain_collocations(rows, 1).items() if out}
