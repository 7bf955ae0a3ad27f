import re
from collections import Counter, defaultdict
from zlib import crc32

from hypothesis import given
from hypothesis import strategies as st

from wastelytics.llm import samples, spelling

from .conftest import texts_of


def deletions(word):
    return {(i, word[:i] + word[i + 1 :]) for i in range(len(word))}


def plain_near(words):
    """Near words by plain search: equal after leaving out one letter of one or both."""
    near, by_rest = defaultdict(set), defaultdict(set)
    for word in words:
        for i, rest in deletions(word):
            by_rest[i, rest].add(word)
            if rest in words:
                near[word].add(rest)
                near[rest].add(word)
    for group in by_rest.values():
        for word in group:
            near[word] |= group - {word}
    return near


def plain_variants(counts):
    near, forms, out = plain_near(set(counts)), {}, {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 5 * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    return out


def rows_of(found):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found.collect()}


def plain_counts(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc_id}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 199 == 0 else word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_equal_to_a_plain_search_of_the_sample_documents(spark, sf001):
    docs = samples.table(spark, sf001, "documents").select("doc_id", "text").collect()
    expected = plain_variants(plain_counts(docs))
    assert len(expected) > 1000 and any(v[0] for v in expected.values())
    assert rows_of(spelling.document_variants(spark, sf001)) == expected


def test_chains_ties_and_letters_beyond_ascii(spark):
    # Invented words and counts: a chain of forms, ties, accents and long words.
    counts = {"letters": 5000, "leters": 900, "lters": 3, "ltters": 150, "lttersx": 30, "lttersxy": 6, "lettersy": 5000, "lettérs": 5, "éclairs": 50, "eclairs": 10,
              "aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "bbbbbb": 9, "x" * 3000: 7, "x" * 3001: 70}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert rows_of(spelling.group_variants(words)) == plain_variants(counts)


letters = st.text("ab", min_size=6, max_size=9)


@given(letters, st.sets(st.text("ab<>", min_size=3, max_size=4)), st.integers(0, 8), st.sampled_from("abc"))
def test_an_edit_changes_no_more_grams_than_the_bound(word, known, at, letter):
    at = min(at, len(word) - 1)
    grams, bound = spelling.decompose(word, known)
    for edited in (word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[: at + 1] + letter + word[at + 1 :], word[:at] + letter + word[at + 1 :]):
        others, _ = spelling.decompose(edited, known)
        shift = len(edited) - len(word)
        kept = [g for g in grams if g in others or (g[0], g[1] + shift) in others]
        assert len(grams) - len(kept) <= bound < len(grams)


def test_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "'x' as word", "1 as n", "2 as gram")
    found = rows_of(spelling.group_variants(spelling.count_words(spelling.letter_runs(docs), least=1)))
    assert {"naïve", "größer", "a" * 5000} & set(found) == {"größer", "a" * 5000}
    assert all(root == word for word, (_, root, *_) in found.items())
    for none in (no_docs, texts_of(spark, None, "", "1 2 3")):
        assert spelling.group_variants(spelling.count_words(spelling.with_typos(spelling.letter_runs(none)))).count() == 0
