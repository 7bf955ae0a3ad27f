"""Language identification with hyperdimensional n-gram profiles.

Every letter owns a random vector of +1 and -1. An n-gram is the element-wise product of its
letters' vectors, each rotated by its place; a text is the sum of its n-grams. Summed texts of
one language are its prototype, and a text takes the language whose prototype has the largest
cosine with its own vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import samples

NGRAM = 3
DIMENSIONS = 1024
SYMBOLS = 256  # letters share a vector only if their code points agree modulo 255
UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2000


@dataclass
class LanguageProfiles:
    """Language names and their unit-length prototypes."""

    names: list[str]
    prototypes: np.ndarray


@cache
def _symbols() -> np.ndarray:
    """The symbol of each code point: 0 for anything but letters."""
    out = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    out[letters] = 1 + letters % (SYMBOLS - 1)
    return out


@cache
def _letter_vectors() -> np.ndarray:
    """One random vector per symbol, for each place of an n-gram rotated by that place."""
    signs = np.random.default_rng(7).integers(0, 2, (SYMBOLS, DIMENSIONS), dtype=np.int8) * 2 - 1
    return np.stack([np.roll(signs, place, axis=1) for place in range(NGRAM)])


def text_vector(text: str | None) -> np.ndarray | None:
    """The sum of a text's n-gram vectors; None if it has no letter.

    Texts are lower-cased and runs of other characters count as one gap, also at both ends.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[codes]
    if not symbols.any():
        return None
    symbols = np.concatenate(([0], symbols, [0])).astype(np.int64)
    symbols = symbols[np.concatenate(([True], (symbols[1:] != 0) | (symbols[:-1] != 0)))]
    grams = sum(symbols[place : len(symbols) - NGRAM + 1 + place] * SYMBOLS**place for place in range(NGRAM))
    grams, counts = np.unique(grams, return_counts=True)
    letters, out = _letter_vectors(), np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(grams), 512):
        part = grams[at : at + 512]
        bound = letters[0][part % SYMBOLS]
        for place in range(1, NGRAM):
            bound = bound * letters[place][part // SYMBOLS**place % SYMBOLS]
        out += counts[at : at + 512].astype(np.float32) @ bound.astype(np.float32)
    return out


def fit_profiles(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageProfiles:
    """Prototypes from about ``per_language`` texts (columns doc_id, text, lang) of each language.

    Tasks add up the unit-length vectors of their texts; only sums by language leave them.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    chosen = samples.balanced_sample(known, "lang", per_language, samples.class_counts(known, "lang"))

    def sums(batches):
        total = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (vector := text_vector(text)) is not None:
                    total[lang] = total.get(lang, 0) + vector / np.linalg.norm(vector)
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": [v.astype(np.float64) for v in total.values()]})

    rows = chosen.select("text", "lang").mapInPandas(sums, "lang string, vector array<double>").collect()
    names = sorted({r["lang"] for r in rows})
    table = np.zeros((len(names), DIMENSIONS))
    for r in rows:
        table[names.index(r["lang"])] += r["vector"]
    return LanguageProfiles(names, (table / np.linalg.norm(table, axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``docs`` with lang_pred and score, the cosine (0 to 1) with the best prototype.

    Only the whole text is read. Texts that are null or have no letter are ``und`` with score
    0, as is every text if no language was learned. Ties go to the first name in order.
    Columns of the same names are replaced; all others stay.
    """
    names, prototypes = profiles.names, profiles.prototypes

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            vector = text_vector(text.as_py()) if names else None
            norm = 0.0 if vector is None else float(np.linalg.norm(vector))
            cosines = prototypes @ vector / norm if norm else np.zeros(1)
            langs.append(names[int(cosines.argmax())] if norm else UNDETERMINED)
            scores.append(min(1.0, max(0.0, float(cosines.max()))))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = docs.withColumn("__language", best("text"))
    return found.withColumns({"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")}).drop("__language")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; one fold of documents is never learned from."""
    docs = samples.table(spark, root, "documents")
    profiles = fit_profiles(docs.where(~samples.held_out()))
    return identify(docs.select("doc_id", "text"), profiles).select("doc_id", samples.held_out().alias("held_out"), "lang_pred", "score")
