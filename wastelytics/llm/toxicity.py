"""Toxicity scores from a convolutional network over hashed word embeddings.

Filters of several widths slide over a text's words; each keeps its largest response, and
one logistic unit turns those into a probability. The network is trained in numpy on a
bounded balanced sample; a decision threshold is then calibrated for each language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import samples
from .text import by_block, words

TEXTS_PER_CLASS = 3000
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
MIN_TEXTS = 3  # rarer words of the sample share the vector of unknown words


@dataclass
class WordNetwork:
    """Trained weights. ``vocabulary`` holds sorted word hashes; row 0 stands for all others."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The embedding row of each word."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, 0) if len(self.vocabulary) else np.zeros(len(hashes), np.int64)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of whole texts."""
        rows, limits = _padded(self.rows, *words(texts))
        pooled = []
        for width in WIDTHS:
            # The response of a filter is a sum of one known number per word and place.
            kernel = self.filters[width].reshape(width, -1, FILTERS)
            parts = [self.embeddings @ kernel[place] for place in range(width)]
            out = parts[0][rows] + self.biases[width]
            for place in range(1, width):
                out[:-place] += parts[place][rows[place:]]
            out[_crossing(limits, width)] = 0
            pooled.append(np.maximum(np.maximum.reduceat(out, limits[:-1], axis=0), 0))
        return 1 / (1 + np.exp(-np.clip(np.hstack(pooled) @ self.output + self.intercept, -30, 30)))


def _padded(lookup, hashes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows with the widest filter's number of unknown words after each text."""
    gap = max(WIDTHS)
    shift = np.repeat(np.arange(len(limits) - 1) * gap, np.diff(limits))
    out = np.zeros(len(hashes) + gap * (len(limits) - 1), np.int64)
    out[np.arange(len(hashes)) + shift] = lookup(hashes)
    return out, limits + np.arange(len(limits)) * gap


def _crossing(limits: np.ndarray, width: int) -> np.ndarray:
    """Places where a filter would reach into the next text."""
    return (limits[1:, None] - np.arange(1, width)).ravel()


def train(texts: pa.Array, labels: np.ndarray, prior: float, epochs: int = 6, seed: int = 3) -> WordNetwork:
    """A network for 0/1 ``labels``; ``prior`` is the share of label 1 outside the sample.

    The first embedding dimension starts as each word's log-odds over its standard error, so
    that max pooling looks at telling words from the first step on.
    """
    hashes, limits = words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(limits))
    distinct, word = np.unique(hashes, return_inverse=True)
    pairs = np.unique(word * np.int64(len(texts)) + text_of)
    toxic = labels[pairs % max(len(texts), 1)] == 1
    ones = np.bincount(pairs // max(len(texts), 1), toxic, len(distinct))
    all_ = np.bincount(pairs // max(len(texts), 1), minlength=len(distinct))
    kept = all_ >= MIN_TEXTS
    a, b = ones[kept] + 0.5, all_[kept] - ones[kept] + 0.5
    n1, n0 = labels.sum() + 1.0, len(labels) - labels.sum() + 1.0
    telling = (np.log(a / n1) - np.log(b / n0)) / np.sqrt(1 / a + 1 / b)
    rng = np.random.default_rng(seed)
    weights = {"E": rng.normal(0, 0.05, (kept.sum() + 1, DIMENSIONS)).astype(np.float32)}
    weights["E"][1:, 0] = telling / 4
    weights["E"][0] = 0
    for width in WIDTHS:
        weights[f"W{width}"] = rng.normal(0, 0.3 / width**0.5, (width * DIMENSIONS, FILTERS)).astype(np.float32)
        weights[f"b{width}"] = np.zeros(FILTERS, np.float32)
    weights["u"] = rng.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32)
    weights["c"] = np.zeros(1, np.float32)
    balance = np.where(labels == 1, len(labels) / (2 * n1), len(labels) / (2 * n0)).astype(np.float32)  # both classes weigh the same
    model = WordNetwork(distinct[kept], weights["E"], {w: weights[f"W{w}"] for w in WIDTHS}, {w: weights[f"b{w}"] for w in WIDTHS}, weights["u"], 0.0)
    known = model.rows(hashes)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            batch, step = order[at : at + 64], step + 1
            counts = limits[batch + 1] - limits[batch]
            own = np.concatenate(([0], np.cumsum(counts)))
            picked = np.repeat(limits[batch] - own[:-1], counts) + np.arange(own[-1])
            slopes = _slopes(weights, *_padded(lambda i: known[i], picked, own), labels[batch], balance[batch])
            for name, slope in slopes.items():
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                weights[name] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights["E"][0] = 0
    shift = np.log(prior / (1 - prior)) if 0 < prior < 1 else 0.0
    model.intercept = float(weights["c"][0] + shift)
    return model


def _slopes(weights: dict, rows: np.ndarray, limits: np.ndarray, labels: np.ndarray, balance: np.ndarray) -> dict:
    """Gradients of the mean weighted log loss of one batch of texts."""
    vectors = weights["E"][rows]
    pooled, winners = [], []
    for width in WIDTHS:
        windows = np.hstack([np.roll(vectors, -place, axis=0) for place in range(width)])
        out = windows @ weights[f"W{width}"] + weights[f"b{width}"]
        out[_crossing(limits, width)] = 0
        best = np.stack([s + out[s:e].argmax(axis=0) for s, e in zip(limits[:-1], limits[1:])])
        pooled.append(np.maximum(np.take_along_axis(out, best, axis=0), 0))
        winners.append((windows, best))
    features = np.hstack(pooled)
    error = (1 / (1 + np.exp(-(features @ weights["u"] + weights["c"]))) - labels) * balance / len(labels)
    slopes = {"u": features.T @ error + 1e-4 * weights["u"], "c": error.sum(keepdims=True), "E": np.zeros_like(weights["E"])}
    back = np.outer(error, weights["u"]) * (features > 0)
    for n, (width, (windows, best)) in enumerate(zip(WIDTHS, winners)):
        part = back[:, n * FILTERS : (n + 1) * FILTERS].astype(np.float32)
        slopes[f"b{width}"] = part.sum(axis=0)
        slopes[f"W{width}"] = np.einsum("tf,tfd->df", part, windows[best]) + 1e-4 * weights[f"W{width}"]
        kernel = weights[f"W{width}"].reshape(width, DIMENSIONS, FILTERS)
        for place in range(width):
            np.add.at(slopes["E"], rows[(best + place) % len(rows)], part[:, :, None] * kernel[place].T[None])
    return slopes


def calibrate(model: WordNetwork, texts: pa.Array, labels: np.ndarray, langs: list, least: int = 30) -> None:
    """Set the threshold of each language with ``least`` sampled texts of either label.

    It lies midway between the classes' neighbouring scores where balanced accuracy is best;
    other languages, and texts of unknown language, use the threshold of all texts.
    """
    scores, langs = model.score(texts), np.array([x or "" for x in langs])

    def best(s: np.ndarray, y: np.ndarray) -> float:
        order = np.argsort(s)
        s, y = s[order], y[order]
        gain = np.cumsum(np.where(y == 1, -1 / max(y.sum(), 1), 1 / max((1 - y).sum(), 1)))
        top = np.flatnonzero(gain == gain.max())[0] if len(s) else 0
        return float((s[top] + s[min(top + 1, len(s) - 1)]) / 2) if len(s) else 0.5

    model.threshold = best(scores, labels)
    for lang in np.unique(langs[langs != ""]):
        own = langs == lang
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= least:
            model.thresholds[str(lang)] = best(scores[own], labels[own])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> WordNetwork:
    """Train on about ``per_class`` labelled texts of each class outside the held-out fold.

    The driver holds that sample only. A first network learns from four fifths of it, and its
    scores of the last fifth set the thresholds; the network that is returned learns from all.
    """
    sample, counts = samples.labelled_texts(docs, labels, "toxic", per_class)
    rows = sample.toArrow()
    texts, y = rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.int64)
    part = np.random.default_rng(1).permutation(len(y))
    fit, rest = np.sort(part[len(y) // 5 :]), np.sort(part[: len(y) // 5])
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    first, model = train(texts.take(pa.array(fit)), y[fit], prior), train(texts, y, prior)
    calibrate(first, texts.take(pa.array(rest)), y[rest], rows["lang"].take(pa.array(rest)).to_pylist())
    model.threshold, model.thresholds = first.threshold, first.thresholds
    return model


def score_toxicity(docs: DataFrame, model: WordNetwork) -> DataFrame:
    """``docs`` (text, and lang if present) with score and toxic, the calibrated decision.

    Whole texts are read; a null text scores as an empty one. The language only chooses the
    threshold of ``toxic``. Columns of the same names are replaced; all others stay.
    """
    score = F.arrow_udf(lambda texts: by_block(texts, lambda part: pa.array(model.score(part)), pa.float64()), "double")
    limit = F.lit(model.threshold)
    if "lang" in docs.columns:
        for lang, threshold in model.thresholds.items():
            limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return docs.withColumn("score", score("text")).withColumn("toxic", (F.col("score") >= limit).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs, labels = samples.table(spark, root, "documents"), samples.table(spark, root, "labels")
    scored = score_toxicity(docs.select("doc_id", "text", "lang"), fit_toxicity(docs, labels))
    return scored.select("doc_id", samples.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")
