"""Text quality from a byte-level convolutional network.

Filters over a few bytes are averaged within overlapping chunks that cover the whole text. A
second layer looks at each chunk's averages and their squares (text that repeats itself
strays far from usual averages in any direction), its largest responses over all chunks are
kept, and one logistic unit turns them into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import samples
from .text import by_block, utf8

TEXTS_PER_CLASS = 1000
WIDTH = 5
FILTERS = 24
CHUNK = 256  # bytes; chunks start every half chunk
HIDDEN = 24
KEEP_FROM = 0.3  # the least score of texts worth keeping


def _byte_vectors() -> np.ndarray:
    """Fixed inputs of each byte: its class, and random numbers that tell it from others."""
    codes = np.arange(256)
    classes = [
        (codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57),
        codes == 32, codes == 10, codes >= 128, np.isin(codes, [44, 46]),
        (codes > 32) & (codes < 127) & ~np.isin(codes, [44, 46]) & ~((codes >= 48) & (codes <= 57)) & ~((codes | 32 >= 97) & (codes | 32 <= 122)),
    ]
    return np.hstack([np.stack(classes, axis=1), np.random.default_rng(5).normal(0, 0.5, (256, 8))]).astype(np.float32)


@dataclass
class ByteNetwork:
    """Trained weights; ``tables`` hold each filter's response to each byte at each place."""

    tables: np.ndarray
    bias: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of whole texts."""
        padded, gaps, limits = _apart(*utf8(texts))
        halves, sizes, firsts = _halves(limits)
        sums = np.empty((len(halves), FILTERS), np.float32)
        step = 512  # half chunks at a time stay in the processor's cache
        for at in range(0, len(halves), step):
            start = halves[at]
            end = halves[at + step] if at + step < len(halves) else len(padded) - WIDTH
            out = self.tables[0].take(padded[start:end], axis=0)
            for place in range(1, WIDTH):
                out += self.tables[place].take(padded[start + place : end + place], axis=0)
            np.maximum(out + self.bias, 0, out=out)
            out[gaps[start:end]] = 0
            sums[at : at + step] = np.add.reduceat(out, halves[at : at + step] - start, axis=0)
        means, owners = _chunks(sums, sizes, firsts)
        best = np.zeros((len(texts), HIDDEN), np.float32)
        if len(means):
            found = np.maximum(_inputs(means, self.centre, self.spread) @ self.hidden + self.hidden_bias, 0)
            rows, at = np.unique(owners, return_index=True)
            best[rows] = np.maximum.reduceat(found, at, axis=0)
        return 1 / (1 + np.exp(-np.clip(best.astype(np.float64) @ self.output + self.intercept, -30, 30)))


def _apart(raw: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with zero bytes after each, so that no filter reaches into the next text; where
    those bytes are; and the texts' old limits."""
    at = np.arange(len(raw)) + np.repeat(np.arange(len(limits) - 1) * WIDTH, np.diff(limits))
    out, gaps = np.zeros(len(raw) + WIDTH * len(limits), np.uint8), np.ones(len(raw) + WIDTH * len(limits), bool)
    out[at], gaps[at] = raw, False
    return out, gaps, limits


def _halves(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts (in spaced texts) and sizes of all half chunks, and each text's first half chunk."""
    counts = -(-np.diff(limits) // (CHUNK // 2))
    firsts = np.concatenate(([0], np.cumsum(counts)))
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    starts = np.repeat(limits[:-1], counts) + place * (CHUNK // 2)
    sizes = np.minimum(CHUNK // 2, np.repeat(limits[1:], counts) - starts)
    return starts + np.repeat(np.arange(len(counts)) * WIDTH, counts), sizes, firsts


def _chunks(sums: np.ndarray, sizes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean responses of chunks (two neighbouring halves, or a text's only one) and their texts."""
    owners = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    if not len(owners):
        return sums, owners
    single = np.diff(firsts)[owners] == 1
    pair = np.concatenate((owners[1:] == owners[:-1], [False]))
    after = np.minimum(np.arange(len(owners)) + 1, len(owners) - 1)
    total = sums + np.where(pair[:, None], sums[after], 0)
    length = sizes + np.where(pair, sizes[after], 0)
    kept = pair | single
    return total[kept] / length[kept, None], owners[kept]


def _inputs(means: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """What the second layer reads of a chunk: scaled averages and their bounded squares."""
    scaled = np.clip((means - centre) / spread, -12, 12)
    return np.hstack((scaled, scaled * scaled / 4))


def train(texts: pa.Array, labels: np.ndarray, prior: float, epochs: int = 4, seed: int = 11) -> ByteNetwork:
    """A network for 0/1 ``labels``; ``prior`` is the share of label 1 outside the sample."""
    rng, vectors = np.random.default_rng(seed), _byte_vectors()
    raw, limits = utf8(texts)
    w = {
        "filters": rng.normal(0, 0.5, (WIDTH * vectors.shape[1], FILTERS)), "bias": np.zeros(FILTERS),
        "hidden": rng.normal(0, 0.15, (2 * FILTERS, HIDDEN)), "hidden_bias": np.full(HIDDEN, 0.1),
        "output": rng.normal(0, 0.2, HIDDEN), "intercept": np.zeros(1),
    }
    w = {k: v.astype(np.float32) for k, v in w.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    centre, spread, step = None, None, 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            batch, step = order[at : at + 32], step + 1
            data = np.concatenate([raw[limits[i] : limits[i + 1]] for i in batch])
            own = np.concatenate(([0], np.cumsum(limits[batch + 1] - limits[batch])))
            halves, sizes, firsts = _halves(own)
            if not len(halves):
                continue
            spaced, gaps, _ = _apart(data, own)
            seen, length = vectors[spaced], len(spaced) - WIDTH
            windows = np.hstack([seen[place : place + length] for place in range(WIDTH)])
            first = np.maximum(windows @ w["filters"] + w["bias"], 0)
            first[gaps[:length]] = 0
            means, owners = _chunks(np.add.reduceat(first, halves, axis=0), sizes, firsts)
            if centre is None:
                centre, spread = means.mean(axis=0), means.std(axis=0) + 0.02
            inputs = _inputs(means, centre, spread)
            found = np.maximum(inputs @ w["hidden"] + w["hidden_bias"], 0)
            best = np.zeros((len(batch), HIDDEN), np.int64)
            top = np.zeros((len(batch), HIDDEN), np.float32)
            for row in np.unique(owners):
                s, e = np.searchsorted(owners, [row, row + 1])
                best[row] = s + found[s:e].argmax(axis=0)
                top[row] = found[s:e].max(axis=0)
            error = ((1 / (1 + np.exp(-np.clip(top @ w["output"] + w["intercept"], -30, 30))) - labels[batch]) / len(batch)).astype(np.float32)
            back = np.outer(error, w["output"]) * (top > 0)
            to_found = np.zeros_like(found)
            np.add.at(to_found, (best, np.arange(HIDDEN)[None, :]), back)
            to_inputs = to_found @ w["hidden"].T
            scaled = inputs[:, :FILTERS]
            to_means = (to_inputs[:, :FILTERS] + to_inputs[:, FILTERS:] * scaled / 2) * (np.abs(scaled) < 12) / spread
            # Each byte's share of the chunks it lies in: its half chunk's own and the one before.
            single = np.diff(firsts)[np.repeat(np.arange(len(batch)), np.diff(firsts))] == 1
            owner = np.repeat(np.arange(len(batch)), np.diff(firsts))
            pair = np.concatenate((owner[1:] == owner[:-1], [False]))
            length = sizes + np.where(pair, np.concatenate((sizes[1:], [0])), 0)
            share = np.zeros((len(halves), FILTERS), np.float32)
            share[pair | single] = to_means / length[pair | single, None]
            share[1:] += np.where(pair[:-1, None], share[:-1].copy(), 0)
            half = np.repeat(np.arange(len(halves)), np.diff(np.append(halves, len(first))))
            first, windows = first[halves[0] :], windows[halves[0] :]
            to_first = share[half] * (first > 0)
            slopes = {
                "filters": windows.T @ to_first, "bias": to_first.sum(axis=0),
                "hidden": inputs.T @ to_found + 1e-4 * w["hidden"], "hidden_bias": to_found.sum(axis=0),
                "output": top.T @ error + 1e-4 * w["output"], "intercept": error.sum(keepdims=True),
            }
            for name, slope in slopes.items():
                m, v = moments[name]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                w[name] -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    ones = labels.sum() + 1.0
    shift = np.log(prior / (1 - prior)) - np.log(ones / (len(labels) - labels.sum() + 1.0)) if 0 < prior < 1 else 0.0
    if centre is None:
        centre, spread = np.zeros(FILTERS, np.float32), np.ones(FILTERS, np.float32)
    tables = np.stack([vectors @ part for part in np.split(w["filters"], WIDTH)])
    return ByteNetwork(tables, w["bias"], centre, spread, w["hidden"], w["hidden_bias"], w["output"], float(w["intercept"][0] + shift))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ByteNetwork:
    """Train on about ``per_class`` labelled texts of each class outside the held-out fold.

    The driver holds that sample only.
    """
    sample, counts = samples.labelled_texts(docs, labels, "quality", per_class)
    rows = sample.toArrow()
    return train(rows["text"].combine_chunks(), rows["quality"].to_numpy().astype(np.int64), counts.get(1, 0) / max(1, sum(counts.values())))


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """``docs`` with score, the probability that a text is of good quality.

    Whole texts are read; a null text scores as an empty one, which has no chunk and gets the
    network's constant. A column named score is replaced; all others stay.
    """
    score = F.arrow_udf(lambda texts: by_block(texts, lambda part: pa.array(model.score(part)), pa.float64()), "double")
    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    docs, labels = samples.table(spark, root, "documents"), samples.table(spark, root, "labels")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", samples.held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
