"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins. Shallow trees, boosted one feature
after another in cycles, learn a lookup table per feature, then one per pair
of features. A score is the sum of the tables' entries, so every verdict can
be read off feature by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.words import blocks, find_words, hash_words, utf8

FEATURES = ("log_words", "bytes_per_word", "symbols_per_word", "marks_per_word",
            "stops_per_word", "upper_share", "digit_share", "distinct_words",
            "repeated_neighbours", "words_per_line")
_KIND = np.zeros(256, np.uint8)
_KIND[np.frombuffer(b"#*$%&|<>{}[]\\^~_=+@/", np.uint8)] = 1
_KIND[np.frombuffer(b"!?", np.uint8)] = 2
_KIND[np.frombuffer(b".,;:", np.uint8)] = 3
_KIND[ord("A"):ord("Z") + 1] = 4
_KIND[ord("0"):ord("9") + 1] = 5
_KIND[ord("\n")] = 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, over the whole text; zeros if it has no words."""
    data, offsets = utf8(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    for lo, hi, part, bounds in blocks(data, offsets):
        words = find_words(part, bounds)
        hashes = hash_words(words)
        n = np.diff(words.first)
        kinds = _KIND[part]
        seen = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[bounds]) for k in range(1, 7)]
        # repeats[i]: words before i that equal their predecessor.
        repeats = np.zeros(len(hashes) + 1)
        repeats[2:] = np.cumsum(hashes[1:] == hashes[:-1])
        again = np.where(n > 0, repeats[words.first[1:]]
                         - repeats[np.minimum(words.first[:-1] + 1, len(hashes))], 0)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in
                             zip(words.first[:-1], words.first[1:], strict=True)])
        length = np.concatenate([[0], np.cumsum(words.end - words.start)])
        size = np.diff(length[words.first])
        some, wide = np.maximum(n, 1), np.maximum(size, 1)
        rows = np.stack([np.log1p(n), size / some, seen[0] / some, seen[1] / some,
                         seen[2] / some, seen[3] / wide, seen[4] / wide, distinct / some,
                         again / some, n / (seen[5] + 1)], axis=1)
        out[lo:hi] = np.where(n[:, None] > 0, rows, 0)
    return out


class Model(NamedTuple):
    """Bin edges and lookup tables. A score is ``sigmoid(bias + sum of entries)``."""

    edges: list[np.ndarray]
    bias: float
    single: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]


BINS = 16


def _binned(edges: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, i], "right")
                     for i, e in enumerate(edges)], axis=1)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a shallow tree over a table of bins, split along either axis."""
    def value(g: float, w: float) -> float:
        return g / (w + 5.0)

    total_g, total_w = gradient.sum(), weight.sum()
    best, cut = total_g * value(total_g, total_w) + 1e-9, None
    for axis in range(gradient.ndim) if depth else ():
        rest = tuple(a for a in range(gradient.ndim) if a != axis)
        left_g, left_w = (np.cumsum(x.sum(axis=rest))[:-1] for x in (gradient, weight))
        gain = left_g**2 / (left_w + 5.0) + (total_g - left_g)**2 / (total_w - left_w + 5.0)
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, value(total_g, total_w))
    axis, at = cut
    halves = [_tree(g, w, depth - 1) for g, w in zip(
        np.split(gradient, [at], axis), np.split(weight, [at], axis), strict=True)]
    return np.concatenate(halves, axis)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(features: np.ndarray, labels: np.ndarray, cycles: int = 60, pairs: int = 6,
          rate: float = 0.2) -> Model:
    """Boost the single tables, then tables of the pairs that explain most of the rest."""
    n_features = features.shape[1]
    edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, BINS + 1)[1:-1]))
             for i in range(n_features)]
    bins = _binned(edges, features)
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias = float(np.log(share / (1 - share)))
    score = np.full(len(labels), bias)
    single = np.zeros((n_features, BINS))

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _sigmoid(score)
        return (np.bincount(cells, labels - chance, size),
                np.bincount(cells, chance * (1 - chance), size))

    for _ in range(cycles):
        for i in range(n_features):
            step = rate * _tree(*sums(bins[:, i], BINS), depth=2)
            single[i] += step
            score += step[bins[:, i]]
    cells = {(i, j): bins[:, i] * BINS + bins[:, j]
             for i in range(n_features) for j in range(i)}

    def gain(pair: tuple[int, int]) -> float:
        g, w = sums(cells[pair], BINS * BINS)
        return float((g * _tree(g.reshape(BINS, BINS), w.reshape(BINS, BINS), 2).ravel()).sum())

    chosen = sorted(cells, key=lambda p: (-gain(p), p))[:pairs]
    tables = {p: np.zeros((BINS, BINS)) for p in chosen}
    for _ in range(cycles // 2):
        for p in chosen:
            g, w = sums(cells[p], BINS * BINS)
            step = rate * _tree(g.reshape(BINS, BINS), w.reshape(BINS, BINS), depth=2)
            tables[p] += step
            score += step.ravel()[cells[p]]
    return Model(edges, bias, single, [(i, j, t) for (i, j), t in tables.items()])


def predict(model: Model, features: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each row of features."""
    bins = _binned(model.edges, features)
    score = np.full(len(features), model.bias)
    for i, table in enumerate(model.single):
        score += table[bins[:, i]]
    for i, j, table in model.pairs:
        score += table[bins[:, i], bins[:, j]]
    return _sigmoid(score)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """At most ``sample`` texts with their label (``text``, ``label``), chosen by hash.

    The chosen ids are broadcast, which ``sample`` bounds.
    """
    chosen = (labels.filter(F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(sample))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch.column(0))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(list(rows), pa.list_(pa.float64()))],
            names=["label", "features"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality",
        sample: int = 10_000) -> Model | None:
    """Train on at most ``sample`` labelled documents; nothing without both labels.

    Features are computed where the texts are; the driver gets ten numbers of each.
    """
    rows = (labelled_sample(docs, labels, label, sample)
            .mapInArrow(_features, "label int, features array<double>").collect())
    target = np.array([r["label"] for r in rows], float)
    if len(np.unique(target)) < 2:
        return None
    features = np.array([r["features"] for r in rows])
    order = np.lexsort([*features.T, target])  # the same model whatever order rows arrive in
    return train(features[order], target[order])


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a whole text is of good quality.

    Takes ``doc_id`` and ``text``; other columns are ignored and repeated rows
    give repeated results. Null and empty texts are scored as texts without
    words. Without a model every score is 0.5.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = (np.full(batch.num_rows, 0.5) if model is None
                      else predict(model, text_features(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)],
                                             names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        apply, "doc_id long, score double")
