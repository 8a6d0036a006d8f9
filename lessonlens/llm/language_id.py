"""Language identification with a byte convolutional network.

Filters of several widths run over the bytes of fixed-length windows; each
filter's strongest response in a window feeds a softmax over the languages.
The network is trained here with numpy on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.words import blocks, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8

#: Bytes as the network sees them: 0 for ASCII other than letters, letters without
#: case, then every byte of a multi-byte character for itself.
CLASSES = np.zeros(256, np.uint8)
CLASSES[ord("a"):ord("z") + 1] = CLASSES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
CLASSES[128:] = np.arange(27, 155)
N_CLASSES = 155


class Network(NamedTuple):
    """Trained weights. ``filters[w]`` has a row of responses per offset and byte class."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows, as columns, and the text each belongs to.

    A text is cut into windows side by side. The last one is filled up with
    zeros, and so are the few places after each window that wide filters see.
    """
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[text] + number * WINDOW
    length = np.minimum(WINDOW, offsets[text + 1] - start)
    place = np.arange(WINDOW + max(WIDTHS) - 1)[:, None]
    at = np.minimum(start + place, max(len(data) - 1, 0))
    return np.where(place < length, CLASSES[data[at]], 0), text


def _lookup_tables(filters: list[np.ndarray]) -> list[list[tuple[int, bool, np.ndarray]]]:
    """For each width: offset, whether two bytes are looked up at once, and responses.

    The responses to two neighbouring bytes are summed beforehand, which is the
    same convolution with half the additions.
    """
    out = []
    for width, own in zip(WIDTHS, filters, strict=True):
        pairs = [(k, True, (own[k][:, None] + own[k + 1][None]).reshape(-1, own.shape[2]))
                 for k in range(0, width - 1, 2)]
        out.append(pairs + ([(width - 1, False, own[width - 1])] if width % 2 else []))
    return out


def _pooled(codes: np.ndarray, tables: list[list[tuple[int, bool, np.ndarray]]]) -> np.ndarray:
    """Strongest response of every filter in every window."""
    codes = codes.astype(np.intp)
    pairs = codes[:-1] * N_CLASSES + codes[1:]
    out = []
    for own in tables:
        total = None
        for k, two, table in own:
            part = np.take(table, (pairs if two else codes)[k:k + WINDOW], axis=0)
            total = part if total is None else np.add(total, part, out=total)
        out.append(total.max(axis=0))
    return np.concatenate(out, axis=1)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 8, batch: int = 64) -> Network:
    """Fit the network with Adam on the first windows of labelled texts."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(5)
    codes, text = windows(*utf8(pa.array(texts, pa.string())))
    target = np.array([languages.index(x) for x in labels])[text]
    filters = [rng.normal(0, 0.3, (w, N_CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    parts = [*filters, weights, bias]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(codes.shape[1])
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            part, grads, best, pooled = codes[:, chosen].astype(np.intp), [], [], []
            for width, own in zip(WIDTHS, filters, strict=True):
                response = sum(own[k][part[k:k + WINDOW]] for k in range(width))
                where = response.argmax(axis=0)
                best.append(where)
                pooled.append(np.take_along_axis(response, where[None], 0)[0])
            features = np.concatenate(pooled, axis=1)
            error = _softmax(features @ weights + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = error @ weights.T
            column = np.arange(len(chosen))[:, None]
            for i, (width, own) in enumerate(zip(WIDTHS, filters, strict=True)):
                grad = np.zeros_like(own)
                for k in range(width):
                    np.add.at(grad[k], (part[best[i] + k, column], np.arange(FILTERS)[None]),
                              back[:, i * FILTERS:(i + 1) * FILTERS])
                grads.append(grad)
            grads += [features.T @ error, error.sum(axis=0)]
            step += 1
            for value, grad, m, v in zip(parts, grads, first, second, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return Network(languages, filters, weights, bias)


def fit(labelled: DataFrame, sample: int = 4000) -> Network:
    """Train on at most ``sample`` rows of ``text`` and ``lang``, chosen by hash.

    Only the sample reaches the driver: up to two windows from the start of each text.
    """
    text = F.substring("text", 1, 2 * WINDOW)
    rows = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", text.alias("text"), F.xxhash64("text").alias("order"))
            .orderBy("order", "lang").limit(sample).collect())
    if not rows:
        return Network([], [], np.zeros(0), np.zeros(0))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def _predict(network: Network):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _lookup_tables(network.filters)
        for batch in batches:
            has_letter = batch.column(2).to_numpy(zero_copy_only=False)
            best = np.zeros(batch.num_rows, np.int64)
            score = np.zeros(batch.num_rows)
            data, offsets = utf8(batch.column(1))
            for lo, hi, part, bounds in blocks(data, offsets, 1 << 16):
                total = np.zeros((hi - lo, len(network.languages)))
                codes, text = windows(part, bounds)
                for at in range(0, len(text), 256):
                    own = codes[:, at:at + 256]
                    chances = _softmax(_pooled(own, tables) @ network.weights
                                       + network.bias)
                    np.add.at(total, text[at:at + 256],
                              chances * (own[:WINDOW] > 0).sum(axis=0)[:, None])
                best[lo:hi] = total.argmax(axis=1)
                score[lo:hi] = total.max(axis=1) / np.maximum(total.sum(axis=1), 1)
            names = np.where(has_letter, np.array(network.languages, object)[best], "und")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()),
                 pa.array(np.where(has_letter, np.minimum(score, 1), 0.0))],
                names=["doc_id", "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Takes ``doc_id`` and ``text``; other columns are ignored and repeated rows
    give repeated results. A text's score is the mean chance of its language
    over all its windows, weighted by their letters. A null text or one without
    letters is ``und`` with score 0, and so is every text if nothing was learned.
    """
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       has_letter.alias("has_letter"))
    if not network.languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_predict(network), "doc_id long, lang_pred string, score double")
