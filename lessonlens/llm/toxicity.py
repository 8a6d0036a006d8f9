"""Toxicity by weak supervision.

Many voters judge the sampled texts: lexicons, word stems, patterns and the
annotators themselves. A generative label model estimates how accurate each
voter is and which voters repeat each other; its posterior labels train a
linear classifier, which scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.near_duplicates import near_duplicates
from lessonlens.llm.quality_model import labelled_sample
from lessonlens.llm.storage import cut_lineage
from lessonlens.llm.words import BYTE_KEYS, LOWER, blocks, find_words, mix, utf8

#: English abuse by kind; each kind is one voter. Longer words match by their first 8 letters.
LEXICONS = {
    "stupidity": ("idiot", "moron", "stupid", "imbecile", "dumbass", "clown", "braindead"),
    "contempt": ("loser", "pathetic", "worthless", "scum", "trash", "garbage", "lowlife"),
    "disgust": ("disgusting", "vermin", "filthy", "repulsive", "creep"),
}

STEM_BYTES = (4, 5, 6, 8)
_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[128:] = True
_POWERS = np.multiply.accumulate(np.full(max(STEM_BYTES), 0x9E3779B97F4A7C15, np.uint64))


def _stems(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash of the first 4, 5, 6 and 8 bytes of all words that long."""
    words = find_words(data, bounds, _LETTERS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    total = np.zeros(len(text), np.uint64)
    start, length = words.start, words.end - words.start
    for k in range(max(STEM_BYTES)):
        if k:
            long_enough = length > k
            text, total, start, length = (
                x[long_enough] for x in (text, total, start, length))
        total = total + BYTE_KEYS[LOWER[data[start + k]]] * _POWERS[k]
        if k + 1 in STEM_BYTES:
            yield text, mix(total + np.uint64(k + 1))


def stem_of(word: str) -> int:
    """The longest stem of one word, as a signed 64-bit number."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int([h for _, h in _stems(data, np.array([0, len(data)])) if len(h)][-1][0]
               .astype(np.int64))


def matches(texts: pa.Array, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts hold which of the sorted ``stems``: pairs of positions, each once."""
    data, offsets = utf8(texts)
    maybe = np.zeros(1 << 20, bool)
    maybe[stems.view(np.uint64) >> np.uint64(44)] = True
    found = [np.zeros(0, np.int64)]
    for lo, _, part, bounds in blocks(data, offsets):
        for text, hashes in _stems(part, bounds):
            likely = maybe[hashes >> np.uint64(44)]
            text, own = text[likely], hashes[likely].view(np.int64)
            at = np.minimum(np.searchsorted(stems, own), len(stems) - 1)
            same = stems[at] == own
            found.append((text[same] + lo) * len(stems) + at[same])
    pairs = np.unique(np.concatenate(found))
    return pairs // len(stems), pairs % len(stems)


class Model(NamedTuple):
    """Sorted stem hashes, their weights and the score of a text without any."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts that hold each stem, summed over a batch."""
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        label = batch.column(1).to_numpy()
        for lo, _, part, bounds in blocks(data, offsets, 1 << 22):
            found = list(_stems(part, bounds))
            text = np.concatenate([t for t, _ in found])
            stems = np.concatenate([h for _, h in found])
            once = np.unique(stems ^ mix(text.astype(np.uint64)), return_index=True)[1]
            text, stems = text[once], stems[once].view(np.int64)
            names, which = np.unique(stems, return_inverse=True)
            toxic = np.bincount(which, label[text + lo], len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(toxic), pa.array(np.bincount(which) - toxic)],
                names=["stem", "toxic", "other"])


#: How often annotators are taken to be right. It anchors the estimates of all other voters.
ANNOTATORS = 0.95


def posterior(votes: np.ndarray, share: float, rounds: int = 15) -> np.ndarray:
    """Chance that each text is toxic, from votes of 1 (toxic), -1 (not) and 0 (none).

    The last voter is the annotators. Expectation maximisation finds how the
    others vote on toxic and other texts. Voters that agree more than the
    current labels explain are correlated, and share their weight.
    """
    votes, which, copies = np.unique(votes.astype(np.int8), axis=0, return_inverse=True,
                                     return_counts=True)
    known = votes[:, -1] * np.log(ANNOTATORS / (1 - ANNOTATORS)) + np.log(share / (1 - share))
    chance = np.where(votes[:, -1] > 0, ANNOTATORS, 1 - ANNOTATORS)
    votes = votes[:, :-1]
    said = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)
    for _ in range(rounds):
        sides = np.stack([1 - chance, chance]) * copies
        rates = np.stack([sides @ own for own in said], axis=1) + 0.5
        rates /= rates.sum(axis=1, keepdims=True)
        rest = votes - np.stack([1 - chance, chance]).T @ (rates[:, 2] - rates[:, 0])
        product = (rest * copies[:, None]).T @ rest
        spread = np.sqrt(np.diag(product) + 1)
        related = product / spread / spread[:, None]
        np.fill_diagonal(related, 0)
        weight = 1 / (1 + np.where(related > 0.2, related, 0).sum(axis=0))
        ratio = np.log(rates[1] / rates[0]) * weight
        evidence = said[0] @ ratio[0] + said[2] @ ratio[2]  # silence is no evidence
        chance = 1 / (1 + np.exp(-np.clip(evidence + known, -30, 30)))
    return chance[which.ravel()]


def train(text: np.ndarray, stem: np.ndarray, label: np.ndarray, stems: np.ndarray,
          steps: int = 300) -> Model:
    """Label model over all voters, then logistic regression on stems to its posterior."""
    held = np.zeros((len(label), len(stems)), np.int8)
    held[text, stem] = 1
    lexicons = [held[:, np.isin(stems, [stem_of(w) for w in words])].any(axis=1)
                for words in LEXICONS.values()]
    several = held.sum(axis=1) >= 3
    nothing = ~held.any(axis=1)
    votes = np.column_stack([held, *lexicons, several, -1 * nothing, 2 * label - 1])
    share = float(np.clip(label.mean(), 0.01, 0.5))
    target = posterior(votes, share)
    weights, bias = np.zeros(len(stems)), float(np.log(share / (1 - share)))
    size = np.bincount(stem, minlength=len(stems)) * 0.25 + 1
    for _ in range(steps):
        total = bias + np.bincount(text, weights[stem], len(label))
        error = target - 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        weights += 0.5 * (np.bincount(stem, error[text], len(stems)) - 0.02 * weights) / size
        bias += 2 * float(error.mean())
    return Model(stems, weights, bias)


def _without_near_copies(rows: DataFrame) -> DataFrame:
    """One text of each label (``text``, ``label``) from every group of near duplicates.

    Else the words of a text with many copies would look like signs of its label.
    """
    rows = cut_lineage(rows.distinct().withColumn("doc_id", F.xxhash64("text")))
    groups = near_duplicates(rows.select("doc_id", "text").dropDuplicates(["doc_id"]))
    return (rows.join(groups.select("doc_id", "component_id"), "doc_id")
            .groupBy("component_id", "label").agg(F.min_by("text", "doc_id").alias("text"))
            .select("text", "label"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 10_000,
        voters: int = 400) -> Model | None:
    """Learn from at most ``sample`` labelled documents; nothing without both labels.

    Spark counts every stem of the sampled texts. The ``voters`` stems that most
    surely favour toxic texts and occur in 2% of them, and the lexicons, become
    voters; the driver gets only which sampled text holds which of them.
    """
    rows = cut_lineage(_without_near_copies(
        labelled_sample(docs, labels, label, sample).filter(F.col("text").isNotNull())))
    counts = (rows.mapInArrow(_count_stems, "stem long, toxic long, other long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .filter("toxic >= 3"))
    totals = rows.agg(F.sum("label").alias("toxic"),
                      F.sum(1 - F.col("label")).alias("other")).first()
    if not totals["toxic"] or not totals["other"]:
        return None
    odds = (F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1.0))
            - F.log((F.col("other") + 0.5) / (totals["other"] + 1.0)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    chosen = (counts.withColumn("sure", odds / error)
              .filter((F.col("sure") > 2.5) & (odds > 3)
                      & (F.col("toxic") >= 0.02 * totals["toxic"]))
              .orderBy(F.desc("sure"), "stem").limit(voters).collect())
    stems = np.unique(np.array([r["stem"] for r in chosen]
                               + [stem_of(w) for words in LEXICONS.values() for w in words],
                               np.int64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, stem = matches(batch.column(0), stems)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(stem))],
                names=["label", "stems"])

    found = sorted((r["label"], r["stems"]) for r in
                   rows.mapInArrow(held, "label int, stems array<long>").collect())
    text = np.repeat(np.arange(len(found)), [len(r[1]) for r in found])
    stem = np.array([x for r in found for x in r[1]], np.int64)
    return train(text, stem, np.array([r[0] for r in found]), stems)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a whole text is toxic.

    Takes ``doc_id`` and ``text``; other columns are ignored and repeated rows
    give repeated results. Null and empty texts hold no stems and get the
    lowest score. Without a model every score is 0.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, -np.inf)
            if model is not None:
                text, stem = matches(batch.column(1), model.stems)
                total = model.bias + np.bincount(text, model.weights[stem], batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))],
                names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        apply, "doc_id long, score double")
