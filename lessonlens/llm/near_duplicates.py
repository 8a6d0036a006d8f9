"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes yields two signature values, the
smallest and the largest image, so a signature costs half the hash evaluations
of plain MinHash. Bands of the signature find candidates; each link is then
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.components import components
from lessonlens.llm.storage import cut_lineage
from lessonlens.llm.words import blocks, find_words, hash_words, mix, utf8


class Similarity(NamedTuple):
    """What counts as near duplicates, and how candidates are found.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` for
    their sets of ``shingle_words``-word shingles. A pair of similarity s shares
    at least one of ``2 * permutations / band_values`` bands with probability
    ``1 - (1 - s ** band_values) ** bands``: at 0.8 the default misses one pair
    in 300,000.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 48
    band_values: int = 4


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words is one shingle, its whole sequence; a
    text without words has none.
    """
    data, offsets = utf8(texts)
    for _, _, part, bounds in blocks(data, offsets):
        words = find_words(part, bounds)
        hashes = hash_words(words)
        counts = np.diff(words.first)
        for i, n in enumerate(counts):
            own = hashes[words.first[i]:words.first[i + 1]]
            width = min(size, n)
            if not n:
                yield own
                continue
            joined = np.full(n - width + 1, width, np.uint64)
            for k in range(width):
                joined = mix(joined + own[k:n - width + 1 + k])
            yield np.unique(joined)


def min_max_signature(shingles: np.ndarray, starts: np.ndarray,
                      permutations: int) -> np.ndarray:
    """Smallest and largest image of each set under every permutation.

    ``shingles`` holds the non-empty sets one after the other, set i from
    ``starts[i]``. Returns one row per set with the minima, then the maxima.
    """
    keys = np.random.default_rng(11).integers(0, 2**64, (permutations, 2), dtype=np.uint64)
    out = np.empty((2 * permutations, len(starts)), np.uint64)
    for k, (shift, factor) in enumerate(keys):
        image = (shingles ^ shift) * (factor | np.uint64(1))
        out[k] = np.minimum.reduceat(image, starts)
        out[permutations + k] = np.maximum.reduceat(image, starts)
    return out.T


def _fold(values: np.ndarray) -> np.ndarray:
    """One hash of each row's last axis."""
    out = np.zeros(values.shape[:-1], np.uint64)
    for k in range(values.shape[-1]):
        out = mix(out + values[..., k])
    return out


SIGNATURES = ("doc_id long, n_shingles long, set_low long, set_high long, bands array<long>")


def _signatures(how: Similarity):
    bands = 2 * how.permutations // how.band_values

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                sets = list(shingle_sets(rows.column(1), how.shingle_words))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                low, high = np.zeros((2, len(sets)), np.uint64)
                values = np.zeros((0, bands), np.uint64)
                if len(full):
                    joined = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum(sizes[full]) - sizes[full]
                    low[full] = np.add.reduceat(joined, starts)
                    high[full] = np.add.reduceat(mix(joined), starts)
                    signature = min_max_signature(joined, starts, how.permutations)
                    signature = signature[:, :bands * how.band_values]
                    # The band's number keeps equal values of different bands apart.
                    values = mix(_fold(signature.reshape(len(full), bands, how.band_values))
                                 + np.arange(bands, dtype=np.uint64))
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(sizes), pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_low", "set_high", "bands"])
    return sign


def _overlaps(size: int):
    """Sizes of the intersection and union of the shingle sets of two texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, joined = [], []
            for one, other in zip(shingle_sets(batch.column(2), size),
                                  shingle_sets(batch.column(3), size), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                shared.append(both)
                joined.append(len(one) + len(other) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(shared, pa.int64()),
                 pa.array(joined, pa.int64())], names=["a", "b", "shared", "joined"])
    return compare


def confirmed(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    compared = (pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b")
                .mapInArrow(_overlaps(how.shingle_words),
                            "a long, b long, shared long, joined long"))
    return compared.filter(100 * F.col("shared") >= how.percent * F.col("joined")).select("a", "b")


def _similar_in_block(texts: pa.Array, components_of: np.ndarray,
                      how: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar texts of different components, by counting shared shingles.

    Set sizes and a 0/1 matrix of the shingles that occur in two texts or more
    give all intersections of the block by matrix products, a slice of the
    shingles at a time.
    """
    sets = list(shingle_sets(texts, how.shingle_words))
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[columns] > 1
    rows = rows[shared]
    _, columns = np.unique(columns[shared], return_inverse=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        lo, hi = np.searchsorted(columns, [at, at + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[rows[lo:hi], columns[lo:hi] - at] = 1
        both += part @ part.T
    joined = sizes[:, None] + sizes[None, :] - both
    similar = (100 * both >= how.percent * joined) & (
        components_of[:, None] != components_of[None, :])
    return np.nonzero(np.triu(similar, 1))


def _block_links(how: Similarity):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_groups(batches):
            one, other = _similar_in_block(
                block.column("text"), block.column("component").to_numpy(), how)
            ids = block.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[one]), pa.array(ids[other])],
                                             names=["a", "b"])
    return link


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal first column, from batches in its order."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        keys = held.column(0).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for lo, hi in zip([0, *cuts[:-1]], cuts, strict=False):
            yield held.slice(lo, hi - lo)
        held = held.slice(cuts[-1]) if len(cuts) else held
    if held is not None and held.num_rows:
        yield held


#: Buckets of up to so many classes are searched pair by pair, larger ones in blocks.
SMALL_BUCKET = 16
BLOCK_TEXTS = 256


def _family_links(members: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Links between components within large buckets (``bucket``, ``doc_id``, ``component``).

    Components that meet in such buckets form a family of similar texts. Its
    members are dealt into blocks, and every two blocks meet in one task, which
    returns only the links it confirms.
    """
    lowest = members.groupBy("bucket").agg(F.min("component").alias("b"))
    families = components(members.join(lowest, "bucket")
                          .select(F.col("component").alias("a"), "b").distinct())
    dealt = (members.select("doc_id", "component").distinct()
             .join(families.select(F.col("node").alias("component"),
                                   F.col("component").alias("family")), "component", "left")
             .withColumn("family", F.coalesce("family", "component")))
    sized = dealt.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (dealt.join(sized, "family").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell"), "doc_id", "component"))
    return (cells.join(texts, "doc_id").select("cell", "doc_id", "component", "text")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_block_links(how), "a long, b long"))


def _links(classes: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Confirmed links that connect all similar ``classes`` (``doc_id``, ``bands``).

    First every class is compared with one candidate, the smallest in its
    buckets. That joins a large group of near copies without comparing its
    members pairwise. Only buckets that still hold several components are then
    searched for further links, between different components.
    """
    entries = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (entries.groupBy("bucket").agg(F.min("doc_id").alias("first"),
                                            F.max("doc_id").alias("last"))
              .filter("first < last").select("bucket", "first"))
    buckets = cut_lineage(entries.join(shared, "bucket"))
    nearest = (buckets.filter("first < doc_id").groupBy("doc_id").agg(F.min("first").alias("a"))
               .withColumnRenamed("doc_id", "b"))
    links = cut_lineage(confirmed(nearest, texts, how))
    members = (buckets.select("bucket", "doc_id")
               .join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high"),
                                           F.count("*").alias("size"))
             .filter("low < high").select("bucket", "size"))
    unsettled = cut_lineage(members.join(mixed, "bucket"))
    few = unsettled.filter(F.col("size") <= SMALL_BUCKET)
    one = few.select("bucket", F.col("doc_id").alias("a"), F.col("component").alias("ca"))
    other = few.select("bucket", F.col("doc_id").alias("b"), F.col("component").alias("cb"))
    pairs = (one.join(other, "bucket").filter("ca < cb")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
             .join(nearest.select("a", "b"), ["a", "b"], "left_anti"))
    many = unsettled.filter(F.col("size") > SMALL_BUCKET).drop("size")
    return (links.unionByName(confirmed(pairs, texts, how))
            .unionByName(_family_links(many, texts, how)))


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Group near-duplicate documents (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (the smallest ``doc_id`` reachable over
    links, itself included) and ``kept`` (true for that smallest document).
    A-Z count as lower case. A document without words, or with a null text,
    has no shingles and is linked with nothing. Repeated rows get equal
    results. Other columns are ignored.

    Documents with equal shingle sets form one class and only its smallest
    document is searched and compared, so copies cost nothing beyond their
    signature, however many there are.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(texts.mapInArrow(_signatures(how), SIGNATURES))
    full = signed.filter("n_shingles > 0")
    classes = full.groupBy("set_low", "set_high").agg(F.min("doc_id").alias("class_id"))
    bands = (full.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", "bands"))
    found = components(_links(bands, texts, how))
    members = classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return (signed.drop("bands").join(members, ["set_low", "set_high"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
