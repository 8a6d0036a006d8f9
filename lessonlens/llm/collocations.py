"""Phrases whose words belong together, grown best first from pairs of words.

A phrase of two to four words scores high if it is frequent next to the parts
it can be cut into. Growing a phrase can only lower its frequency, so the
frequencies of a phrase and of its first word bound the score of all longer
phrases that begin with it. Only phrases whose bound reaches the worst phrase
in the result are grown; the rest of the search tree is never counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm import words
from lessonlens.llm.storage import cut_lineage

#: Characters that end a piece of text; no phrase crosses them. Space and tab part words.
ENDS = b".,;:!?\n\v\f\r"
BELONGS = np.ones(256, bool)
BELONGS[list(ENDS + b" \t")] = False
ENDS_PIECE = np.zeros(256, np.int64)
ENDS_PIECE[list(ENDS)] = 1

LONGEST = 4
#: Phrases grown with one reading of the corpus, for each language and in all.
WIDTH, MOST_GROWN = 20_000, 200_000
#: Bits of the filter that keeps pairs of frequent words. More words than bits only let
#: more pairs through, which the exact counts then drop.
FILTER_BITS = 1 << 25
BITMAP_BITS = 32768

OPEN, KEPT, DROPPED = 0, 1, 2


class Tokens(NamedTuple):
    """Words of a block: codes into ``names``, language, and whether the next one follows on."""

    names: pa.Array
    codes: np.ndarray
    langs: pa.Array
    lang: np.ndarray
    joined: np.ndarray


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        data, offsets = words.utf8(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        for at, to, block, bounds in words.blocks(data, offsets):
            block = words.LOWER[block]
            found = words.find_words(block, bounds, BELONGS)
            if not len(found.start):
                continue
            ends = np.append(0, np.cumsum(found.end - found.start)).astype(np.int64)
            names = pa.LargeStringArray.from_buffers(
                len(found.start), pa.py_buffer(ends), pa.py_buffer(block[BELONGS[block]]))
            names = names.dictionary_encode()
            text = np.repeat(np.arange(at, to), np.diff(found.first))
            piece = np.cumsum(ENDS_PIECE[block])[found.start]
            joined = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)
            yield Tokens(names.dictionary, names.indices.to_numpy(), langs.dictionary,
                         langs.indices.to_numpy()[text].astype(np.int64), joined)
        pa.default_memory_pool().release_unused()


def _rows(langs: pa.Array, lang: np.ndarray, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": langs.take(pa.array(lang)), **columns})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for t in _tokens(batches):
        key, n = np.unique(t.lang * len(t.names) + t.codes, return_counts=True)
        lang, code = np.divmod(key, len(t.names))
        yield _rows(t.langs, lang, phrase=t.names.take(pa.array(code)).cast(pa.string()), a=n)
        lang, n = np.unique(t.lang, return_counts=True)
        yield _rows(t.langs, lang, phrase=[""] * len(lang), a=n)  # all words


def _count_pairs(frequent: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _tokens(batches):
            names = t.names.cast(pa.large_binary()).to_pylist()
            hashes = np.fromiter(map(crc32, names), np.int64, len(names)) % FILTER_BITS
            known = (frequent[hashes >> 3] >> (hashes & 7) & 1).astype(bool)[t.codes]
            first = np.flatnonzero(t.joined[:-1] & known[:-1] & known[1:])
            size = len(names)
            key, n = np.unique((t.lang[first] * size + t.codes[first]) * size + t.codes[first + 1],
                               return_counts=True)
            key, b = np.divmod(key, size)
            lang, a = np.divmod(key, size)
            phrase = pc.binary_join_element_wise(t.names.take(pa.array(a)),
                                                 t.names.take(pa.array(b)),
                                                 pa.scalar(" ", pa.large_string()))
            yield _rows(t.langs, lang, phrase=phrase.cast(pa.string()), a=n)
    return count


def _word_filter(frequent: DataFrame) -> np.ndarray:
    """A bit for the checksum of each frequent word."""
    place = F.crc32(F.col("phrase").cast("binary")) % FILTER_BITS + 1
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in frequent.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        at = (r["bucket"] - 1) * BITMAP_BITS // 8
        bits[at:at + BITMAP_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _count_neighbours(phrases: list[str]):
    """Words before and after each of ``phrases`` (two or three words, all different)."""
    split = [p.split(" ") for p in phrases]
    vocabulary = sorted({w for p in split for w in p})
    number = {w: i for i, w in enumerate(vocabulary)}
    keys = {}
    for size in (2, 3):
        own = [(sum(number[w] * len(vocabulary)**(size - 1 - i) for i, w in enumerate(p)), at)
               for at, p in enumerate(split) if len(p) == size]
        keys[size] = np.array(sorted(own), np.int64).reshape(-1, 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary, pa.large_string())
        for t in _tokens(batches):
            ids = pc.fill_null(pc.index_in(t.names, wanted), -1).to_numpy().astype(np.int64)[t.codes]
            found = []
            for size, own in keys.items():
                if not len(own) or len(ids) < size:
                    continue
                count = len(ids) - size + 1
                whole, key = np.ones(count, bool), np.zeros(count, np.int64)
                for i in range(size):
                    whole &= ids[i:i + count] >= 0
                    whole &= t.joined[i:i + count] | (i == size - 1)
                    key = key * len(vocabulary) + ids[i:i + count]
                at = np.flatnonzero(whole)
                place = np.minimum(np.searchsorted(own[:, 0], key[at]), len(own) - 1)
                same = own[place, 0] == key[at]
                at, phrase = at[same], own[place[same], 1]
                for after, near, follows in ((1, at + size, t.joined[at + size - 1]),
                                             (0, at - 1, (at > 0) & t.joined[at - 1])):
                    found.append(((t.lang[at[follows]] * len(phrases) + phrase[follows]) * 2
                                  + after) * len(t.names) + t.codes[near[follows]])
            if found:
                key, n = np.unique(np.concatenate(found), return_counts=True)
                key, word = np.divmod(key, len(t.names))
                key, after = np.divmod(key, 2)
                lang, phrase = np.divmod(key, len(phrases))
                yield _rows(t.langs, lang, number=phrase, after=after.astype(bool),
                            word=t.names.take(pa.array(word)).cast(pa.string()), a=n)
    return count


def _times(count: Column, factor: int) -> Column:
    return count.cast("decimal(20,0)") * F.lit(factor)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the worst cut, and the ``bound`` of longer phrases.

    ``counts`` has the frequency ``a`` of every part. A pair of a frequent word
    is one of many, so joins are left to adaptive execution to split.
    """
    parts = F.split("phrase", " ")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)))
            .withColumn("left", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(parts, F.col("k") + 1, F.lit(LONGEST)), " ")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    whole = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    ratio = F.expr("(cast(a as decimal(20,0)) * 2000000) div (l + r)")
    first = F.max(F.when(F.col("k") == 1, F.col("l")))
    return (whole.groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct(ratio.alias("score"), "k", "l", "r")).alias("worst"),
                 first.alias("head"))
            .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score",
                    F.expr("(cast(a as decimal(20,0)) * 2000000) div (head + a)").alias("bound")))


def _next_to_grow(pool: DataFrame, top: int, width: int) -> list:
    """The open phrases with the best bounds that may still change the result, best first."""
    ranked = pool.filter(F.col("state") == KEPT).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))))
    last = ranked.filter(F.col("rank") <= top).filter(F.col("rank") == top).select(
        "lang", F.struct("score", "a").alias("last"))
    best = F.struct(F.col("bound").alias("score"), "a")
    reach = (pool.filter(F.col("state") == OPEN).join(last, "lang", "left")
             .filter(F.col("last").isNull() | (best >= F.col("last")))
             .withColumn("rank", F.row_number().over(
                 Window.partitionBy("lang").orderBy(F.desc("bound"), F.desc("a"), "phrase")))
             .filter(F.col("rank") <= width))
    return reach.select("rank", "lang", "phrase").orderBy("rank", "lang").limit(MOST_GROWN).collect()


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, covered: int = 80,
                 width: int = WIDTH) -> DataFrame:
    """The ``top`` phrases of two to four words in each language.

    Takes ``text`` (null: empty) and ``lang`` (null: ``und``); other columns are
    ignored and repeated rows count each time. Text is lower-cased in A-Z and
    parted at ``.,;:!?`` and line breaks; words are what space and tab part.
    A phrase needs ``least`` occurrences ``a``. Of the ways to cut it in two,
    with frequencies ``l`` and ``r`` of the parts, the lowest 2000000 a / (l + r)
    is its score. A phrase is left out if a longer one that contains it has
    ``covered`` percent of its occurrences. Returns ``lang``, ``rank`` (from 1;
    ties by ``a``, then by phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``. Languages without such phrases have no rows.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    spark, schema = docs.sparkSession, "lang string, phrase string, a long"

    def counted(count) -> DataFrame:
        return docs.mapInArrow(count, schema).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))

    single = cut_lineage(counted(_count_words).filter(
        (F.col("a") >= least) | (F.col("phrase") == "")))
    totals = single.filter(F.col("phrase") == "").select("lang", F.col("a").alias("n"))
    single = single.filter(F.col("phrase") != "")
    pairs = cut_lineage(counted(_count_pairs(_word_filter(single))).filter(F.col("a") >= least))
    counts = single.unionByName(pairs)
    pool = cut_lineage(_scored(pairs, counts).withColumn("state", F.lit(OPEN)))
    size = F.size(F.split("phrase", " "))
    while chosen := _next_to_grow(pool, top, width):
        # The last two words of a triple are grown too: their triples are parts of its longer ones.
        grown = {(r["lang"], p) for r in chosen for p in (
            [r["phrase"]] + [r["phrase"].split(" ", 1)[1]] * (r["phrase"].count(" ") == 2))}
        phrases = sorted({p for _, p in grown})
        number = {p: i for i, p in enumerate(phrases)}
        asked = spark.createDataFrame([(lang, number[p], p) for lang, p in grown],
                                      "lang string, number long, phrase string")
        near = docs.mapInArrow(_count_neighbours(phrases),
                               "lang string, number long, after boolean, word string, a long")
        near = cut_lineage(near.groupBy("lang", "number", "after", "word")
                           .agg(F.sum("a").alias("a")).filter(F.col("a") >= least)
                           .join(asked, ["lang", "number"]))
        longest = asked.select("lang", "phrase").join(
            near.groupBy("lang", "phrase").agg(F.max("a").alias("longest")),
            ["lang", "phrase"], "left").withColumn("asked", F.lit(True))
        part = _times(F.coalesce("longest", F.lit(0)), 100) >= _times(F.col("a"), covered)
        settled = pool.join(longest, ["lang", "phrase"], "left").withColumn("state", F.when(
            F.col("asked") & (F.col("state") == OPEN), F.when(part, DROPPED).otherwise(KEPT))
            .otherwise(F.col("state"))).select(*pool.columns)
        longer = near.filter("after").select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a")
        triples = (pool.select("lang", "phrase", "a").filter(size == 3)
                   .unionByName(longer.filter(size == 3)).distinct())
        new = _scored(longer.join(pool, ["lang", "phrase"], "left_anti"),
                      counts.unionByName(triples))
        pool = cut_lineage(settled.unionByName(
            new.withColumn("state", F.when(size == LONGEST, KEPT).otherwise(OPEN))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (pool.filter(F.col("state") == KEPT).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
