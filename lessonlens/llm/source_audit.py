"""How far the sources of a language differ in their words.

White-space chunks are counted per document, and every distinct chunk of the
whole corpus is cut into terms once. A corpus has far fewer distinct chunks
than words, so pattern matching and most shuffles handle the former only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.storage import cut_lineage

#: Letters A-Z, a-z and every character outside ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]"
#: Rates are whole numbers of billionths.
UNIT = 10**9
#: ASCII characters that belong to no term; chunks are compared without those at their ends.
NO_TERM = "".join(chr(c) for c in range(128) if not chr(c).isalpha())
#: Text counted at a time in a task; a longer text is taken alone and whole.
BLOCK_BYTES = 4 << 20

#: What is known of a name (a chunk or term) in each group: the group, occurrences, documents
#: (3 for more), first and last document. Five 64-bit numbers a group, packed into one value.
NAMED = "name string, counts binary"
FIELDS = 5


class Origins(NamedTuple):
    """The (language, source) groups in order; ``first[i]`` is language i's first group."""

    pairs: list[tuple[str, str]]
    langs: list[str]
    first: list[int]

    @classmethod
    def of(cls, docs: DataFrame) -> Origins:
        """One entry for each group of ``docs``: the pair report has their square as rows."""
        pairs = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
        langs = sorted({lang for lang, _ in pairs})
        return cls(pairs, langs, [next(i for i, p in enumerate(pairs) if p[0] == lang)
                                  for lang in langs] + [len(pairs)])


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def _pack(names: pa.Array, first: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows of NAMED: the groups of row i begin at ``first[i]``."""
    data = np.column_stack(columns).astype("<i8")
    bounds = (np.append(first, len(data)) * data.itemsize * FIELDS).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [names.cast(pa.string()), pa.BinaryArray.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data)])],
        names=["name", "counts"])


def _unpack(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The number of groups of each row, and all groups with their five numbers."""
    column = rows.column("counts")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].view("<i8").reshape(-1, FIELDS)
    return np.diff(bounds) // (8 * FIELDS), values


def _count_chunks(origins: Origins):
    number = {pair: i for i, pair in enumerate(origins.pairs)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in _blocks(whole)):
            split = pc.ascii_split_whitespace(batch.column("text").cast(pa.large_string()))
            chunks = split.flatten().dictionary_encode()
            # Arrow garbles ascii_lower on slices, so it gets the dictionary, not the text.
            cores = pc.ascii_trim(pc.ascii_lower(chunks.dictionary),
                                  characters=NO_TERM).dictionary_encode()
            names, codes = cores.dictionary, cores.indices.to_numpy()[chunks.indices.to_numpy()]
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(split).to_numpy())
            some = (pc.binary_length(names).to_numpy() > 0)[codes]
            if not some.any():
                continue
            held, n = np.unique(doc[some] * len(names) + codes[some], return_counts=True)
            doc, codes = np.divmod(held, len(names))
            origin = np.array([number[p] for p in zip(
                batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                strict=True)])[doc]
            key = codes * len(origins.pairs) + origin
            order = np.argsort(key, kind="stable")  # documents stay in order
            key, rows = key[order], batch.column("row").to_numpy()[doc[order]]
            start = np.flatnonzero(np.diff(key, prepend=-1))
            end = np.append(start[1:], len(key))
            codes, origin = np.divmod(key[start], len(origins.pairs))
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            yield _pack(names.take(pa.array(codes[first])), first, origin,
                        np.add.reduceat(n[order], start), np.minimum(end - start, 3),
                        rows[start], rows[end - 1])
        pa.default_memory_pool().release_unused()
    return count


def _merge_equal(rows: pa.RecordBatch, groups: int) -> pa.RecordBatch:
    """One row for each run of equal names.

    Up to two documents the first and last name all of them, so a document that
    holds a term in several chunks counts once.
    """
    names = rows.column("name")
    new = np.append(True, pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False))
    sizes, values = _unpack(rows)
    origin, n, docs, low, high = values.T
    key = np.repeat(np.cumsum(new) - 1, sizes) * groups + origin
    order = np.argsort(key, kind="stable")
    key, n, docs, low, high = (x[order] for x in (key, n, docs, low, high))
    start = np.flatnonzero(np.diff(key, prepend=-1))
    least, most = np.minimum.reduceat(low, start), np.maximum.reduceat(high, start)
    a, b = (np.repeat(x, np.diff(np.append(start, len(key)))) for x in (least, most))
    between = ((low > a) & (low < b)) | ((high > a) & (high < b))
    found = 1 + (most > least) + np.logical_or.reduceat(between, start)
    run, origin = np.divmod(key[start], groups)
    return _pack(names.filter(pa.array(new)), np.flatnonzero(np.diff(run, prepend=-1)), origin,
                 np.add.reduceat(n, start), np.maximum(np.maximum.reduceat(docs, start), found),
                 least, most)


def _cut_into_terms(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of ``chunks`` for each term in them; most chunks are a single term."""
    names = chunks.column("name")
    mixed = pc.match_substring_regex(names, NOT_TERM).to_numpy(zero_copy_only=False)
    found = [(i, term, times) for i in np.flatnonzero(mixed)
             for term, times in Counter(re.findall(TERM, names[i].as_py())).items()]
    if not found:
        return chunks.filter(pa.array(~mixed))
    row, terms, times = zip(*found, strict=True)
    sizes, values = _unpack(cut := chunks.take(pa.array(row)))
    values = values.copy()
    values[:, 1] *= np.repeat(times, sizes)
    cut = _pack(pa.array(terms), np.cumsum(sizes) - sizes, *values.T)
    return pa.concat_batches([chunks.filter(pa.array(~mixed)), cut])


def _merged(rows: DataFrame, groups: int, then=lambda batch: batch) -> DataFrame:
    """Rows of NAMED with one row for each name, each batch of them passed through ``then``."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the name that the next batch may go on with
        for batch in batches:
            if batch.num_rows:
                if last is not None:
                    batch = pa.concat_batches([last, batch.cast(last.schema)])
                merged = _merge_equal(batch, groups)
                yield then(merged[:-1])
                last = merged[-1:]
        if last is not None:
            yield then(last)
    return rows.repartition("name").sortWithinPartitions("name").mapInArrow(merge, NAMED)


def _keep_common(origins: Origins, min_docs: int):
    lang_of = np.repeat(np.arange(len(origins.langs)), np.diff(origins.first))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            sizes, values = _unpack(batch)
            origin, n, docs = values.T[:3]
            key = np.repeat(np.arange(batch.num_rows), sizes) * len(origins.langs) + lang_of[origin]
            start = np.flatnonzero(np.diff(key, prepend=-1))
            size = np.diff(np.append(start, len(key)))
            kept = np.add.reduceat(docs, start) >= min_docs
            own = np.repeat(kept, size)
            row, lang = np.divmod(key[start[kept]], len(origins.langs))
            bounds = pa.array(np.append(0, np.cumsum(size[kept])).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("name").take(pa.array(row)), pa.array(lang.astype(np.int32)),
                 *(pa.ListArray.from_arrays(bounds, pa.array(x[own])) for x in (origin, n))],
                names=["term", "lang", "origins", "counts"])
    return keep


def _kept_terms(docs: DataFrame, origins: Origins, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` (3 at most) documents of a language, with their counts.

    Counts are shuffled twice, as one row for each distinct name of a block of
    text or partition: by chunk, so that each chunk is cut into terms once, and by term.
    """
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    terms = _merged(numbered.mapInArrow(_count_chunks(origins), NAMED), len(origins.pairs),
                    _cut_into_terms)
    return _merged(terms, len(origins.pairs)).mapInArrow(
        _keep_common(origins, min_docs),
        "term string, lang int, origins array<long>, counts array<long>")


def rate(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * count / total) for 0 <= count <= total, exactly, up to 9e15."""
    out, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _rates(batch: pa.RecordBatch, origins: Origins,
           totals: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each language of a batch: its first group, rows, counts and rates of its groups."""
    langs = batch.column("lang").to_numpy()
    sizes = pc.list_value_length(batch.column("origins")).to_numpy()
    row = np.repeat(np.arange(batch.num_rows), sizes)
    origin = batch.column("origins").flatten().to_numpy()
    count = batch.column("counts").flatten().to_numpy()
    for lang in np.unique(langs):
        first, end = origins.first[lang], origins.first[lang + 1]
        rows, own = np.flatnonzero(langs == lang), langs[row] == lang
        table = np.zeros((len(rows), end - first), np.int64)
        table[np.searchsorted(rows, row[own]), origin[own] - first] = count[own]
        yield lang, first, rows, table, rate(table + 1, totals[first:end])


def _compare_sources(origins: Origins, totals: np.ndarray):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, first, _, _, rates in _rates(batch, origins, totals):
                found = np.array([_divergence(rates[:, [i]], rates).sum(0)
                                  for i in range(rates.shape[1])])
                sums[first] = sums.get(first, 0) + found
        for first, found in sums.items():
            size = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(first, first + size), size).astype(np.int32)),
                 pa.array(np.tile(np.arange(first, first + size), size).astype(np.int32)),
                 pa.array(found.ravel())], names=["origin", "other", "value"])
    return compare


def _typical_terms(origins: Origins, totals: np.ndarray, lang_totals: np.ndarray):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, first, rows, counts, rates in _rates(batch, origins, totals):
                usual = rate(counts.sum(1) + 1, lang_totals[lang])[:, None]
                row, place = np.nonzero((counts > 0) & (rates > usual))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((first + place).astype(np.int32)),
                     batch.column("term").take(pa.array(rows[row])),
                     pa.array(_divergence(rates, usual)[row, place])],
                    names=["origin", "item", "value"])
    return compare


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Distance between the sources of each language, and the terms typical of each source.

    Takes ``text``, ``lang`` and ``source`` (null reads as empty) and ignores
    other columns. Terms are runs of letters, A-Z in lower case; each row of
    ``docs`` is a document, repeated rows too. A language's terms are those in at
    least ``min_docs`` (1 to 3) of its documents, and a term's rate in a group
    is its count plus one over the group's total plus one for each term. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - part ``pair``: every other source of the language, with the sum over all
      terms of (own rate - other rate)^2 / other rate;
    - part ``term``: the ``top`` terms that the source uses more than the whole
      language does, by the same measure. Ties are in order of ``item``.

    A source without terms has pairs but no terms; an empty table has no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                         for c in ("text", "lang", "source")])
    spark, origins = docs.sparkSession, Origins.of(docs)
    kept = cut_lineage(_kept_terms(docs, origins, min_docs))
    totals = np.zeros(len(origins.pairs), np.int64)
    for r in kept.select(F.inline(F.arrays_zip("origins", "counts"))).groupBy("origins").agg(
            F.sum("counts").alias("n")).collect():
        totals[r["origins"]] = r["n"]
    lang_totals = np.array([totals[a:b].sum() for a, b in zip(origins.first, origins.first[1:],
                                                              strict=False)], np.int64)
    for r in kept.groupBy("lang").count().collect():
        totals[origins.first[r["lang"]]:origins.first[r["lang"] + 1]] += r["count"]
        lang_totals[r["lang"]] += r["count"]

    names = spark.createDataFrame([(i, *pair) for i, pair in enumerate(origins.pairs)],
                                  "origin int, lang string, source string")
    others = names.select(F.col("origin").alias("other"), "lang", F.col("source").alias("item"))
    sums = kept.mapInArrow(_compare_sources(origins, totals), "origin int, other int, value long"
                           ).groupBy("origin", "other").agg(F.sum("value").alias("value"))
    pairs = (names.join(others, "lang").filter(F.col("origin") != F.col("other"))
             .join(sums, ["origin", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    order = F.desc("value"), F.asc("item")
    pairs = pairs.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(*order)))
    terms = kept.mapInArrow(_typical_terms(origins, totals, lang_totals),
                            "origin int, item string, value long")
    terms = terms.withColumn("rank", F.row_number().over(
        Window.partitionBy("origin").orderBy(*order))).filter(F.col("rank") <= top)
    return pairs.unionByName(terms.join(names, "origin").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
