"""Packing documents into fixed-length token sequences with little padding.

Shortest-pack-first over the length histogram: only the number of pieces of
each length reaches the driver, so planning costs the same for a thousand
documents and for a trillion. Pieces find their place by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"

#: A word of letters, perhaps with marks behind it: these are two parts to the tokenizer.
PLAIN_WORD = re.compile("([a-z\u00e0-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\\[-`{-~]*)")
#: Byte-level vocabularies write bytes without a printable character of their own as others.
_unprintable = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_unprintable)}

#: Word encodings a worker process remembers, over all its tasks, before it starts afresh.
KNOWN_WORDS = 800_000

#: Parts into which the pieces of one length are dealt before they are ranked.
RANK_PARTS = 256


class WordIds(dict):
    """Token ids of words (UTF-8, as packed ids), encoded when first asked for.

    The vocabulary is asked directly for plain words, which is three times as fast.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.vocabulary = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        plain = PLAIN_WORD.fullmatch(text := word.decode())
        if plain is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif plain[2]:
            ids = None
        else:
            if not text.isascii():
                text = word.decode("latin-1").translate(BYTE_CHARACTERS)
            ids = [token.id for token in self.vocabulary.tokenize(text)]
        found = (self[plain[1].encode()] + self[plain[2].encode()] if ids is None
                 else struct.pack(f"<{len(ids)}I", *ids))
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found


_known: dict[str, WordIds] = {}


def _known_words(tokenizer_json: str) -> WordIds:
    """What this worker process knows; tasks must ask the module, as they get copies of its variables."""
    if tokenizer_json not in _known:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        _known[tokenizer_json] = WordIds(Tokenizer.from_str(tokenizer_json))
    return _known[tokenizer_json]


def _encode(tokenizer_json: str, sequence_tokens: int):
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    step = 4 * sequence_tokens

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _known_words(tokenizer_json).__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                out: list[tuple] = []
                for doc_id, text in zip(*(c.to_pylist() for c in rows.columns[:2]), strict=True):
                    text = text or b""
                    # Letter case is dropped anyway; a mark such as <|name|> must keep its own.
                    words = (text if b"<|" in text else text.lower()).split()
                    ids = b"".join(map(ids_of, words)) + end
                    for start in range(0, len(ids), step):
                        piece = ids[start:start + step]
                        out.append((doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns[:4]]
                    + [pa.array(columns[4], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])
    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str,
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every whole text, with an end mark, cut to the sequence length.

    Takes ``doc_id`` and ``text`` and ignores other columns; returns
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). A null or empty
    text is its end mark alone. Repeated rows give repeated pieces.

    The tokenizer must be a byte-level one that drops white space between words and
    parts letters from marks, as those with word-end vocabularies do: each word is
    then encoded once per worker and looked up afterwards.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        encode = _encode(f.read(), sequence_tokens)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(encode, PIECES)


class Plan(NamedTuple):
    """Where pieces go: one entry for a run of ranks of one length.

    Piece ``rank`` of ``length`` belongs to the entry with the greatest
    ``first_rank`` up to it. The entry fills sequences from ``sequence`` on,
    ``copies`` pieces in each from ``offset`` on. Entries are in order of
    length and first rank.
    """

    length: np.ndarray
    first_rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    copies: np.ndarray


def plan_packs(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> Plan:
    """Pack a length histogram, longest pieces first, into the emptiest packs that fit.

    Packs of equal contents are kept as a pattern: free room, number of packs
    and first sequence. Pieces of one length go to the packs with the most room
    left, as if placed one by one; a new pack is opened when none has room.
    """
    free, packs, first = (np.zeros(0, np.int64) for _ in range(3))
    opened, entries = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        room = np.where(free >= length, free // length, 0)
        copies = room
        if int((room * packs).sum()) > left:
            # The level down to which taking one piece after another fills the packs.
            low, high = length, sequence_tokens + 1
            while high - low > 1:
                level = (low + high) // 2
                if int((packs * np.maximum(0, (free - level) // length + 1)).sum()) >= left:
                    low = level
                else:
                    high = level
            copies = np.maximum(0, (free - low - 1) // length + 1)
            rest = left - int((packs * copies).sum())
            at_level = np.flatnonzero((free >= low) & ((free - low) % length == 0))
            before = np.cumsum(packs[at_level]) - packs[at_level]
            more = np.clip(rest - before, 0, packs[at_level])
            split = at_level[(more > 0) & (more < packs[at_level])]
            copies = copies.copy()
            copies[at_level[more > 0]] += 1
            for i in split:  # one pattern at most
                n = int(more[at_level == i][0])
                free, copies = np.append(free, free[i]), np.append(copies, copies[i] - 1)
                first, packs = np.append(first, first[i] + n), np.append(packs, packs[i] - n)
                packs[i] = n
        for i in np.flatnonzero(copies):
            entries.append((length, rank, first[i], sequence_tokens - free[i], copies[i]))
            rank += int(packs[i] * copies[i])
        free = free - copies * length
        left -= rank
        per_pack = sequence_tokens // length
        for number, each in ((left // per_pack, per_pack), (1, left % per_pack)):
            if number and each:
                entries.append((length, rank, opened, 0, each))
                rank += number * each
                free = np.append(free, sequence_tokens - each * length)
                packs, first = np.append(packs, number), np.append(first, opened)
                opened += number
        useful = free > 0
        free, packs, first = free[useful], packs[useful], first[useful]
    return Plan(*np.array(sorted(entries), np.int64).reshape(-1, 5).T)


def _place(plan: Plan):
    """Replace the rank of each piece by its sequence and offset."""
    lengths = np.unique(plan.length)
    starts = np.searchsorted(plan.length, lengths)
    ends = np.searchsorted(plan.length, lengths, "right")
    bounds = {int(n): (a, b) for n, a, b in zip(lengths, starts, ends, strict=True)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            entry = np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                own, (a, b) = length == n, bounds[int(n)]
                entry[own] = a + np.searchsorted(plan.first_rank[a:b], rank[own], "right") - 1
            inside = rank - plan.first_rank[entry]
            sequence = plan.sequence[entry] + inside // plan.copies[entry]
            offset = plan.offset[entry] + inside % plan.copies[entry] * length
            kept = [i for i, name in enumerate(batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(sequence), pa.array(offset)],
                names=[*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])
    return place


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there, gapless from 0.

    ``pieces`` has ``doc_id``, ``start``, ``length`` (1 to ``sequence_tokens``)
    and any other columns, which are kept; it is read twice, so pass a written
    table where it is costly. An empty table gives an empty result.

    A piece's rank among those of its length is its place within one of 256
    parts, plus the sizes of the parts before; a length that a third of all
    pieces share is ranked by as many tasks.
    """
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS)))
    parts = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in
              parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    ranked = (dealt.withColumn("within", within)
              .join(parts.select("length", "part", before.alias("before")), ["length", "part"])
              .select(*pieces.columns, (F.col("before") + F.col("within") - 1).alias("rank")))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(_place(plan_packs(counts, sequence_tokens)), schema)
