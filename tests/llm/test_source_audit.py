"""The source audit against a plain count of every document's terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from lessonlens.llm import source_audit
from tests.support import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, chunk int, origin string"


def plain_audit(rows, top=200):
    """(lang, source, part, item, value, rank) rows by plain counting in whole numbers."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(source_audit.TERM, lower)
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        groups[None] = sum(groups.values(), Counter())
        rates = {}
        for source, c in groups.items():
            total = sum(c[t] for t in kept) + len(kept)
            rates[source] = {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}
        far = lambda p, q: (p - q) ** 2 // q
        for source, p in rates.items():
            if source is None:
                continue
            pairs = [(other, sum(far(p[t], q[t]) for t in kept))
                     for other, q in rates.items() if other not in (None, source)]
            usual = rates[None]
            terms = [(t, far(p[t], usual[t])) for t in kept
                     if groups[source][t] and p[t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, rank)
                        for rank, (item, value) in enumerate(found[:most], 1)]
    return sorted(out)


def audited(df, **settings):
    return sorted(tuple(r) for r in source_audit.source_divergence(df, **settings).select(
        "lang", "source", "part", "item", "value", "rank").collect())


def test_equals_plain_counting_on_odd_rows(spark):
    rows = [("Red-red, RED green", "en", "a"), ("red (green) x1y", "en", "b"), ("green,red", "en", "a"),
            ("x.y x,y", "en", "b"), ("y x", "en", None), (None, "en", "c"), ("", None, None),
            ("één één", "nl", "a"), ("één", "nl", "b"), ("één tw o 😀", "nl", "a"),
            ("only once", "fr", "a"), ("12 34", "fr", "b"), ("red " * 5000 + "green", "en", "b"),
            ("same words", None, "z"), ("same words", None, "z"), ("same words", "", "y")]
    df = spark.createDataFrame([(1, *r, 0, "x") for r in rows], SCHEMA)
    assert audited(df) == plain_audit(rows)
    assert audited(df, top=1) == plain_audit(rows, top=1)


def test_equals_plain_counting_on_documents(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = [tuple(r) for r in df.select("text", "lang", "source").collect()]
    assert audited(df) == plain_audit(rows)


def test_a_term_of_two_documents_in_many_chunks_is_left_out(spark):
    rows = [("word word, word. word;", "en", "a"), ("(word) word! other", "en", "b")]
    df = spark.createDataFrame([(1, *r, 0, "x") for r in rows], SCHEMA)
    assert {r[4] for r in audited(df)} == {0} and len(audited(df)) == 2


def test_an_empty_table_has_no_rows(spark):
    assert audited(spark.createDataFrame([], SCHEMA)) == []


def test_counts_do_not_depend_on_the_size_of_blocks(monkeypatch):
    texts = [f"Été mot{i % 7}x A-b{i % 3}y, {'long ' * (i % 50)}" for i in range(300)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["fr"] * 300, "source": ["a"] * 300,
                                        "row": list(range(300))})
    origins = source_audit.Origins([("fr", "a")], ["fr"], [0, 1])

    def counted():
        found = Counter()
        for b in source_audit._count_chunks(origins)(iter([batch])):
            sizes, values = source_audit._unpack(b)
            for name, n in zip(np.repeat(b.column("name").to_pylist(), sizes), values[:, 1],
                               strict=True):
                found[str(name)] += n
        return found

    whole = counted()
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 500)
    assert counted() == whole == Counter(
        w.strip(",").replace("A", "a") for t in texts for w in t.split())


def test_rates_are_exact_for_large_counts():
    counts = [0, 1, 7, 10**12 + 3, 3 * 10**15]
    totals = [1, 3, 7, 3 * 10**12 + 1, 3 * 10**15 + 11]
    assert source_audit.rate(np.array(counts), np.array(totals)).tolist() == [
        1 + 10**9 * c // t for c, t in zip(counts, totals, strict=True)]
