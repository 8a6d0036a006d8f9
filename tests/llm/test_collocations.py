"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from lessonlens.llm.collocations import collocations
from tests.support import data_dir

SCHEMA = "text string, lang string, a string, phrase string"


def plain_phrases(rows, top, least, covered):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        long = {}
        for p, a in f.items():
            if a >= least:
                for size in range(2, len(p)):
                    for i in range(len(p) - size + 1):
                        long[p[i:i + size]] = max(long.get(p[i:i + size], 0), a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * long.get(p, 0) < covered * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def mined(df, **settings):
    return sorted(tuple(r) for r in collocations(df, **settings).collect())


def test_equals_plain_counting_for_any_width(spark):
    rng = random.Random(5)
    names = ["New York", "city of", "the", "a b c d e", "É ü", "x-1", "of the", "red"]
    rows = [(" ".join(rng.choice(names) + rng.choice(["", "", ",", "\n", "\t"]) for _ in range(60)),
             rng.choice(["en", "en", "de", None])) for _ in range(80)]
    rows += [(None, "en"), ("", None), ("one", "fr"), ("same same same same same " * 40, "nl")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    want = plain_phrases(rows, 12, 5, 80)
    assert mined(df, top=12, least=5) == want
    assert mined(df, top=12, least=5, width=60) == want


def test_equals_plain_counting_on_documents(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = [tuple(r) for r in df.select("text", "lang").collect()]
    assert mined(df, top=300) == plain_phrases(rows, 300, 30, 80)


def test_an_empty_table_has_no_rows(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
