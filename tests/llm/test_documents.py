"""Operators on document texts, against brute force, round trips and held-out rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from lessonlens.llm import (language_id, mixing, near_duplicates, packing, quality_model,
                            quality_rules, toxicity)

SCHEMA = "doc_id long, text string, size string, rank string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def odd_texts():
    """Texts made up for the tests: empty, repeated, long, without words or letters."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    near = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in (3, 50, 119)]
    return [None, "", " \n\t ", "one", "ONE", "a b", "12 34 !!", " ".join(base), *near,
            " ".join(base).upper().replace("W", "w"), "x y z " * 900, "same line\nsame line\n\nend",
            "é è <|endoftext|> it's", " ".join(rng.choice(words) for _ in range(9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_brute_force(docs, no_docs):
    found = quality_rules.quality_rules(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        want = counted(odd_texts()[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    assert quality_rules.quality_rules(no_docs).isEmpty()


def test_near_duplicates_match_brute_force(docs, no_docs):
    how = near_duplicates.Similarity(shingle_words=3, percent=85, permutations=40)
    sets = []
    for text in odd_texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(3, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
                    if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicates(docs, how).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(no_docs).isEmpty()


def test_many_different_copies_are_linked_through_blocks(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(60)]
    texts = []
    for _ in range(60):  # made-up variants of one text, some linked only by others
        words = list(base)
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(60)] = f"n{rng.randrange(9000)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 3]) for i in range(58)} for w in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)],
                                 "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows, near_duplicates.Similarity(3, 85, 40))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_packed_pieces_restore_every_document(docs, no_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = packing.pack(packing.token_pieces(docs, TOKENIZER)).toPandas()
    for i, text in enumerate(odd_texts()):
        own = found[found.doc_id == i].sort_values("start")
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert zlib.crc32(b"".join(own.ids)) == zlib.crc32(want.tobytes())
        assert (own.doc_tokens == len(want)).all()
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 4096
    assert packing.pack(packing.token_pieces(no_docs, TOKENIZER)).isEmpty()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_words_are_encoded_as_in_their_text_and_remembered_over_tasks():
    text = "don't it's, word word, word,'s été, über.%%% naïve_x a\u0301b ß! <| x1,2 'tis\u00a0so ÷a ÿ~^` Été"
    with open(TOKENIZER, encoding="utf-8") as f:
        tokenizer_json = f.read()
    # A task gets such a copy of the function.
    task = cloudpickle.loads(cloudpickle.dumps(packing._encode(tokenizer_json, 4096)))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text.encode(), text[:60].encode()]})
    found = [ids for b in task(iter([batch])) for ids in b.column("ids").to_pylist()]
    encode = Tokenizer.from_file(TOKENIZER).encode
    assert found == [np.array([*encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes()
                     for t in (text, text[:60])]
    assert len(packing._known[tokenizer_json]) > 10


def test_packing_plan_fills_sequences():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.minimum(4096, rng.lognormal(6, 1, 50_000).astype(int) + 1),
                                return_counts=True)
    plan = packing.plan_packs(dict(zip(lengths.tolist(), counts.tolist(), strict=True)))
    assert plan.sequence.max() < 1.01 * (lengths * counts).sum() / 4096
    same = packing.plan_packs({1: 1_000_000})
    assert same.sequence.max() <= 1_000_000 // 4096


def test_language_of_held_out_texts(spark, docs, no_docs):
    rng = random.Random(2)
    syllables = {"aa": ["the", "ing", "tion"], "bb": ["sch", "ung", "keit"]}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(known.filter("doc_id < 200"))
    found = language_id.identify(known.filter("doc_id >= 200"), network).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.95
    odd = {r.doc_id: r for r in language_id.identify(docs, network).collect()}
    assert [i for i, r in odd.items() if r.lang_pred == "und"] == [0, 1, 2, 6]
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language_id.identify(no_docs, network).isEmpty()
    nothing = language_id.fit(known.filter("false"))
    assert language_id.identify(docs, nothing).filter("lang_pred != 'und'").isEmpty()


@pytest.mark.parametrize("model, label, sign", [(toxicity, "toxic", "moron"),
                                                (quality_model, "quality", "$$$ ### !!!")])
def test_models_learn_labels(spark, docs, no_docs, model, label, sign):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):  # made-up texts, a fifth of them with the sign of the label
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(40)]
        labels.append((i, int(i % 5 == 0)))
        rows.append((i, " ".join(words[:20] + [sign] * 3 * labels[-1][1] + words[20:])))
    known = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame(labels, f"doc_id long, {label} int")
    fitted = model.fit(known, truth.filter("doc_id < 400"), label)
    found = model.score(known.filter("doc_id >= 400"), fitted).collect()
    assert np.mean([(r.score >= 0.3) == labels[r.doc_id][1] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in model.score(docs, fitted).collect())
    assert model.score(no_docs, fitted).isEmpty()
    assert model.fit(known, truth.filter("false"), label) is None
    assert model.score(docs, None).count() == docs.count()


def test_only_near_copies_leave_the_toxicity_sample(spark):
    # Texts made up for the test: all share one word pair, and the last ones nearly all words.
    texts = [(f"a{i} b{i} of the c{i} d{i}", i % 2) for i in range(200)]
    long = " ".join(f"w{i}" for i in range(100))
    rows = spark.createDataFrame(texts + [(f"{long} x{i}", int(i > 3)) for i in range(8)],
                                 "text string, label int")
    found = [tuple(r) for r in toxicity._without_near_copies(rows.union(rows)).collect()]
    assert sorted(r for r in found if r[0][0] == "a") == sorted(texts)
    assert sorted(label for text, label in found if text[0] == "w") == [0, 1]


def test_flow_reroutes_shared_documents():
    # The shared pattern must serve b, as a can be served by its own documents.
    flow = mixing.route([10.0, 10.0], [["a", "b"], ["a"]], {"a": 10.0, "b": 10.0})
    assert flow == [{"a": 0.0, "b": 10.0}, {"a": 10.0}]
    assert mixing.route([4.0], [["a"]], {"a": 20.0}) == [{"a": 8.0}]


def test_mix_meets_quotas_and_repeats_itself(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice(["a", "b", None])], rng.choice([0, 5, 50, 300])) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long").cache()
    total = {s: sum(r[2] for r in rows if r[1] == [s]) for s in ("a", "b", None)}
    quotas = {"a": 0.3 * total["a"], "b": 1.7 * total["b"], None: 2.0 * total[None]}
    first, again = (sorted(mixing.mix(sized, quotas).collect(), key=lambda r: r.doc_id)
                    for _ in range(2))
    assert first == again and len(first) == len(rows)
    assert all(0 <= r.copies <= 2 for r in first)
    for s, quota in quotas.items():
        assert abs(sum(r.size * r.copies for r in first if r.sources == [s]) - quota) <= 5
    assert mixing.mix(sized.filter("false"), {}).isEmpty()
