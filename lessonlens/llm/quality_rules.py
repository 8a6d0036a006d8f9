"""Rule-based text quality: counts of each document, and a table of thresholds.

Everything is one chain of DataFrame projections over the text: no user
functions, no shuffle. Counts are arrays and higher-order functions inside a
row, so a document never leaves its task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = " \t\n\x0b\f\r"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "have", "he", "in", "is",
    "it", "not", "of", "on", "or", "she", "that", "the", "they", "this", "to", "was", "we",
    "were", "with", "you",
    "au", "avec", "ce", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le",
    "les", "ne", "nous", "pas", "par", "pour", "que", "qui", "sont", "sur", "un", "une",
    "auf", "aus", "bei", "das", "dem", "den", "der", "die", "ein", "eine", "er", "es", "ich",
    "ist", "mit", "nicht", "sich", "sie", "und", "von", "war", "wir", "zu",
    "al", "como", "con", "del", "el", "esta", "las", "los", "más", "no", "para", "por", "se",
    "su", "y",
)


class Rule(NamedTuple):
    """A document passes while its ``measure`` lies within ``low`` and ``high``."""

    measure: str
    low: float
    high: float


#: The default threshold table. Every measure is a ratio, so one table fits all lengths.
RULES = (
    Rule("chars_per_word", 2.0, 14.0),
    Rule("symbols_per_word", 0.0, 0.2),
    Rule("stop_word_share", 0.02, 1.0),
    Rule("duplicate_line_share", 0.0, 0.5),
    Rule("words_per_line", 1.5, float("inf")),
)


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "words_per_line": F.col("n_words") / lines,
    }


def _joined_with_later(hashes: str, distance: int) -> Column:
    """Each hash combined with the one ``distance`` places later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))


def _positions_in_repeats(sorted_windows: Column) -> Column:
    """Starts of windows whose hash equals that of a neighbour in hash order."""
    def repeated(item: Column, i: Column) -> Column:
        before, after = F.get(sorted_windows, i - 1), F.get(sorted_windows, i + 1)
        return (F.coalesce(item["hash"] == before["hash"], F.lit(False))
                | F.coalesce(item["hash"] == after["hash"], F.lit(False)))
    return F.sort_array(F.transform(F.filter(sorted_windows, repeated), lambda x: x["at"]))


def text_counts(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Counts of every text: words, characters, symbols, stop words, lines and repeats.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_stop_words`` and ``n_lines``, one
    row per input row (repeated rows give repeated results). Words are runs of
    characters other than space and U+0009 to U+000D; lines end at a line feed
    and count when they hold a word. A word counts as repeated when it lies in
    a window of eight words that occurs twice or more in the text. A null text
    counts as an empty one: all zeros. Other input columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.btrim(text, F.lit(SEPARATORS))
    split = docs.select(
        F.col(id_column).alias("doc_id"),
        F.when(bare != "", F.split(bare, r"[ \t\n\x0B\f\r]+")).otherwise(
            F.array().cast("array<string>")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
        .alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    counted = split.select(
        "doc_id", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).cast("long")
        .alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"))
    # Hashes of 1 word become hashes of 2, 4 and 8 words.
    for width in (1, 2, 4):
        counted = counted.withColumn("windows", _joined_with_later("windows", width))
    full = F.greatest(F.col("n_words").cast("int") - (WINDOW - 1), F.lit(0))
    counted = counted.withColumn("windows", F.slice("windows", 1, full))
    # Most texts repeat no window; only the others are sorted.
    ordered = counted.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"),
                                                                  i.alias("at"))))))
    starts = ordered.withColumn("windows", _positions_in_repeats(F.col("windows")))
    covered = F.transform("windows", lambda at, i: F.least(
        F.coalesce(F.get("windows", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return starts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
        .cast("long").alias("n_repeat_words"),
        "n_stop_words", "n_lines")


def apply_rules(counts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge counted texts: ``base_failed``, ``kept`` and the names of ``failed_rules``.

    The base rules reject texts of fewer than 20 words and texts of which more
    than 30% of the words lie in repeated windows; the threshold table decides
    on the rest.
    """
    measures = _measures()
    failed = F.filter(F.array(*[
        F.when(~measures[r.measure].between(r.low, r.high), F.lit(r.measure)) for r in rules]),
        lambda name: name.isNotNull())
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counts.withColumns({"base_failed": base_failed, "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict of every document; see ``text_counts`` and ``apply_rules``."""
    return apply_rules(text_counts(docs), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules", "n_stop_words", "n_lines")
