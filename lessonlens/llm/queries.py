"""Corpus operators over a folder of Parquet tables: (spark, data_dir) -> DataFrame.

Where an operator learns from labels, documents are split by a checksum of
their id: one part is held out from training and marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm import (
    code_search,
    collocations,
    language_id,
    mixing,
    near_duplicates as duplicates,
    packing,
    page_text,
    quality_model,
    quality_rules as rules,
    source_audit,
    toxicity,
)
from lessonlens.llm.storage import cut_lineage, table

#: A document is predicted positive from this score on.
POSITIVE = 0.3


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and rule verdict of every document."""
    return rules.quality_rules(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree to 85%."""
    return duplicates.near_duplicates(
        table(spark, data_dir, "documents"),
        duplicates.Similarity(shingle_words=3, percent=85, permutations=40))


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens, with a checksum."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(table(spark, data_dir, "documents"),
                                  os.path.join(folder, "word_bpe_49k.json"))
    return packing.pack(cut_lineage(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = _held_out(3, 1)
    network = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is held out."""
    docs, held_out = table(spark, data_dir, "documents"), _held_out(4, 2)
    model = toxicity.fit(docs, table(spark, data_dir, "labels").filter(~held_out))
    return _scored(toxicity.score(docs, model), held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out."""
    docs, held_out = table(spark, data_dir, "documents"), _held_out(5, 0)
    model = quality_model.fit(docs, table(spark, data_dir, "labels").filter(~held_out))
    return _scored(quality_model.score(docs, model), held_out)


def sized_documents(docs: DataFrame) -> DataFrame:
    """Number of words of each document, and its source as an array of one."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", F.array("source").alias("sources"),
                       F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_targets(sized: DataFrame) -> tuple[dict, dict]:
    """Words of each source and its target: weights 5, 2, 1 in order of name, null last."""
    sizes = {r["sources"][0]: r["size"] for r in
             sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    return sizes, mixing.capped_targets(sizes, weights)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    sized = cut_lineage(sized_documents(table(spark, data_dir, "documents")))
    sizes, targets = source_targets(sized)
    plan = spark.createDataFrame([(s, int(sizes[s]), float(targets[s])) for s in sizes],
                                 "source string, source_size long, target double")
    chosen = mixing.mix(sized, targets)
    return (chosen.join(F.broadcast(plan), F.col("sources")[0].eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return page_text.extract(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest sign codes of every hundredth vector among all vectors."""
    codes = cut_lineage(table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code_search.sign_code("embedding").alias("code")))
    return code_search.nearest_codes(codes, codes.filter(F.col("id") % 100 == 0), k=10)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the sources of each language, and each source's typical terms."""
    return source_audit.source_divergence(table(spark, data_dir, "documents"))
