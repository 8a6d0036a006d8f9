"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept; its result is
written as Parquet and read again, so a lost executor or a restart costs one
stage at most. All stages but the last return documents with their own columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm import language_id, mixing, near_duplicates, packing, quality_model
from lessonlens.llm.queries import POSITIVE, sized_documents, source_targets
from lessonlens.llm.storage import cut_lineage, table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id is among ``kept``, with their own columns."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    found = language_id.identify(docs, language_id.fit(docs))
    return _only(docs, found.filter("lang_pred != 'und'"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality_model.fit(docs, table(spark, data_dir, "labels"))
    return _only(docs, quality_model.score(docs, model).filter(F.col("score") >= POSITIVE))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    kept = _only(docs, near_duplicates.near_duplicates(docs).filter("kept"))
    return kept.dropDuplicates(["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    sized = cut_lineage(sized_documents(docs))
    chosen = mixing.mix(sized, source_targets(sized)[1]).filter("copies > 0")
    times = chosen.select("doc_id", F.sequence(F.lit(1), "copies").alias("_copies"))
    return docs.join(times, "doc_id").select(
        *docs.columns, F.explode("_copies").alias("_copy")).drop("_copy")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, with their place in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, written under the checkpoint folder."""
    docs = table(spark, data_dir, "documents")
    cut_lineage(spark.range(1))  # sets the checkpoint folder where none is configured
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
