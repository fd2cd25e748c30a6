"""Prepares the documents table for training: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.llm import language, linededup, mixing, pieces, queries, simhash
from loancast.llm.scratch import saved

# From this score on a language found in the text replaces another one given.
SURE = 0.7


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognised language; ``lang`` becomes the one found, unless another is given and the finding is unsure.

    If no document has a language there is nothing to learn from: all with a
    letter in their text stay, without a language.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(language.has_letter(F.col("text")))
    found = language.identified(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.when(F.col("score") >= SURE, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without the long lines that five or more of them share."""
    kept = linededup.without_shared_lines(docs, min_chars=40, min_docs=5)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs, words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated or left out so that sources weigh 3, 1, 2 in turn."""
    return mixing.mixed(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents as SentencePiece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    return pieces.encoded(docs, model).select("doc_id", "lang", "source", "piece_ids", "n_pieces")


STAGES = [
    ("identify_language", identify_language),
    ("remove_shared_lines", remove_shared_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's result is written before the next reads it."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
