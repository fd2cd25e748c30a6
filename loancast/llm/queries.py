"""The corpus jobs over a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.llm import align, collocations, html_text, language, licenses, linededup, mixing, multiindex, multiprobe, pieces, sharding, simhash, warc
from loancast.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
# Phrases whose every place is reported, beside the licences found by rules.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SHARD_BYTES = 64 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding."""
    return multiprobe.nearest_neighbours(read(spark, data_dir, "embeddings"), every=20, k=20)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from a WARC archive of them all."""
    return warc.archived(read(spark, data_dir, "pages"))


def language_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the quarter of them it is tested on."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.identified(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.similar_documents(read(spark, data_dir, "documents"), words=3, radius=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that a mix weighted 3, 1, 2 by source takes from it."""
    return mixing.mixing_plan(read(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts, and a digest of its text without lines that 5 or more documents share."""
    kept = linededup.without_shared_lines(read(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def piece_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text again.

    The model defaults to the one in the TOKENIZER_DIR folder.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    found = pieces.encoded(read(spark, data_dir, "documents").select("doc_id", "text"), model_path).withColumnRenamed("text", "given")
    return pieces.decoded(found, model_path).select("doc_id", "piece_ids", "n_pieces", (F.col("text") == F.col("given")).alias("restored"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near duplicates' number and group."""
    return multiindex.similar_vectors(read(spark, data_dir, "embeddings"), threshold=0.9)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, read from shards of at most 64 MB of text, with the sizes of both."""
    shards = spark.read.parquet(sharding.write_shards(read(spark, data_dir, "documents"), SHARD_BYTES))
    sized = shards.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return sized.join(sized.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select("doc_id", "shard", "n_bytes", "shard_bytes")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extracted(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it names and the places of the plainest phrases."""
    found = licenses.scanned(read(spark, data_dir, "documents").select("doc_id", "text"), LICENSE_PHRASES)
    places = F.filter("matches", lambda match: match.phrase)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match.label))), ",")
    starts = F.transform(places, lambda match: match["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(places).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        "score",
    )


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned, and how usual its pairs of overlapping tokens are.

    The tokenizers are those in ``tokenizer_dir``, by default the TOKENIZER_DIR folder.
    """
    a_path, b_path = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_MODEL, PIECE_MODEL)]
    found = align.aligned(read(spark, data_dir, "documents").select("doc_id", "text"), a_path, b_path)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = align.with_link_counts(found.select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations.collocations(read(spark, data_dir, "documents"), most_words=3, least=10, most=2000, held_percent=50)
