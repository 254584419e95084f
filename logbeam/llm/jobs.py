"""Ready-to-run jobs over a folder of tables: documents.parquet and embeddings.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm import (
    bpe,
    exact_duplicates,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    neighbors,
    quality,
    repeats,
    sharding,
    token_counts,
)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality.filter_quality(_documents(spark, tables).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def language_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _documents(spark, tables)
    model = language_id.train_language_model(docs.where(~language_id.held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbors.search_neighbors(vectors, F.col("vec_id") % 100 == 0, k=10)


def mix_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from every document, with sources weighing 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(_documents(spark, tables).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, with the places of the fixed phrases."""
    found = licenses.scan_licenses(_documents(spark, tables).select("doc_id", "text"))
    starts = F.transform("phrases", lambda x: x["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        licenses.label_list(F.col("phrases")).alias("base_labels"),
        licenses.label_list(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["certainty"])), F.lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt into 24 shards by id."""
    placed = sharding.assign_shards(_documents(spark, tables), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    lengths = token_counts.token_lengths(_documents(spark, tables), _vocabulary("byte_bpe_50k.tiktoken"))
    return token_counts.length_histogram(lengths)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = bpe.encode_texts(_documents(spark, tables), _vocabulary("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document when passages of 35 words that occur elsewhere are removed."""
    cut = repeats.remove_repeats(_documents(spark, tables).select("doc_id", "text"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document: the smallest id of its group."""
    return near_duplicates.group_near_duplicates(_documents(spark, tables))


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space, and which of each stays."""
    return exact_duplicates.find_duplicates(_documents(spark, tables))
