"""Training corpus from raw documents, in stages.

Each stage takes the documents that the one before kept, and its result is
written before the next stage reads it.  All but the last return the columns of
`documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.bpe import encode_texts
from logbeam.llm.language_id import UNDETERMINED, identify_language, train_language_model
from logbeam.llm.mixing import mix_sources
from logbeam.llm.near_duplicates import keep_one_of_each
from logbeam.llm.repeats import remove_repeats
from logbeam.llm.words import word_count
from logbeam.session import new_work_dir

#: Shorter texts say too little about their language to be rejected by their score.
JUDGED_WORDS = 20


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    Texts without a letter go, and so do those of JUDGED_WORDS words or more that score below
    anything the labels teach.  Without any labelled text no language can be
    learned: all documents with a letter stay then.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    foreign = (F.col("score") < model.least) & (word_count(F.col("text")) >= JUDGED_WORDS)
    return found.where((F.col("lang_pred") != UNDETERMINED) & ~foreign).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, whether ids are missing or repeat."""
    return keep_one_of_each(docs)


def own_words(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier place holds; every passage stays once.

    Documents left without a word go: all that they held is in others.
    """
    cut = remove_repeats(docs, spare_first=True).where("n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", own_words),
    ("mix of sources", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
