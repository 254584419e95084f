"""Exact token totals for every context limit, from a histogram of lengths.

Each document is encoded once.  The number of documents of each encoded length
is all that totals, quantiles and truncated totals need.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.llm.words import bound_batches
from logbeam.session import ensure_checkpoint_dir

#: Splits text into the pieces that the public 50k byte-level vocabulary was built on.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = regex.compile(r"\p{White_Space}{10000,}")
#: Lengths are summed in blocks of this many, so that no task sums over all of them.
BLOCK = 4096


def rank_encoder(lines: bytes):
    """Encoder for a rank file: a base64 token and its rank on each line."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_length(encoder, text: str) -> int:
    """Number of tokens of a text of any length.

    The encoder's patterns fail on very long runs of white space.  Such a run is cut off
    where pieces end (before its last character if other text follows) and encoded as one piece.
    """
    count, done = 0, 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        count += len(encoder.encode_ordinary(text[done : run.start()]))
        count += len(encoder._encode_single_piece(text[run.start() : end]))
        done = end
    return count + len(encoder.encode_ordinary(text[done:]))


def token_lengths(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """One row of `n_tokens` per document; 0 for a null or empty text."""
    bound_batches(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(vocabulary.value)
        for batch in batches:
            lengths = [token_length(encoder, text) if text else 0 for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col)).mapInArrow(measure, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals at every length that occurs, from rows of `n_tokens`.

    Returns n_tokens, documents and tokens of exactly that length,
    documents_from and tokens_from (that length or more), and truncated_tokens:
    all tokens if every document is cut at n_tokens.  share_within is the share
    of documents that fit, so the least n_tokens with share_within >= q is the
    q-quantile.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    counts = counts.select(
        F.floor(F.col("n_tokens") / BLOCK).alias("block"),
        "n_tokens",
        "documents",
        (F.col("n_tokens") * F.col("documents")).alias("tokens"),
    ).checkpoint()  # read twice below; texts are encoded once
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(every).alias("all_documents"),
        F.sum("t").over(every).alias("all_tokens"),
    )
    onward = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    summed = (
        counts.withColumn("d_from", F.sum("documents").over(onward))
        .withColumn("t_from", F.sum("tokens").over(onward))
        .join(blocks, "block")
        .withColumn("documents_from", F.col("d_from") + F.col("later_documents"))
        .withColumn("tokens_from", F.col("t_from") + F.col("later_tokens"))
    )
    return summed.select(
        "n_tokens",
        "documents",
        "tokens",
        "documents_from",
        "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents")).alias("share_within"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """All tokens if every document is cut at `limit`, for any limit of 0 or more."""
    cut = F.least("n_tokens", F.lit(limit)) * F.col("documents")
    return histogram.agg(F.coalesce(F.sum(cut), F.lit(0))).first()[0]
