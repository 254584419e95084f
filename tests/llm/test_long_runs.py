"""Token counts of texts with very long runs of white space, against another library."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logbeam.llm import token_counts


def test_lengths_match_another_encoder(spark, odd_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    runs = [" " * 12000, "a" + " \n" * 7000 + "b", "é" + "　" * 11000 + " c d" + "\t" * 10000, "  x" + "\n" * 9999 + "!"]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in runs], "text string"))
    found = token_counts.token_lengths(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    texts = [r[0] or "" for r in docs.collect()]
    want = sorted(len(e.ids) for e in other.encode_batch(texts, add_special_tokens=False))
    assert sorted(r[0] for r in found.collect()) == want


@pytest.mark.parametrize("tail", ["", "end"])
def test_two_million_spaces(spark, tokenizer_dir, tail):
    docs = spark.range(1).select(F.concat(F.repeat(F.lit(" "), 2_000_000), F.lit(tail)).alias("text"))
    found = token_counts.token_lengths(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    assert found.first()[0] == 2_000_000  # this vocabulary has no token of several spaces
