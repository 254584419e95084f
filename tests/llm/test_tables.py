"""Shards, mixes of sources, token counts, encoding and nearest neighbours."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from logbeam.llm import bpe, mixing, neighbors, sharding, token_counts


def test_jump_hash_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 20000).astype(np.uint64)
    for shards in (1, 2, 7, 24):
        before, after = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        moved = before != after
        assert (after[moved] == shards).all() and before.max() == shards - 1
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02


def test_shards_number_their_documents_without_gaps(odd_docs, odd_rows, no_docs):
    rows = sharding.assign_shards(odd_docs, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in odd_rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    assert sharding.assign_shards(no_docs, 5).count() == 0


def filled(sizes: dict, weights=(5, 2, 1), most=3.0) -> dict:
    """Targets by sharing again and again what full sources leave."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in target]
        share = (total - sum(target.values())) / max(1, sum(weight[s] for s in rest))
        full = [s for s in rest if share * weight[s] >= most * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in rest}
        target |= {s: most * sizes[s] for s in full}


def test_mix_comes_near_its_targets(spark, no_docs):
    rng = random.Random(5)
    share = {"a": 3, "b": 900, "c": 40, "é": 300, "z": 700, None: 200}
    rows = [(i, "w " * rng.randrange(0, 30), s) for i, s in enumerate(s for s, n in share.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mixed = mixing.mix_sources(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    want = filled(sizes)
    for r in mixed:
        assert r["source_size"] == sizes[r["source"]] and math.isclose(r["target"], want[r["source"]], rel_tol=1e-9)
    assert all(abs(taken[s] - want[s]) <= 15 for s in sizes)
    assert sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=str) == sorted(mixed, key=str)
    assert mixing.mix_sources(no_docs).count() == 0


def test_mix_of_odd_rows(odd_docs):
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(odd_docs.where("text is null")).select("size", "target").distinct().collect() == [(0, 0.0)]


def test_histogram_answers_every_limit(spark, odd_docs, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    lengths = token_counts.token_lengths(odd_docs, path)
    plain = sorted(r[0] for r in lengths.collect())
    histogram = token_counts.length_histogram(lengths)
    for r in histogram.collect():
        n = r["n_tokens"]
        assert r["documents"] == plain.count(n) and r["tokens"] == n * plain.count(n)
        assert r["documents_from"] == sum(x >= n for x in plain) and r["tokens_from"] == sum(x for x in plain if x >= n)
        assert r["truncated_tokens"] == sum(min(x, n) for x in plain)
        assert math.isclose(r["share_within"], sum(x <= n for x in plain) / len(plain))
    for limit in (0, 7, 100, 10**6):
        assert token_counts.truncated_total(histogram, limit) == sum(min(x, limit) for x in plain)
    assert token_counts.length_histogram(token_counts.token_lengths(no_docs, path)).count() == 0


def test_encoding_equals_the_library(spark, odd_docs, no_docs, sf001, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    more = ["I'LL can't 'S'T", "<|endoftext|>Hi<|startoftext|> <|x|>", "ΑΣ ΣΑΣ İ ẞ ﬁ Å", "12³½ 日本語", "ab" * 3000]
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = odd_docs.select("doc_id", "text").union(texts).union(spark.createDataFrame([(1, t) for t in more]))
    rows = docs.withColumn("doc_id", F.monotonically_increasing_id()).cache()
    whole = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    for r in bpe.encode_texts(rows, path).collect():
        ids = reference.encode(whole[r["doc_id"]], add_special_tokens=False).ids
        assert list(struct.unpack(f"<{r['n_tokens']}I", r["ids"])) == ids
        assert r["decoded"] == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(no_docs, path).count() == 0


def brute_force(vectors: dict, k: int) -> dict:
    found = {}
    for q in (q for q in vectors if q % 100 == 0):
        near = [(float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items() if i != q]
        found[q] = sorted(near)[:k]
    return found


def test_neighbours_are_found_with_exact_distances(spark, sf001):
    table = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "embeddings.parquet"))
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in table.collect()}
    want = brute_force(vectors, 10)
    got = defaultdict(list)
    for r in neighbors.search_neighbors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
        assert math.isclose(r["score"], np.linalg.norm(vectors[r["query_id"]] - vectors[r["vec_id"]]), rel_tol=1e-12)
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_neighbours_of_odd_vectors(spark):
    same = [(i, [1.0, 2.0]) for i in range(0, 130)]
    odd = [(200, None), (300, [0.0, 0.0]), (400, [None, 1.0]), (500, [float("nan"), 1.0]), (None, [1.0, 1.0]), (600, [5.0])]
    table = spark.createDataFrame(same + odd + [(700, [9.0, 9.0]), (700, [9.0, 9.0])], "vec_id long, embedding array<float>")
    found = neighbors.search_neighbors(table, F.col("vec_id") % 100 == 0, k=3).orderBy("query_id", "rank").collect()
    by_query = defaultdict(list)
    for r in found:
        by_query[r["query_id"]].append(r["vec_id"])
    assert by_query == {0: [1, 2, 3], 100: [0, 1, 2], 700: [0, 1, 2]}
    assert neighbors.search_neighbors(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
