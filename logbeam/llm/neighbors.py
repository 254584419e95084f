"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree of the forest is an array of long hash strings in sorted order.  A
query finds, in every tree, the vectors that share its longest prefix, and then
shortens the prefix in all trees at once until it has enough candidates.  The
candidates are ranked by exact distance.

Vectors are dealt into blocks of bounded size, each with a forest of its own.
Queries visit all blocks, in blocks of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
HASH_BITS = 32


class PrefixForest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        self.size = len(vectors)
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], HASH_BITS))
        labels = self.labels(vectors)
        self.order = np.argsort(labels, axis=1, kind="stable")
        self.sorted = np.take_along_axis(labels, self.order, axis=1)

    def labels(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings, one row per tree: which side of each random plane a vector lies on."""
        place = 1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.centre) @ planes > 0) @ place for planes in self.planes])

    def candidates(self, label: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that share the longest prefixes with a query, at least `wanted` if there are so many."""
        cut = np.arange(HASH_BITS + 1)
        low = (label[:, None] >> cut) << cut
        first = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low, strict=True)])
        after = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low + (1 << cut), strict=True)])
        found = np.zeros(self.size, bool)
        for level in range(int(np.argmax((after - first).sum(axis=0) >= min(wanted, self.size))), HASH_BITS + 1):
            for order, start, end in zip(self.order, first[:, level], after[:, level], strict=True):
                found[order[start:end]] = True
            if np.count_nonzero(found) >= wanted:
                break
        return np.flatnonzero(found)


def nearest_in_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, share: float) -> pd.DataFrame:
    """The k nearest ids of one block for each query; equal vectors come as one row with several ids."""
    found: list[tuple] = []
    if len(vectors) and len(queries):
        matrix, asked = np.stack(vectors["vector"]), np.stack(queries["vector"])
        ids = vectors["ids"].to_numpy()
        forest = PrefixForest(matrix, trees)
        labels = forest.labels(asked)
        wanted = max(4 * (k + 1), math.ceil(share * len(matrix)))
        for n, query in enumerate(queries["query_id"]):
            rows = forest.candidates(labels[:, n], wanted)
            distance = np.sqrt(((matrix[rows] - asked[n]) ** 2).sum(axis=1))
            if len(rows) > k + 1:
                near = distance <= np.partition(distance, k)[k]
                rows, distance = rows[near], distance[near]
            near_ids = [(d, i) for row, d in zip(rows, distance, strict=True) for i in ids[row] if i != query]
            found += [(query, i, d) for d, i in sorted(near_ids)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def is_usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 20,
    share: float = 0.5,
) -> DataFrame:
    """The k nearest rows, by Euclidean distance, of every row for which `is_query` is true.

    Returns query_id, rank (from 1), vec_id and score (the distance, in double
    precision), nearest first and ties by smaller id.  Candidates are all rows
    but the query's own id; fewer than k give fewer rows.  `share` is the part of
    each block that the forests should offer as candidates.  Vectors without
    directions to tell them apart need a large share for a good recall;
    clustered ones a small one.

    Null, zero and non-finite vectors and null ids take no part.  Repeated rows
    count once.  Vectors are compared with those of their own length.  Equal
    vectors are searched as one and keep their k + 1 smallest ids, which is all
    that any query can return of them.
    """
    valid = vectors.where(is_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    rows = valid.select(F.col(id_col).cast("long").alias("id"), vector).distinct()
    asked = valid.where(is_query).select(F.col(id_col).cast("long").alias("query_id"), vector).distinct()
    blocks = math.ceil(max(1, vectors.count()) / VECTORS_PER_BLOCK)
    groups = math.ceil(max(1, vectors.where(is_query).count()) / QUERIES_PER_BLOCK)
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    different = (
        rows.withColumn("n", smallest).where(F.col("n") <= k + 1).groupBy("vector").agg(F.collect_list("id").alias("ids"))
    )
    keys = ["length", "block", "group"]
    placed = different.select(
        "vector",
        "ids",
        F.size("vector").alias("length"),
        F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
    )
    asking = asked.select(
        "query_id",
        "vector",
        F.size("vector").alias("length"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("group"),
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return nearest_in_block(left, right, k, trees, share)

    near = placed.groupBy(*keys).cogroup(asking.groupBy(*keys))
    near = near.applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
