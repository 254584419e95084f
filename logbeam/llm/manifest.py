"""Merkle manifest of a dataset, with proofs for any of its documents.

Documents are the leaves of one binary tree per branch (such as a language), and
the roots of all branches are the leaves of a last tree, whose root stands for the
dataset.  A proof lists the siblings on the way from a leaf to that root; whoever
holds the root can check a document with it alone.

Trees are built a storey of `STOREY` levels at a time, each block of 2 ** STOREY
nodes in one task.  Proofs are made for a block of leaves at once (an octopus
multiproof): the block lists the nodes that its leaves lack altogether, each once,
fetches them in one join, derives the nodes its leaves share, and expands every
leaf's own proof from these.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.near_duplicates import stored
from logbeam.llm.numbering import number_rows

# Ship this module's code with the Python tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STOREY = 12
#: Tree over the roots of all branches.  Names of branches are empty or start with "=".
TOP = "/"
NODES = "tree string, level int, position long, digest string, width long"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; `-` for null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def parent(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def raise_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """All nodes of the next storey above one block of nodes, up to the tree's root if that comes first."""
    nodes = nodes.sort_values("position")
    tree, level = nodes[["tree", "level"]].iloc[0]
    digests, first, width, out = nodes["digest"].tolist(), int(nodes["position"].iloc[0]), int(nodes["width"].iloc[0]), []
    for above in range(level + 1, level + STOREY + 1):
        if width == 1:
            break
        digests = [parent(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        first, width = first // 2, (width + 1) // 2
        out += [(tree, above, first + i, digest, width) for i, digest in enumerate(digests)]
    return pd.DataFrame(out, columns=["tree", "level", "position", "digest", "width"])


def grow(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees whose leaves are given; `width` is the number of nodes on a node's level."""
    storey = leaves.select("tree", F.lit(0).alias("level"), "position", "digest", "width")
    storeys, level = [storey], 0
    largest = leaves.agg(F.max("width")).first()[0] or 0
    while largest > 1:
        blocks = storey.where((F.col("level") == level) & (F.col("width") > 1)).groupBy("tree", F.shiftright("position", STOREY))
        storey = stored(blocks.applyInPandas(raise_block, NODES), "manifest-nodes")
        storeys.append(storey)
        level, largest = level + STOREY, -(-largest // (1 << STOREY))
    return reduce(DataFrame.union, storeys)


@dataclass(frozen=True)
class Manifest:
    """The root, the leaves with their places, and all nodes of the trees."""

    root: str | None
    branches: int
    leaves: DataFrame
    nodes: DataFrame


def build_manifest(rows: DataFrame, id_col: str = "doc_id", branch_col: str = "lang") -> Manifest:
    """Trees over rows that have an id, a branch and a `leaf` (see `row_digest`).

    Leaves of a branch ascend by id, nulls first and equal ids by digest; branches
    ascend by their UTF-8 bytes, null first.  A node without a sibling is hashed
    alone.  Repeated rows are leaves of their own.  Other columns stay with the
    leaves.  The root of an empty table is None.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(branch_col).cast("string")), F.lit(""))
    leaves = stored(number_rows(rows.withColumn("tree__", branch), "tree__", [id_col, "leaf"]), "manifest-leaves")
    named = leaves.select(F.col("tree__").alias("tree"), "position", F.col("leaf").alias("digest"), "width")
    nodes = grow(named)
    roots = nodes.where("width = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("branch"), "digest")
    tops = stored(number_rows(roots, "tree", ["branch"]), "manifest-branches")
    branches = tops.count()
    summit = grow(tops)
    root = summit.where("width = 1").select("digest").first()
    trunk = tops.select(F.col("branch").alias("tree__"), F.col("position").alias("rank"), F.col("digest").alias("subroot"))
    return Manifest(root and root[0], branches, leaves.join(trunk, "tree__"), nodes.union(summit))


def missing_nodes(positions: list[int], width: int) -> Iterator[tuple[int, int]]:
    """(level, position) of the nodes that the given leaves of a tree lack to reach its root, each once."""
    known, level = set(positions), 0
    while width > 1:
        yield from ((level, p ^ 1) for p in sorted(known) if p ^ 1 not in known and p ^ 1 < width)
        known, width, level = {p >> 1 for p in known}, (width + 1) // 2, level + 1


def derive_levels(digests: dict[int, str], width: int, fetched: dict[tuple[int, int], str]) -> list[dict[int, str]]:
    """Digests by position on every level below the root: what the leaves derive, and what was fetched."""
    levels, level = [], 0
    while width > 1:
        derived = set(digests)
        near = digests | {p ^ 1: fetched[level, p ^ 1] for p in derived if p ^ 1 not in derived and p ^ 1 < width}
        levels.append(near)
        digests = {p >> 1: parent(*[near[q] for q in (p & ~1, p | 1) if q in near]) for p in derived}
        width, level = (width + 1) // 2, level + 1
    return levels


def climb(digest: str, position: int, levels: list[dict[int, str]]) -> tuple[str, list[str]]:
    """The root that a leaf leads to, and the siblings on its way."""
    siblings = []
    for near in levels:
        other = near.get(position ^ 1)
        if other is None:
            digest = parent(digest)
        else:
            siblings.append(other)
            digest = parent(other, digest) if position & 1 else parent(digest, other)
        position >>= 1
    return digest, siblings


def prove_leaves(manifest: Manifest, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Proofs for some or all of a manifest's leaves, checked against what was received.

    `wanted` holds rows of `manifest.leaves`, with a column `received`: the digest of
    the document as it is now.  Returns the id, `leaf`, `subroot` (its branch's root),
    `root`, `proof` (digests of the siblings, leaf to root, laid end to end),
    `folded_root` (the root that `received` leads to) and `verified`.
    """
    place = ["tree__", "block"]
    rows = wanted.select(id_col, "leaf", "received", "subroot", "tree__", "position", "width", "rank", F.shiftright("position", STOREY).alias("block"))
    blocks = rows.groupBy(*place).agg(F.collect_set("position").alias("held"), F.first("width").alias("width"), F.first("rank").alias("rank"))
    branches, root = manifest.branches, manifest.root

    def list_missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for b in batch.itertuples(index=False):
                own = [(b.branch, *node) for node in missing_nodes(b.held.tolist(), b.width)]
                out += [(b.branch, b.block, *node) for node in own + [(TOP, *n) for n in missing_nodes([b.rank], branches)]]
            yield pd.DataFrame(out, columns=["tree__", "block", "tree", "level", "position"])

    lacking = blocks.withColumnRenamed("tree__", "branch").mapInPandas(list_missing, "tree__ string, block long, tree string, level int, position long")
    fetched = stored(lacking.join(manifest.nodes.drop("width"), ["tree", "level", "position"]), "manifest-fetched")

    def expand(leaves: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        above = nodes["tree"] == TOP
        own, top = (dict(zip(zip(n["level"], n["position"], strict=True), n["digest"], strict=True)) for n in (nodes[~above], nodes[above]))
        width, rank, subroot = leaves[["width", "rank", "subroot"]].iloc[0]
        levels = derive_levels(dict(zip(leaves["position"], leaves["leaf"], strict=True)), width, own)
        summit, out = derive_levels({rank: subroot}, branches, top), []
        for row in leaves.itertuples(index=False):
            reached, siblings = climb(row.received, row.position, levels)
            reached, further = climb(reached, rank, summit)
            out.append(("".join(siblings + further), reached))
        leaves[["proof", "folded_root"]] = out
        return leaves[[id_col, "leaf", "subroot", "proof", "folded_root"]]

    kind = wanted.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, leaf string, subroot string, proof string, folded_root string"
    proven = rows.groupBy(*place).cogroup(fetched.groupBy(*place)).applyInPandas(expand, schema)
    return proven.select(
        id_col, "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
