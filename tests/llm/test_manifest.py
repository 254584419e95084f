"""Merkle manifests and proofs, against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logbeam.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], position: int) -> list[str]:
    found = []
    for nodes in levels[:-1]:
        found += nodes[position ^ 1 : (position ^ 1) + 1]
        position //= 2
    return found


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def with_leaves(docs):
    own = manifest.row_digest(*[F.col(c) for c in ("doc_id", "text", "lang", "source")])
    return docs.withColumn("leaf", own)


def expected(rows: list[tuple]) -> tuple[str, dict]:
    """Root, and (subroot, siblings) of each leaf; equal leaves may change places."""
    branches = {}
    for row in rows:
        branches.setdefault(row[2], []).append(row)
    names = sorted(branches, key=lambda n: (n is not None, n or ""))
    order = {n: sorted(branches[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for n in names}
    trees = {n: levels_of([leaf(r) for r in order[n]]) for n in names}
    top = levels_of([trees[n][-1][0] for n in names])
    proofs = {}
    for rank, name in enumerate(names):
        for position, row in enumerate(order[name]):
            path = siblings(trees[name], position) + siblings(top, rank)
            proofs.setdefault(leaf(row), set()).add((trees[name][-1][0], "".join(path)))
    return top[-1][0], proofs


@pytest.mark.parametrize("storey", [1, 3, 12])
def test_proofs_match_plain_trees(odd_docs, odd_rows, monkeypatch, storey):
    monkeypatch.setattr(manifest, "STOREY", storey)
    tree = manifest.build_manifest(with_leaves(odd_docs))
    root, proofs = expected(odd_rows)
    changed = F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = manifest.prove_leaves(tree, tree.leaves.withColumn("received", changed)).collect()
    assert tree.root == root and len(found) == len(odd_rows)
    for row in found:
        assert (row["subroot"], row["proof"]) in proofs[row["leaf"]]
        assert row["root"] == root
        assert row["verified"] == (row["folded_root"] == root) == (row["doc_id"] is None or row["doc_id"] % 3 != 0)


def test_some_leaves_alone_fetch_what_they_lack(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(manifest, "STOREY", 2)
    tree = manifest.build_manifest(with_leaves(odd_docs))
    wanted = tree.leaves.where("doc_id in (0, 7, 52, 71)").withColumn("received", F.col("leaf"))
    found = manifest.prove_leaves(tree, wanted).collect()
    _, proofs = expected(odd_rows)
    assert sorted(r["doc_id"] for r in found) == [0, 7, 52, 71]
    assert all(r["verified"] and (r["subroot"], r["proof"]) in proofs[r["leaf"]] for r in found)


def test_missing_nodes_are_listed_once():
    assert list(manifest.missing_nodes([0, 1, 4], 5)) == [(1, 1)]
    assert list(manifest.missing_nodes([2], 5)) == [(0, 3), (1, 0), (2, 1)]
    assert list(manifest.missing_nodes(list(range(9)), 9)) == []


def test_one_row_and_no_rows(odd_docs, no_docs):
    tree = manifest.build_manifest(with_leaves(odd_docs.where("doc_id = 5")))
    found = manifest.prove_leaves(tree, tree.leaves.withColumn("received", F.col("leaf"))).first()
    assert found["leaf"] == found["subroot"] == found["root"] == found["folded_root"] and found["proof"] == ""
    tree = manifest.build_manifest(with_leaves(no_docs))
    assert tree.root is None
    assert manifest.prove_leaves(tree, tree.leaves.withColumn("received", F.col("leaf"))).count() == 0
