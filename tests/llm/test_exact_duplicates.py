"""Exact duplicates apart from white space, against grouping in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from logbeam.llm import exact_duplicates


def expected(rows: list[tuple]) -> Counter:
    groups, out = defaultdict(list), Counter()
    for number, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), number is None, number or 0, number))
    for text, members in groups.items():
        members.sort(key=lambda m: m[:3])
        for place, member in enumerate(members):
            out[member[3], members[0][3], len(members), place == 0, sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize(("remainder_bytes", "large"), [(5, 1e-4), (5, 1.0), (1, 0.05)])
def test_groups_match_plain_python(spark, odd_docs, odd_rows, monkeypatch, remainder_bytes, large):
    """Also with fingerprints of 13 bits, where different texts share one."""
    monkeypatch.setattr(exact_duplicates, "REMAINDER_BYTES", remainder_bytes)
    monkeypatch.setattr(exact_duplicates, "LARGE_SHARE", large)
    more = [(1000 + i, f"text {i % 700}", None, None) for i in range(1500)] + [(None, "t ext\t3", None, None)] * 2
    columns = ["doc_id", "text", "lang", "source"]
    docs = odd_docs.select(columns).union(spark.createDataFrame(more, odd_docs.select(columns).schema))
    found = Counter(map(tuple, exact_duplicates.find_duplicates(docs).collect()))
    assert found == expected([r[:2] for r in odd_rows + more])


def test_no_rows(no_docs):
    assert exact_duplicates.find_duplicates(no_docs).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(6)
    parts = [rng.integers(0, 300, 400).astype(np.uint64) for _ in range(3)]
    filters = [exact_duplicates.merge_counts(p, np.ones(len(p), np.int64)) for p in parts]
    filters = [exact_duplicates.unpack_run(*exact_duplicates.pack_run(*f)) for f in filters]
    values, counts = exact_duplicates.merge_counts(*map(np.concatenate, zip(*filters, strict=True)))
    assert dict(zip(values.tolist(), counts.tolist(), strict=True)) == Counter(np.concatenate(parts).tolist())
