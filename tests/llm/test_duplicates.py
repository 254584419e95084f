"""Near-duplicate groups and removal of repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from logbeam.llm import near_duplicates, repeats
from logbeam.llm.words import window_hashes

from .conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut(texts: list, window: int) -> list[tuple]:
    words = [WORD.findall(t or "") for t in texts]
    windows = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if windows[tuple(w[i : i + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("window", [1, 2, 7, 35, 60])
def test_repeats_match_brute_force(odd_docs, odd_rows, window):
    found = repeats.remove_repeats(odd_docs, window).collect()
    texts = [r[1] for r in odd_rows]
    want = Counter((t, *c) for t, c in zip(texts, cut(texts, window), strict=True))
    assert Counter((r["text"], r["n_words"], r["n_removed"], r["kept_text"]) for r in found) == want


def test_repeats_in_small_buckets_and_parts(odd_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(repeats, "RUNS_PER_BUCKET", 50)
    texts = [r[1] for r in odd_rows]
    found = Counter((r["text"], r["n_removed"]) for r in repeats.remove_repeats(odd_docs).collect())
    assert found == Counter((t, c[1]) for t, c in zip(texts, cut(texts, 35), strict=True))


def test_repeats_of_no_rows(no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0


def test_window_hashes_tell_windows_apart():
    values = np.random.default_rng(2).integers(0, 3, 4000).astype(np.int64)
    for width in (1, 2, 5, 18, 35):
        windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
        hashes = window_hashes(values, width).tolist()
        assert len(set(zip(windows, hashes, strict=True))) == len(set(windows)) == len(set(hashes))


def classes(rows: list[tuple], threshold: float = 0.8) -> dict:
    """Text -> smallest id over chains of links, by comparing all texts."""
    sets = {}
    for _, text in rows:
        words = WORD.findall(text or "")
        if words:
            sets[text] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    group = {t: t for t in sets}
    for a in sets:
        for b in sets:
            if group[a] != group[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                old = group[b]
                group = {t: group[a] if g == old else g for t, g in group.items()}
    least = {}
    for i, text in rows:
        if text in sets and i is not None:
            least[group[text]] = min(i, least.get(group[text], i))
    return {t: least[g] for t, g in group.items()}


def test_groups_match_brute_force(odd_docs, odd_rows):
    want = classes([r[:2] for r in odd_rows])
    found = Counter((r["doc_id"], r["class_id"]) for r in near_duplicates.group_near_duplicates(odd_docs).collect())
    assert found == Counter((i, want.get(t, i)) for i, t, *_ in odd_rows)


def test_large_groups_and_shared_passages(spark):
    """Copies of copies form one group; texts that share a passage stay apart."""
    rng = random.Random(8)
    text, rows = sentence(rng, 120).split(), []
    for i in range(60):
        text[rng.randrange(120)] = f"new{i}"
        rows.append((i, " ".join(text)))
    passage = sentence(rng, 150)
    rows += [(100 + i, passage + " " + sentence(rng, 60)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = classes(rows)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {i: want[t] for i, t in rows}
    assert len(set(found.values())) > 50


def test_copies_that_differ_in_one_very_long_word(spark):
    rng, rows = random.Random(12), []
    for i in range(0, 80, 2):
        words = sentence(rng, 80).split()
        rows += [(i + n, " ".join([*words[:40], letter * 250, *words[40:]])) for n, letter in enumerate("xy")]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i, _ in rows}


def test_texts_without_ids_link_others(spark):
    words = sentence(random.Random(4), 120).split()
    chain = [words, [*words[:30], "one", *words[31:60], "two", *words[61:]]]
    chain.append([*chain[1][:90], "three", *chain[1][91:110], "four", *chain[1][111:]])
    rows = [(i, " ".join(text)) for i, text in zip((7, None, 9), chain, strict=True)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string")
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["class_id"]) for r in found) == {(7, 7): 1, (None, 7): 2, (9, 7): 1}


def test_signatures_estimate_weighted_similarity():
    shared, own = np.arange(1, 401, dtype=np.uint64), np.arange(1000, 1100, dtype=np.uint64)
    hashes = np.concatenate([shared, own, shared])
    weights = np.concatenate([np.full(400, 10), np.full(100, 20), np.full(400, 10)])
    owner = np.concatenate([np.zeros(500, int), np.ones(400, int)])
    one, other = near_duplicates.signatures(hashes, weights, owner, 2, 2000)
    assert abs((one == other).mean() - 4000 / 6000) < 0.04


def test_groups_of_no_rows(no_docs):
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("window", [2, 7, 35])
def test_one_place_of_each_passage_can_stay(odd_docs, odd_rows, window):
    """Every repeated window stays in the text with the smallest key, as early as possible."""
    texts = {t or "" for _, t, *_ in odd_rows}
    words = {hashlib.md5(t.encode()).digest(): WORD.findall(t) for t in texts}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i : i + window]), (key, i))
    kept, everything = {}, set()
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] != (key, i):
                gone.update(range(i, i + window))
        kept[key] = " ".join(w for i, w in enumerate(own) if i not in gone)
        everything.update(kept[key].split(" "))
    found = repeats.remove_repeats(odd_docs, window, spare_first=True).collect()
    assert {hashlib.md5((r["text"] or "").encode()).digest(): r["kept_text"] for r in found} == kept
    assert everything >= {w for own in words.values() for w in own}


def test_common_passage_in_many_small_batches(spark):
    """A third of all texts hold one passage; every task sees it in many batches, alone or repeated."""
    rng = random.Random(8)
    notice = sentence(rng, 50)
    texts = [f"{sentence(rng, 29)} from{i} {notice if i % 3 == 0 else ''} to{i} {sentence(rng, 19)}" for i in range(240)]
    texts += texts[:1] * 90
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = Counter((r["text"], r["kept_text"]) for r in repeats.remove_repeats(docs).collect())
        spared = {r["text"]: r["kept_text"] for r in repeats.remove_repeats(docs, spare_first=True).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == Counter((t, c[2]) for t, c in zip(texts, cut(texts, 35), strict=True))
    assert sum(notice in kept for kept in spared.values()) == 1
    assert sum(len(kept.split()) for kept in spared.values()) == 240 * 50 + 50


def test_settled_places_spread_over_buckets():
    keys = np.random.default_rng(1).integers(0, 256, (3000, 16)).astype(np.uint8)
    places = list(repeats.settled_places(keys, np.arange(3000), turn=4, bits=5))
    assert len(places) == 32 and max(len(starts) for _, _, starts in places) < 4 * 200
    packed = repeats.packed_by_text(np.concatenate([keys, keys[:5]]), np.arange(3005))
    assert Counter(len(w) // 4 for w in packed["windows"]) == {1: 2995, 2: 5}
