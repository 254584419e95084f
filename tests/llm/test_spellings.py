"""Spelling variants, against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logbeam.llm import spellings


def apart(a: str, b: str) -> bool:
    """Whether one edit leads from a to b, by trying all edits."""
    if len(a) > len(b):
        a, b = b, a
    shorter = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a != b and (a in shorter if len(a) < len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Made-up words with misspellings, repeated letters, very long words and chains of forms."""
    rng, found = random.Random(9), {}
    for _ in range(60):
        word = "".join(rng.choice("abéno") for _ in range(rng.randrange(7, 11)))
        found[word] = rng.choice([2, 30, 500])
        for _ in range(6):
            i = rng.randrange(len(word) + 1)
            word = word[:i] + rng.choice(["", "a", "ÿ"]) + word[i + rng.randrange(2) :]
            if len(word) >= 7:
                found[word] = rng.choice([2, 3, 40])
    found |= {"a" * 7: 2, "a" * 8: 20, "a" * 9: 200, "w" * 300: 2, "w" * 301: 20, "w" * 48: 2, "w" * 49: 3}
    return found


@pytest.mark.parametrize(("entries", "frequent"), [(1 << 18, 20_000), (60, 20_000), (1 << 18, 5)])
def test_variants_match_all_pairs(spark, counts, monkeypatch, entries, frequent):
    """Also with split lists, and with another dictionary."""
    monkeypatch.setattr(spellings, "ENTRIES", entries)
    monkeypatch.setattr(spellings, "FREQUENT", frequent)
    rows = [(w, n) for w, n in counts.items()] + [("short", 50), ("onceonly", 1), (None, 3)]
    words = spark.createDataFrame(rows, "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")))
    found = Counter(map(tuple, spellings.group_spellings(words).collect()))
    assert found == Counter(expected(counts))


def test_words_of_texts(odd_docs, spark):
    texts = spark.createDataFrame([("Été ÀB-c×d 12 über_x",), (None,), ("",)], "text string")
    found = [r[0] for r in texts.select(spellings.latin_words(F.col("text"))).collect()]
    assert found == [["Été", "Àb", "c×d", "über", "x"], [], []]


def test_no_words(no_docs):
    assert spellings.group_spellings(no_docs.select(F.col("text").alias("word"))).count() == 0
    with pytest.raises(ValueError, match="more frequent"):
        spellings.group_spellings(no_docs, ratio=1)
