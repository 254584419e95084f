"""Rows invented for these tests, with nulls, empty texts, copies and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [a + b + c for a in ("ka", "ro", "mi", "tu") for b in ("n", "l", "ster", "") for c in ("o", "ia", "em", "ust")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source): shared passages, near copies, repeated rows and empty texts."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    base = sentence(rng, 200)
    rows = [(i, sentence(rng, rng.randrange(1, 150)), "en", f"s{i % 3}") for i in range(40)]
    rows += [(40 + i, f"{sentence(rng, 20)}\n{passage}\t {sentence(rng, 15)}", "en", None) for i in range(4)]
    rows += [(50 + i, base.replace(base.split()[i * 9], "changed", 1), None, "s1") for i in range(6)]
    rows += [(60, base, "en", "s1"), (61, base, "en", "s2"), (61, base, "en", "s2"), (None, base, "en", "s2")]
    rows += [(70, None, "en", "s0"), (71, "", None, None), (72, " \n\t", "en", "s0"), (73, "123 ###", "en", "s0")]
    rows += [(80, passage + " " + passage, "en", "s0"), (81, "a b c", "en", "s9"), (82, "a b c", "en", "s9")]
    return rows + [(90, " é　Ω x\x1cy " * 30, "en", "s2"), (91, "w" * 30000, "en", "s2")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows, with further columns whose names operators use themselves."""
    clash = ("size", "score", "Kept", "bucket", "text_key", "hash", "n_words", "target")
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in clash)
    return spark.createDataFrame([(*r, *["own"] * len(clash)) for r in odd_rows], schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
