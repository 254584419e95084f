"""Stages of the training corpus, alone and all together, also on odd and empty tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from .conftest import sentence


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(5)
    twice, unnumbered, nameless, clash, other = (sentence(rng, 80) for _ in range(5))
    near = twice.rsplit(" ", 1)[0] + " changed"
    rows = [(1, twice), (1, twice), (2, near), (3, unnumbered), (None, unnumbered), (None, nameless), (None, nameless)]
    rows += [(4, clash), (5, clash), (5, other)]
    docs = spark.createDataFrame([(*r, "en", "s", len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each(spark, docs.repartition(3), "")
    want = {(1, twice), (3, unnumbered), (None, nameless), (4, clash), (5, other)}
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(found) == len(want) and set(found) == want
    whole = corpus_pipeline.own_words(spark, kept, "")
    assert {(r["doc_id"], r["text"]) for r in whole.collect()} == want
    assert kept.columns == whole.columns == docs.columns


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def labelled(rng: random.Random, n: int) -> list[tuple]:
    """Made-up documents in two languages that differ in their letters."""
    words = {"north": ["hask", "vorn", "gelt", "brunk", "skarp"], "south": ["mia", "loue", "aria", "sola", "uvea"]}
    texts = [(lang, " ".join(rng.choice(words[lang]) + rng.choice("ae") for _ in range(60))) for lang in words for _ in range(n)]
    return [(i, text, lang, f"s{i % 2}", len(text)) for i, (lang, text) in enumerate(texts)]


def test_foreign_texts_go_and_learned_ones_stay(spark):
    rows = labelled(random.Random(2), 40)
    foreign = (900, " ".join(["щит", "жук", "ёлка", "цифра"] * 10), None, "s0", 100)
    short, empty, null = (901, "щит", None, "s0", 3), (902, "12 !", "north", "s0", 4), (903, None, "north", "s0", None)
    kept = corpus_pipeline.known_language(spark, documents(spark, [*rows, foreign, short, empty, null]), "")
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows} | {901}


def test_documents_stay_if_none_is_labelled(spark):
    rows = [(i, t, None, s, n) for i, t, _, s, n in labelled(random.Random(2), 5)]
    kept = corpus_pipeline.known_language(spark, documents(spark, [*rows, (99, "12", None, None, 2)]), "")
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows}


def test_a_shared_passage_stays_once(spark):
    rng = random.Random(7)
    passage = sentence(rng, 50)
    rows = [(i, f"{sentence(rng, 90)} {passage} {sentence(rng, 90)}", "en", "s", 1) for i in range(3)]
    rows.append((3, passage, "en", "s", 1))
    kept = corpus_pipeline.own_words(spark, documents(spark, rows), "").collect()
    assert sum(passage in r["text"] for r in kept) == 1
    assert {w for r in kept for w in r["text"].split()} == {w for r in rows for w in r[1].split()}
    assert all(r["n_chars"] == len(r["text"]) for r in kept)


@pytest.mark.parametrize("share", [1.0, 0.0])
def test_all_stages_run_on_odd_and_empty_tables(spark, odd_docs, tokenizer_dir, tmp_path, share):
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.where(F.lit(share) > 0).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(found) == bool(share)
    assert all(r["n_tokens"] > 0 and r["decoded"] for r in found)
