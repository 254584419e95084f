"""Quality rules, license notices and language identification."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logbeam.llm import language_id, licenses, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_measures(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark, odd_docs, odd_rows):
    more = ["a b c a b c a", "x x x x", "one\none\n\n two\none", "# <b> 1 | 2", "😀 é é"]
    docs = odd_docs.select("doc_id", "text", "n_words").union(spark.createDataFrame([(1, t, "") for t in more]))
    got = quality.measure_texts(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = Counter((r["text"], *(r[n] for n in names)) for r in got.collect())
    assert found == Counter((t, *expected_measures(t)) for t in [r[1] for r in odd_rows] + more)


def test_order_of_rules_changes_no_verdict(odd_docs, monkeypatch):
    def verdicts():
        return sorted((str(r["doc_id"]), str(r["text"]), r["kept"], r["base_failed"]) for r in quality.filter_quality(odd_docs).collect())

    first = verdicts()
    monkeypatch.setattr(quality, "order_rules", lambda sample, rules, text_col: list(reversed(rules)))
    assert verdicts() == first
    assert any(v[2] for v in first) and not any(v[2] for v in first if v[3])


def test_rules_that_reject_cheaply_come_first(spark):
    sample = quality.measure_texts(spark.createDataFrame([("a b",), ("c",)], "text string")).persist()
    never = quality.Rule("never", lambda text: F.lit(False))
    always = quality.Rule("always", lambda text: F.lit(True))
    assert [r.name for r in quality.order_rules(sample, [never, always])] == ["always", "never"]


def test_quality_of_no_rows(no_docs):
    assert quality.filter_quality(no_docs).count() == 0


@pytest.mark.parametrize(
    ("text", "phrases", "notices"),
    [
        (None, [], []),
        ("no notice here", [], []),
        ("Released under the MIT License.", [("mit", 1)], ["mit"]),
        ("under the mit license, under THE-MIT license", [("mit", 0), ("mit", 4)], ["mit"]),
        ("Apache License, Version 2.0", [("apache-2", 0)], ["apache-2"]),
        ("use CC-BY-NC-SA 4.0 or cc by nc", [("cc-by-nc", 1), ("cc-by-nc", 8)], ["cc-by-nc", "cc-by-nc-sa"]),
        ("licensed under the GNU General Public License, version 3.", [], ["gpl-3"]),
        ("SPDX-License-Identifier: BSD-3-Clause", [], ["bsd-3"]),
        ("a submit license and mit licenses", [], []),
    ],
)
def test_license_notices(spark, text, phrases, notices):
    row = licenses.scan_licenses(spark.createDataFrame([(text, "own")], "text string, notices string")).first()
    assert sorted((x["label"], x["start"]) for x in row["phrases"]) == phrases
    assert sorted({x["label"] for x in row["notices"]}) == notices


def examples(pattern: str) -> set[str]:
    """Texts that an expression of groups, optional parts and character sets matches, one for each choice."""
    part = re.search(r"(?:\(\?:([^()]*)\)|\[([^]]*)\]|([^()\[\]?|]))(\?)|\(\?:([^()]*)\)|\[([^]]*)\]", pattern)
    if not part:
        return set(pattern.split("|"))
    group, letters = part[1] or part[5], part[2] or part[6]
    choices = group.split("|") if group else [letters[0]] if letters else [part[3]]
    return set().union(*(examples(pattern[: part.start()] + c + pattern[part.end() :]) for c in [*choices, *[""] * bool(part[4])]))


def test_every_license_name_holds_its_keyword():
    for rule in licenses.signatures():
        for text in examples(rule.name):
            assert re.fullmatch(rule.name, text) and f" {rule.keyword}" in f" {text}", (rule.label, text)


def test_license_names_without_the_usual_word(spark):
    names = {
        "Expat License": "mit", "FreeBSD license": "bsd-2", "0BSD license": "bsd-0", "PSF License": "psf-2",
        "Common Development and Distribution License 1.0": "cddl-1.0", "Common Development and Distribution License 1.1": "cddl-1.1",
        "bigscience-openrail-m": "bigscience-rail-1", "creativeml-openrail-m": "bigscience-rail-1", "runs on FreeBSD": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame([(n,) for n in names], "text string"))
    assert {r[0]: r[1] for r in found.select("text", licenses.label_list(F.col("notices"))).collect()} == names


def test_phrase_places_match_plain_python(odd_docs, spark):
    texts = [f"x{i} Under the MIT license " * (i % 4) + "é cc. by, nc cc by nc \u212a" * (i % 3) for i in range(12)]
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string"))
    for row, text in zip(got.orderBy(F.monotonically_increasing_id()).collect(), texts, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = [
            (label, i)
            for phrase, label in licenses.PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert sorted((x["label"], x["start"]) for x in row["phrases"]) == sorted(want)
        assert row["n_words"] == len(words)


def test_licenses_of_odd_and_no_rows(odd_docs, no_docs):
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()
    assert licenses.scan_licenses(no_docs).count() == 0
    assert sum(len(s.settings) for s in licenses.signatures()) > 300


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = language_id.held_out(F.col("doc_id"))
    model = language_id.train_language_model(docs.where(~held))
    found = language_id.identify_language(docs.where(held), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1").isEmpty()


def test_language_of_odd_rows(odd_docs, no_docs):
    model = language_id.train_language_model(odd_docs)
    found = {r["text"]: r["lang_pred"] for r in language_id.identify_language(odd_docs, model).collect()}
    assert {found[t] for t in (None, "", " \n\t", "123 ###")} == {"und"}
    assert found["a b c"] == "en"
    assert language_id.train_language_model(no_docs) is None
    assert language_id.identify_language(odd_docs, None).where("lang_pred != 'und'").isEmpty()
    assert language_id.identify_language(no_docs, model).count() == 0
