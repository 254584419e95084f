"""Quality rules as a short-circuit cascade.

A document is dropped by the first rule that rejects it; later rules are not
evaluated for it.  The order of the rules doesn't change which documents stay,
only the work: rules that reject many documents at little cost come first.  Cost
and rejections are measured on a small sample.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.words import words_of

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named test that is true for a document to drop, given its text and measures."""

    name: str
    rejects: Callable[[Column], Column]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the array."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(
            ordered,
            lambda o: F.filter(
                o, lambda x, k: (x["h"] == F.get(o, k - 1)["h"]) | (x["h"] == F.get(o, k + 1)["h"])
            ),
        )
        places = F.sort_array(F.transform(starts, lambda x: x["i"]))
        return bind(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.coalesce(F.least(F.get(p, k + 1) - at, F.lit(3)), F.lit(3))),
                F.lit(0).cast("long"),
                lambda total, new: total + new,
            ),
        )

    hashed = bind(
        words,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2])
        ),
    )
    return bind(hashed, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to the input.

    A null text counts as empty.  Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = bind(
        words_of(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")),
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c.lower() not in names]
    return docs.select(
        *kept,
        counted.alias("counted__"),
        (F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
    ).select(
        *kept, "counted__.n_words", "word_chars", "n_symbols", "n_dup_lines", "counted__.n_repeat_words"
    )


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


#: Rules over the text and its measures.
RULES = (
    Rule("odd word length", lambda text: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
    Rule("many symbols", lambda text: F.col("n_symbols") * 10 > F.col("n_words")),
    Rule("repeated lines", lambda text: F.col("n_dup_lines") * 10 > 3 * F.size(F.split(text, "\n"))),
    Rule("few letters", lambda text: F.regexp_count(text, F.lit(r"[^\p{L}\s]")) * 10 > 4 * F.col("word_chars")),
    Rule("shouting", lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 > 3 * F.col("word_chars")),
    Rule("cut-off lines", lambda text: F.regexp_count(text, F.lit(r"(?:\.\.\.|…)\s*(?:\n|$)")) * 10 > 3 * F.size(F.split(text, "\n"))),
)


def order_rules(sample: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> list[Rule]:
    """Rules by share of the sample rejected per second spent, largest first.

    `sample` holds texts and measures and should be stored, as it is read once per rule.
    """
    sample.count()
    text, worth = F.col(text_col), {}
    for rule in rules:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rule.rejects(text), F.lit(False)).cast("int"))).first()[0] or 0.0
        worth[rule.name] = share / max(time.perf_counter() - began, 1e-6)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def filter_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = 500
) -> DataFrame:
    """Measures of every text, `base_failed`, and `kept`: whether all rules pass.

    Adds to the input's columns, replacing columns of those names.  The rules
    run on whole texts, in the order found on at most `sample_rows` of them; the
    order affects speed only.  A null or empty text fails for having no words.
    An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c.lower() not in ("base_failed", "kept")]
    sample = measure_texts(docs.select(text_col).limit(sample_rows), text_col).persist()
    ordered = order_rules(sample, rules, text_col)
    sample.unpersist()
    text = F.coalesce(F.col(text_col), F.lit(""))
    # each rule is evaluated only where all earlier ones pass
    passes = reduce(lambda later, rule: F.when(rule.rejects(text), False).otherwise(later), reversed(ordered), F.lit(True))
    measured = measure_texts(docs.select(*kept), text_col)
    return measured.withColumn("base_failed", base_failed()).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(passes)
    )
