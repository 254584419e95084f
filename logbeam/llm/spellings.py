"""Spelling variants grouped by a variable-length gram index.

1. Grams of LEAST to MOST letters are counted over all words; a gram is worth
   extending only while it is frequent.  The frequent ones form the dictionary.
2. Each word is cut into one gram per position: the shortest that isn't frequent.
   A gram depends on its own letters alone, so one edit affects only the grams that
   cover its place.
3. If one edit can affect `n` grams of a word, its `n + 1` rarest grams are enough: two
   words that are one edit apart share one of these, at places that fit.
4. Words that share such a gram are verified letter by letter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.near_duplicates import stored

# Ship this module's code with the Python tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST, MOST = 2, 5
#: A gram is frequent if more than one in so many places holds it, which bounds the dictionary
#: to MOST - LEAST + 1 times as many grams.
FREQUENT = 20_000
#: Lists of grams are dealt into groups of about so many entries; longer lists are split.
ENTRIES = 1 << 16
#: Words of up to so many letters are compared as rows of a matrix, so many pairs at a time.
LETTERS = 48
PAIRS = 1 << 20
START, END = "\x01", "\x02"


def latin_words(text: Column, least: int = 1) -> Column:
    """Array of the runs of at least `least` letters from A to z and from À to ÿ, with A to Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, capitals, capitals.lower()))


def frequent_grams(words: DataFrame) -> tuple[dict[str, int], int]:
    """Counts of the frequent grams of all words, and the count that a gram must exceed to be one."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    places = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    limit = max(places // FREQUENT, 20)
    starts = F.sequence(F.lit(1), F.char_length(marked) - LEAST + 1)
    longest = words.select(F.explode(F.transform(starts, lambda at: F.substring(marked, at, F.lit(MOST)))).alias("longest"))
    # equal longest grams are counted first, and their beginnings from those counts
    counted = longest.groupBy("longest").agg(F.count(F.lit(1)).alias("n"))
    sizes = F.sequence(F.lit(LEAST), F.char_length("longest"))
    begun = counted.select("n", F.explode(F.transform(sizes, lambda size: F.substring("longest", F.lit(1), size))).alias("gram"))
    grams = begun.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > limit)
    return {r["gram"]: r["n"] for r in grams.collect()}, limit


def rarest_grams(word: str, frequent: dict[str, int], limit: int) -> list[tuple[str, int]]:
    """(gram, place) of as many of a word's rarest grams as two words one edit apart must share one of."""
    marked, grams = f"{START}{word}{END}", []
    size, covered = len(marked), [0] * (len(marked) + MOST)
    for place in range(size - LEAST + 1):
        end = place + LEAST
        while end < size and end < place + MOST and marked[place:end] in frequent:
            end += 1
        grams.append((frequent.get(marked[place:end], limit), marked[place:end], place))
        for at in range(place, end):
            covered[at] += 1
    grams.sort()
    return [(gram, place) for _, gram, place in grams[: max(covered) + 1]]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter tells two words apart; `a` isn't the longer one."""
    if a == b or len(b) - len(a) not in (0, 1):
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def letter_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of words as rows from the first letter and as rows from the last, filled up with zeros."""
    cut = [w if len(w) <= LETTERS else "" for w in words]
    ahead = np.array([w.encode("latin-1") for w in cut], f"S{LETTERS}").view(np.uint8).reshape(len(words), LETTERS)
    back = np.array([w[::-1].encode("latin-1") for w in cut], f"S{LETTERS}").view(np.uint8).reshape(len(words), LETTERS)
    return ahead, back


def verified(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, letters: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> np.ndarray:
    """Which pairs of rows (a, b) are one edit apart; `a` is never the longer one."""
    ahead, back = letters
    start = (ahead[a] != ahead[b]).argmax(axis=1)
    end = (back[a] != back[b]).argmax(axis=1)
    same = sizes[a] == sizes[b]
    near = np.where(same, start + end + 1 == sizes[a], start + end >= sizes[a])
    for i in np.flatnonzero(sizes[b] > LETTERS):
        near[i] = one_edit_apart(words[a[i]], words[b[i]])
    return near


def near_pairs(entries: pd.DataFrame) -> pd.DataFrame:
    """Pairs of words one edit apart among words that share a gram at places that fit.

    `entries` has gram, place, word and home; the longer word of a pair, or both if equally
    long, must be at home.
    """
    code, distinct = pd.factorize(entries["word"].to_numpy(object))
    sizes = np.array([len(word) for word in distinct], np.int64)
    letters = letter_rows(distinct.tolist())
    gram = pd.factorize(entries["gram"])[0].astype(np.int64)
    place, home = entries["place"].to_numpy(np.int64), entries["home"].to_numpy(bool)

    span = int(sizes.max()) + 3
    where = (gram * span + sizes[code]) * span + place
    order = np.argsort(where, kind="stable")
    where, code, home = where[order], code[order], home[order]
    found = []
    for shift in (0, span, span + 1):  # equally long; one letter more after the gram; one more before it
        first = np.searchsorted(where, where + shift) if shift else np.arange(1, len(where) + 1)
        count = np.searchsorted(where, where + shift, "right") - first
        upto = np.cumsum(count)
        for part in np.split(np.arange(len(where)), np.searchsorted(upto, np.arange(PAIRS, upto[-1], PAIRS))):
            a = np.repeat(part, count[part])
            b = np.arange(len(a)) - np.repeat(np.cumsum(count[part]) - count[part], count[part]) + first[a]
            fit = home[b] & (home[a] | (shift > 0))
            a, b = code[a[fit]], code[b[fit]]
            near = verified(a, b, sizes, letters, distinct)
            found.append(np.unique(a[near] * len(distinct) + b[near]))
    one, other = np.divmod(np.unique(np.concatenate(found)), len(distinct))
    pairs = [(min(a, b), max(a, b)) for a, b in zip(distinct[one], distinct[other], strict=True)]
    return pd.DataFrame(pairs, columns=["a", "b"], dtype=object)


def link_near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of words one edit apart, each once, from distinct words."""
    frequent, limit = frequent_grams(words)
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            out = [(gram, place, word) for word in batch["word"] for gram, place in rarest_grams(word, known, limit)]
            yield pd.DataFrame(out, columns=["gram", "place", "word"])

    lists = stored(words.select("word").mapInPandas(cut, "gram string, place long, word string"), "gram-lists")
    lengths = lists.groupBy("gram").agg(F.count(F.lit(1)).alias("length"))
    total, longest = (lengths.agg(F.sum("length"), F.max("length")).first())
    groups = max(8, -(-(total or 0) // ENTRIES))
    entries = lists.select("gram", "place", "word", F.lit(True).alias("home"), F.pmod(F.xxhash64("gram"), F.lit(groups)).alias("group"))
    if (longest or 0) > ENTRIES:
        # a long list is split by word length and place; words also visit where one letter more may lead
        long = lengths.where(F.col("length") > ENTRIES).select("gram")
        size = F.char_length("word")
        visits = F.explode(F.array(*[F.struct((size + s).alias("size"), (F.col("place") + p).alias("at"), F.lit(s == 0).alias("home")) for s, p in ((0, 0), (1, 0), (1, 1))]))
        split = lists.join(long, "gram", "left_semi").select("gram", "place", "word", visits.alias("to"))
        split = split.select("gram", "place", "word", "to.home", F.pmod(F.xxhash64("gram", "to.size", "to.at"), F.lit(groups)).alias("group"))
        entries = entries.join(long, "gram", "left_anti").unionByName(split)
    return entries.groupBy("group").applyInPandas(near_pairs, "a string, b string").distinct()


def group_spellings(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words with the more usual spelling that each may be a variant of.

    `words` has one row per occurrence, in column `word`: Latin letters up to U+00FF.
    Words of fewer than `min_letters` letters or with fewer than `min_count`
    occurrences are left out.  Near words differ by one inserted, deleted or replaced letter.

    Returns `word`; `form`, its near word with most occurrences (then the first in
    code-point order) if it has at least `ratio` times as many, else null; `root`, which
    following the forms leads to; `n`, the occurrences; `n_near`, the number of near
    words; and `form_n`, the form's occurrences.  Null words are left out, and an empty
    table gives an empty result.  `ratio` must be above 1.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    long = words.where(F.char_length("word") >= min_letters)
    counted = stored(long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "word-counts")
    pairs = stored(link_near_words(counted), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    counts = counted.select(F.col("word").alias("b"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "b")).alias("best")
    near = both.join(counts, "b").groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.b")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "spellings",
    )
    # counts grow by `ratio` with each form, so chains are short; every turn doubles what a step covers
    steps = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(int(np.ceil(np.log2(63 / np.log2(ratio))))):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    found = judged.join(steps, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
