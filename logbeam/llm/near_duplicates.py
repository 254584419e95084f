"""Groups of near-duplicate documents by ProbMinHash, banding and exact verification.

A text is its set of word shingles.  Every shingle sends arrivals of a Poisson
process, at a rate of its weight, to random registers; a register keeps the
earliest.  A shingle stops once its next arrival is later than all of the text's
registers.  Two texts agree in a register with a probability equal to their
weighted Jaccard similarity.  All shingles weigh the same here, so this is the
similarity that links are judged by, however long single words are.

Texts that agree in all registers of a band share a bucket.  One text leads each
bucket and is compared with the others; where that leaves several groups in a bucket, all its
texts are compared in blocks.  A link needs an exact Jaccard similarity of the
plain shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.repeats import WORDS_AT_ONCE, batches_of_words
from logbeam.llm.words import bound_batches, full_windows, mix, text_key, tidy, window_hashes, word_hashes
from logbeam.session import ensure_checkpoint_dir, new_work_dir

BANDS = 28
ROWS = 5
#: Blocks in which crowded buckets are compared: about so many texts, and so many shingles at a time.
BLOCK = 1024
COLUMNS = 4096


def shingle_sets(words: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of texts laid end to end: (hash, text number), by text.

    A text of fewer than `width` words has one shingle of all its words.
    """
    first = np.cumsum(lengths) - lengths
    starts, owner = full_windows(lengths, width)
    hashes = window_hashes(words, width)[starts]
    for n in range(1, width):
        short = np.flatnonzero(lengths == n)
        if len(short):
            hashes = np.concatenate([hashes, window_hashes(words, n)[first[short]]])
            owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def signatures(hashes: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Earliest arrival in each register, one row per text; infinite for a text without shingles."""
    earliest = np.full(texts * registers, np.inf)
    time, state, place = np.zeros(len(hashes)), mix(hashes), owner
    weights = weights.astype(np.float64)
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        register = (mix(state ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)) % np.uint64(registers)
        np.minimum.at(earliest, place * registers + register.astype(np.int64), time)
        early = time < earliest.reshape(texts, registers).max(axis=1)[place]
        time, state, place, weights = time[early], state[early], place[early], weights[early]
    return earliest.reshape(texts, registers)


def describe_texts(texts: DataFrame, width: int) -> DataFrame:
    """Band hashes of each text, for rows of text_key and hashes (of words)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, lengths in batches_of_words(batches):
            hashes, owner = shingle_sets(words, lengths, width)
            found = signatures(hashes, np.ones(len(hashes)), owner, len(lengths), BANDS * ROWS)
            pieces = mix(found.view(np.uint64)).reshape(len(lengths), BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), pieces.shape[:2])
            for n in range(ROWS):
                bands = mix(bands ^ pieces[:, :, n])
            offsets = pa.array(np.arange(len(lengths) + 1) * BANDS, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("text_key"), lists], ["text_key", "bands"])

    return texts.mapInArrow(tidy(describe), "text_key binary, bands array<long>")


def shingles_of(texts: DataFrame, width: int) -> DataFrame:
    """Sets of shingle hashes, for rows of text_key and hashes (of words)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, lengths in batches_of_words(batches):
            hashes, owner = shingle_sets(words, lengths, width)
            offsets = pa.array(np.searchsorted(owner, np.arange(len(lengths) + 1)), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("text_key"), lists], ["text_key", "shingles"])

    return texts.mapInArrow(tidy(collect), "text_key binary, shingles array<long>")


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table, written to and read from the shared work folder."""
    path = new_work_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of text keys whose shingle sets are similar enough."""
    one = sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    alike = shared >= threshold * (F.size("x") + F.size("y") - shared)
    return pairs.join(one, "a").join(other, "b").where(alike).select("a", "b")


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after linking: `groups` has (text_key, group) and `links` pairs (a, b) of groups.

    Each group takes the smallest label next to it, and then its label's own
    label, until nothing changes; the number of steps grows with the logarithm
    of the longest chain.
    """
    edges = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.select(F.col("a").alias("group")).distinct().withColumn("label", F.col("group")).checkpoint()
    while True:
        near = edges.join(labels, edges["b"] == labels["group"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["group"] == near["a"], "left").select(
            "group", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        target = lower.select(F.col("group").alias("at"), F.col("label").alias("further"))
        moved = lower.join(target, lower["label"] == target["at"], "left").select(
            "group", "old", F.least("label", "further").alias("label")
        ).checkpoint()
        labels = moved.select("group", "label")
        if moved.where("old != label").isEmpty():
            break
    return groups.join(labels, "group", "left").select("text_key", F.coalesce("label", "group").alias("group"))


def linked_in_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that join texts of different groups, found by comparing all texts of a block.

    `rows` has text_key, group and shingles.  Shared shingles are counted by products
    of the texts' presence vectors.  Each text comes with one text of its joined group.
    """
    sizes = rows["shingles"].map(len).to_numpy(np.float64)
    codes, values = pd.factorize(np.concatenate(rows["shingles"].to_numpy()))
    common = np.bincount(codes) > 1
    column = (np.cumsum(common) - 1)[codes]
    text = np.repeat(np.arange(len(rows)), sizes.astype(int))[common[codes]]
    column = column[common[codes]]
    shared = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    for start in range(0, int(common.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        present = np.zeros((len(rows), COLUMNS), np.float32)
        present[text[part], column[part] - start] = 1
        shared += present @ present.T
    alike = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared)
    groups = pd.factorize(rows["group"])[0]
    alike |= groups[:, None] == groups[None, :]
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(alike, label[None, :], len(rows)).min(axis=1)
    joined = groups[label] != groups
    keys = rows["group"].to_numpy()
    return pd.DataFrame({"a": keys[joined], "b": keys[label[joined]]}).drop_duplicates()


def link_buckets(buckets: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Groups of texts, as (text_key, group), from rows of (bucket, text_key).

    First every text is compared with the smallest key of each of its buckets,
    which joins most copies.  In buckets that still hold several groups all texts are then
    compared, in blocks of bounded size; no pair of a bucket stays untried.
    """
    leaders = buckets.groupBy("bucket").agg(F.min("text_key").alias("leader"))
    pairs = buckets.join(leaders, "bucket").where("leader < text_key").select(F.col("leader").alias("a"), F.col("text_key").alias("b"))
    alone = buckets.select("text_key").distinct().withColumn("group", F.col("text_key"))
    groups = stored(joined_groups(alone, similar(pairs.distinct(), sets, threshold)), "groups")

    members = buckets.join(groups, "text_key")
    several = members.groupBy("bucket").agg(
        F.min("group").alias("least"), F.max("group").alias("most"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    placed = (
        members.join(several.where("least != most").select("bucket", "blocks"), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
        .select("bucket", "text_key", "group", "block", other.alias("other"))
        .select("bucket", "text_key", "group", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .join(sets, "text_key")
    )
    links = placed.groupBy("bucket", "one", "two").applyInPandas(
        lambda rows: linked_in_block(rows, threshold), "a binary, b binary"
    )
    return joined_groups(groups, links)


def has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def row_key(id: Column, text: Column) -> Column:
    """128-bit identity of an id and a text as 16 bytes; a null id counts as an id of its own."""
    return F.coalesce(F.unhex(F.md5(F.concat(text_key(text), id.cast("string").cast("binary")))), text_key(text))


def group_texts(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of linked texts, as (text_key, group); texts that resemble no other may be missing."""
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession, 8 * WORDS_AT_ONCE)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(has_words(F.col("text")))
    worded = rows.select("text", text_key(F.col("text")).alias("text_key"), row_key(F.col("id"), F.col("text")).alias("row_key"))
    described = describe_texts(worded.select("text_key", word_hashes(F.col("text")).alias("hashes")), width)
    bands = stored(described, "bands").dropDuplicates(["text_key"]).select("text_key", F.explode("bands").alias("bucket"))
    crowded = bands.groupBy("bucket").agg(F.min("text_key").alias("least"), F.max("text_key").alias("most"))
    buckets = stored(bands.join(crowded.where("least != most").select("bucket"), "bucket"), "buckets")
    one_each = worded.groupBy("text_key").agg(F.min("row_key").alias("row_key"))
    wanted = buckets.select("text_key").distinct().join(one_each, "text_key")
    # rows that agree in id and text, or lack an id, still come several times
    chosen = worded.join(wanted, "row_key", "left_semi").select("text_key", "text").dropDuplicates(["text_key"])
    sets = stored(shingles_of(chosen.select("text_key", word_hashes(F.col("text")).alias("hashes")), width), "shingles")
    return link_buckets(buckets, sets, threshold)


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its id and `class_id`, the smallest id of its group.

    Documents are in one group if a chain of links joins them: equal texts, or
    word shingles with a Jaccard similarity of `threshold` or more.

    A document with a null text or a text without words is alone in its class;
    if its id is null too, so is its class.  Repeated rows share a class.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    groups = group_texts(docs, threshold, width, id_col, text_col)
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).alias("id"), F.when(has_words(text), text_key(text)).alias("text_key"))
    placed = keyed.join(groups, "text_key", "left").select("id", F.coalesce("group", "text_key").alias("group"))
    least = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("class_id"))
    return placed.join(least, "group", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))


def keep_one_of_each(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Exactly one row of each group of near duplicates: the one with the smallest id.

    A null id comes after all others.  Ids may repeat: different texts with one id
    are told apart, and rows that agree in id and text count as one document.
    Documents without words have no near duplicates.
    """
    groups = group_texts(docs, threshold, width, id_col, text_col)
    number, text = F.col(id_col), F.col(text_col)
    key = row_key(number, text)
    rows = docs.select(
        F.when(has_words(text), text_key(text)).otherwise(key).alias("text_key"),
        F.struct(number.isNull().alias("unnumbered"), number.alias("id"), key.alias("row_key")).alias("row"),
    )
    # copies of a text are reduced first, so that a common text doesn't gather in one task
    least = rows.groupBy("text_key").agg(F.min("row").alias("row")).join(groups, "text_key", "left")
    chosen = least.groupBy(F.coalesce("group", "text_key")).agg(F.min("row").alias("row")).select(F.col("row.row_key").alias("row_key__"))
    single = docs.withColumn("row_key__", key).dropDuplicates(["row_key__"])
    return single.join(chosen, "row_key__", "left_semi").select(docs.columns)
