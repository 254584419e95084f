"""Exact duplicates, found by counting quotient filters.

A text's fingerprint is split into a quotient (its leading bits) and a remainder.
Every task builds a filter of its own: for each quotient, the sorted remainders and
how often each came.  Filters merge without loss by merging the sorted remainders of
a quotient and adding their counts.  Only rows whose fingerprint came more than once
are compared further, by the SHA-256 of all bytes of their text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.near_duplicates import stored

# Ship this module's code with the Python tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A quotient has about so many remainders, of so many bytes; tasks take so many fingerprints at a time.
REMAINDERS = 1 << 18
REMAINDER_BYTES = 5
AT_ONCE = 1 << 20
#: Groups that hold more than this share of all rows are few enough to broadcast.
LARGE_SHARE = 1e-4
BLANKS = " \t\n\x0b\f\r"


def without_blanks(text: Column) -> Column:
    """The text without any ASCII white space; empty for a null text."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def merge_counts(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with the sum of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def pack_run(remainders: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """A quotient's remainders, and place and count of those that came more than once."""
    often = np.flatnonzero(counts > 1)
    low = remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
    return low.tobytes(), often.astype(np.uint32).tobytes(), counts[often].astype(np.int64).tobytes()


def unpack_run(remainders: bytes, often: bytes, copies: bytes) -> tuple[np.ndarray, np.ndarray]:
    low = np.frombuffer(remainders, np.uint8).reshape(-1, REMAINDER_BYTES)
    values = np.zeros((len(low), 8), np.uint8)
    values[:, :REMAINDER_BYTES] = low
    counts = np.ones(len(low), np.int64)
    counts[np.frombuffer(often, np.uint32)] = np.frombuffer(copies, np.int64)
    return values.view("<u8").ravel(), counts


def repeated_fingerprints(rows: DataFrame, bits: int) -> DataFrame:
    """Fingerprints that occur more than once, as (fingerprint, copies), from rows of `fingerprint`.

    Fingerprints are numbers below 2 ** (bits + 8 * REMAINDER_BYTES).
    """
    width, names = np.uint64(8 * REMAINDER_BYTES), ["quotient", "remainders", "often", "copies"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filter_of(parts: list[np.ndarray]) -> pa.RecordBatch:
            values = np.concatenate(parts).view(np.uint64)
            values, counts = merge_counts(values, np.ones(len(values), np.int64))
            quotients, cuts = np.unique(values >> width, return_index=True)
            runs = [pack_run(v, c) for v, c in zip(np.split(values, cuts[1:]), np.split(counts, cuts[1:]), strict=True)]
            types = [pa.binary()] * 3
            columns = [pa.array(c, t) for c, t in zip(zip(*runs, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(quotients.astype(np.int64)), *columns], names)

        held = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy(zero_copy_only=False))
            if sum(map(len, held)) >= AT_ONCE:
                yield filter_of(held)
                held = []
        if held:
            yield filter_of(held)

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack_run(*run) for run in zip(runs["remainders"], runs["often"], runs["copies"], strict=True)]
        values, counts = merge_counts(*map(np.concatenate, zip(*parts, strict=True)))
        high = np.uint64(runs["quotient"].iloc[0]) << width
        again = counts > 1
        return pd.DataFrame({"fingerprint": (values[again] | high).view(np.int64), "copies": counts[again]})

    filters = rows.select("fingerprint").mapInArrow(build, "quotient long, remainders binary, often binary, copies binary")
    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long, copies long")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, how: str) -> DataFrame:
    """Join rows with their groups, of which some may hold a large share of all rows.

    At most 1 / LARGE_SHARE groups are that large: they are broadcast, and only the
    rows of other groups are shuffled.  `how` is "left" or "inner".
    """
    least = int(total * LARGE_SHARE)
    large = F.broadcast(groups.where(F.col(size) > least))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size) <= least), key, how)
    return rows.join(large, key).unionByName(others)


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of rows whose texts are equal apart from ASCII white space.

    Returns, for every row, its id, `keep_id` (the id of the row that stays),
    `group_size`, `kept` and `text_sha256` (of the text without white space).  The
    longest original text stays, then the smallest id; a null id comes after all
    others.  Exactly one row of a group stays, also if rows repeat.

    A null text counts as empty, and all texts without other characters are equal.
    An empty table gives an empty result.  Other columns are ignored.
    """
    text = without_blanks(F.col(text_col))
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.char_length(text_col), F.lit(0)).alias("length"), text.alias("text"))
    # the row number is written with the row, which fixes it
    rows = stored(
        narrow.select(
            "id", "length", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("hash"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "fingerprints",
    )
    total = rows.count()
    bits = min(23, max(5, int(np.ceil(np.log2(max(1, total / REMAINDERS))))))
    rows = rows.withColumn("fingerprint", F.shiftrightunsigned("hash", 64 - bits - 8 * REMAINDER_BYTES))
    repeated = stored(repeated_fingerprints(rows, bits), "repeated-fingerprints")
    suspects = join_groups(rows.select("fingerprint", "digest", "length", "id", "number"), repeated, "fingerprint", "copies", total, "inner")
    best = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("unnumbered"), "id", "number")
    groups = suspects.groupBy("digest").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.where("group_size > 1").select("digest", "best.id", "best.number", "group_size").toDF("digest", "keep_id", "keep_number", "group_size"), "equal-texts")
    found = join_groups(rows.select("digest", "id", "number"), groups, "digest", "group_size", total, "left")
    alone = F.col("group_size").isNull()
    return found.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("number") == F.col("keep_number"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
