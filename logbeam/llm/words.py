"""Words, word hashes and word windows shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters.
Words are found and hashed by Spark expressions; windows over the word hashes
are combined with numpy inside tasks.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Texts go to Python in batches of about this size, or of one text if it is longer.
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Limit batches of the session's next jobs by size, so that memory doesn't grow with the length of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def release_memory() -> None:
    """Return freed memory to the system, where the platform lets a process do so."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(task: Callable) -> Callable:
    """A function of one argument for Python tasks that leaves no freed memory with its process.

    Python processes wait for further tasks when theirs ends, and an executor has
    several of them.  What each once needed at most would otherwise add up.
    """

    @functools.wraps(task)
    def stream(batches):
        yield from task(batches)
        release_memory()

    @functools.wraps(task)
    def call(rows):
        result = task(rows)
        release_memory()
        return result

    return stream if inspect.isgeneratorfunction(task) else call


def words_of(text: Column) -> Column:
    """Array of the words of a text, in order; empty for a null, empty or blank text."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.filter(parts, lambda word: word != "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def word_hashes(text: Column) -> Column:
    """Array of 64-bit hashes, one per word."""
    return F.transform(words_of(text), lambda word: F.xxhash64(word))


def text_key(text: Column) -> Column:
    """128-bit identity of a text as 16 bytes, equal for equal texts; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive values, by start position.

    Runs are joined from runs of half their length, so the cost grows with the
    logarithm of the width.  The result has `len(hashes) - width + 1` entries.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    run, length = mix(hashes.view(np.uint64) if hashes.dtype == np.int64 else hashes), 1
    done, covered = None, 0
    rest = width
    while rest:
        if rest & 1:
            done = run if done is None else _joined(done, run, covered)
            covered += length
        rest >>= 1
        if rest:
            run = _joined(run, run, length)
            length *= 2
    return done[: len(hashes) - width + 1]


def _joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hash of each left run followed by the right run that starts `gap` later."""
    size = min(len(left), len(right) - gap)
    out = left[:size] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += right[gap : gap + size]
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def full_windows(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one document, for documents laid end to end.

    Returns the start positions and the document number of each.
    """
    counts = np.maximum(lengths - width + 1, 0)
    first = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[owner] + offset, owner
