"""Removal of passages that repeat across or within documents.

Every text is cut into reference blocks that don't overlap.  A repeated passage
of `window` words holds at least one whole block of the text it lies in, so:

1. every run of a block's length, at every position of every text, is looked up
   among the blocks, which finds the blocks that occur more than once;
2. around such blocks, every window of full length is compared, which extends
   the hits to maximal exact repeats;
3. the words covered by repeated windows are removed.

Tasks send each other sorted arrays of hashes, split by leading hash bits into
buckets of bounded size.  Where a task itself sees a passage more than once, it
settles those places alone and tells the passage's bucket only that it repeats.  A
notice found in a third of all texts thus sends its bucket at most one place for
every WORDS_AT_ONCE words of input.  Tasks read their texts in the order of their
keys, so one that runs again after a loss settles the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.llm.words import bound_batches, full_windows, mix, text_key, tidy, window_hashes, word_hashes

#: A bucket holds about so many runs; tasks take so many words at a time.
RUNS_PER_BUCKET = 1 << 21
WORDS_AT_ONCE = 1 << 19
KEY_BYTES = 16
#: There are at least 2 ** 5 buckets, so that small inputs keep many cores busy as well.
LEAST_BITS = 5


def batches_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of batches with about WORDS_AT_ONCE word hashes: (rows, hashes, words per row).

    The column `hashes` may be null, which counts as empty.
    """
    for batch in batches:
        column = batch.column("hashes")
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        turn = (np.cumsum(lengths) - 1) // WORDS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                part = batch.slice(start, end - start)
                yield part, part.column("hashes").flatten().to_numpy(zero_copy_only=False), lengths[start:end]


def first_of_each(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether its key is new, and how many rows of the batch share the key."""
    codes, _ = pd.factorize(np.array(keys.to_pylist(), dtype=object))
    first = np.zeros(len(codes), bool)
    first[np.unique(codes, return_index=True)[1]] = True
    return first, np.bincount(codes)[codes]


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Slices of rows sorted by bucket."""
    numbers, starts = np.unique(bucket, return_index=True)
    for number, start, end in zip(numbers.tolist(), starts, [*starts[1:], len(bucket)], strict=False):
        yield number, slice(start, end)


def settled_places(keys: np.ndarray, start: np.ndarray, turn: int, bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Places that need no comparison, as (bucket, text keys, starts).

    The bucket depends on the text and the turn, so that places of one passage, or of
    copies of one text, spread over all buckets.
    """
    spread = mix(np.ascontiguousarray(keys[:, :8]).view(np.uint64).ravel() + np.uint64(turn)) >> np.uint64(64 - bits)
    order = np.argsort(spread, kind="stable")
    for number, part in by_bucket(spread[order]):
        yield number, keys[order[part]].tobytes(), start[order[part]].astype(np.int32).tobytes()


def repeated_values(once: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Sorted distinct values that are in `often`, or twice in `once` and `often` together."""
    values = np.sort(np.concatenate([once, often, often]))
    return np.unique(values[1:][values[1:] == values[:-1]])


def repeated_blocks(texts: DataFrame, block: int, bits: int) -> DataFrame:
    """Start words of the blocks that occur more than once, as rows of (text_key, starts).

    `texts` has text_key and hashes, and each partition is sorted by text_key.
    """
    fields = (
        "bucket int, once binary, often binary, block_hash binary, block_text binary, block_start binary, "
        "settled_text binary, settled_start binary"
    )
    names = [f.split()[0] for f in fields.split(", ")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (rows, hashes, lengths) in enumerate(batches_of_words(batches)):
            starts, owner = full_windows(lengths, block)
            if not len(starts):
                continue
            runs = window_hashes(hashes, block)[starts]
            runs = (runs >> np.uint64(64 - bits) << np.uint64(32)) | (runs & np.uint64(0xFFFFFFFF))
            new, _ = first_of_each(rows.column("text_key"))
            offset = starts - (np.cumsum(lengths) - lengths)[owner]
            anchors = np.flatnonzero((offset % block == 0) & new[owner])
            anchors = anchors[np.argsort(runs[anchors], kind="stable")]
            values, counts = np.unique(runs, return_counts=True)
            keys = np.frombuffer(b"".join(rows.column("text_key").to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
            settled = counts[np.searchsorted(values, runs[anchors])] > 1
            settled, anchors = anchors[settled], anchors[~settled]
            blocks = dict(by_bucket(runs[anchors] >> np.uint64(32)))
            out = []
            for number, part in by_bucket(values >> np.uint64(32)):
                low, again = values[part].astype(np.uint32), counts[part] > 1
                own = anchors[blocks.get(number, slice(0))]
                out.append((
                    number, low[~again].tobytes(), low[again].tobytes(), runs[own].astype(np.uint32).tobytes(),
                    keys[owner[own]].tobytes(), offset[own].astype(np.int32).tobytes(), b"", b"",
                ))
            for number, *places in settled_places(keys[owner[settled]], offset[settled], turn, bits):
                out.append((number, *[b""] * 5, *places))
            types = [pa.int32()] + [pa.binary()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], names)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        joined = {name: b"".join(rows[name]) for name in names[1:]}
        twice = repeated_values(np.frombuffer(joined["once"], np.uint32), np.frombuffer(joined["often"], np.uint32))
        found = np.flatnonzero(np.isin(np.frombuffer(joined["block_hash"], np.uint32), twice))
        keys = np.frombuffer(joined["block_text"], f"V{KEY_BYTES}")[found].tobytes() + joined["settled_text"]
        starts = np.frombuffer(joined["block_start"], np.int32)[found].tobytes() + joined["settled_start"]
        return pd.DataFrame({
            "text_key": [keys[i : i + KEY_BYTES] for i in range(0, len(keys), KEY_BYTES)],
            "start": np.frombuffer(starts, np.int32),
        })

    hits = texts.mapInArrow(tidy(look_up), fields).groupBy("bucket").applyInPandas(tidy(match), "text_key binary, start int")
    return hits.groupBy("text_key").agg(F.collect_set("start").alias("starts"))


def windows_around(starts: np.ndarray, block: int, window: int, length: int) -> np.ndarray:
    """Starts of the windows of a text that hold one of its blocks whole."""
    around = (np.asarray(starts)[:, None] - np.arange(window - block + 1)[None, :]).ravel()
    return np.unique(around[(around >= 0) & (around <= length - window)])


def all_but_first(hashes: np.ndarray, keys: np.ndarray, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows whose window also lies in a text with a smaller key, or earlier in the same text.

    `keys` has one row per text, and `text` says which of them each window lies in.
    """
    _, rank = np.unique(keys, axis=0, return_inverse=True)
    place = (rank.ravel().astype(np.int64)[text] << 32) | starts
    order = np.lexsort((place, hashes))
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    first = place[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return order[place[order] != first]


def packed_by_text(keys: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """One row per text key, with the starts of its windows packed as 32-bit integers."""
    halves = np.ascontiguousarray(keys).view(np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.flatnonzero(np.r_[True, (np.diff(halves[order], axis=0) != 0).any(axis=1)][: len(order)])
    parts = np.split(starts[order], new[1:]) if len(new) else []
    return pd.DataFrame({
        "text_key": [keys[i].tobytes() for i in order[new]],
        "windows": [part.astype(np.int32).tobytes() for part in parts],
    })


def repeated_windows(candidates: DataFrame, block: int, window: int, bits: int, spare_first: bool) -> DataFrame:
    """Starts of the windows that occur more than once, as rows of (text_key, windows).

    With `spare_first` each window's first place is left out, by text key and start.

    `candidates` has text_key, hashes and starts (repeated blocks; null for none), and
    each partition is sorted by text_key.  `windows` is a list of packed 32-bit integers.
    """
    fields = (
        "bucket int, hash binary, text binary, start binary, keys binary, again binary, "
        "settled_text binary, settled_start binary"
    )
    names = [f.split()[0] for f in fields.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (rows, hashes, lengths) in enumerate(batches_of_words(batches)):
            new, copies = first_of_each(rows.column("text_key"))
            first = np.cumsum(lengths) - lengths
            chosen, owner = [], []
            for row, starts in enumerate(rows.column("starts").to_pylist()):
                if starts and new[row]:
                    chosen.append(windows_around(starts, block, window, lengths[row]))
                    owner.append(np.full(len(chosen[-1]), row))
            if not chosen or not sum(map(len, chosen)):
                continue
            start, owner = np.concatenate(chosen), np.concatenate(owner)
            runs = window_hashes(hashes, window)[first[owner] + start]
            # texts come sorted by key, so the first place here is the only one that can be first of all
            runs, sent, counts = np.unique(runs, return_index=True, return_counts=True)
            again = (counts > 1) | (copies[owner[sent]] > 1)
            settled = np.ones(len(start), bool)
            settled[sent] = False
            keys = np.frombuffer(b"".join(rows.column("text_key").to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
            told = list(settled_places(keys[owner[settled]], start[settled], turn, bits))
            start, owner = start[sent], owner[sent]
            # a second hash picks the bucket, so that all 64 bits of the first tell windows apart
            bucket = mix(runs ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(64 - bits)
            order = np.argsort(bucket, kind="stable")
            out = [(number, *[b""] * 5, *places) for number, *places in told]
            for number, part in by_bucket(bucket[order]):
                own = order[part]
                texts, text = np.unique(owner[own], return_inverse=True)
                out.append((
                    number, runs[own].tobytes(), text.astype(np.int32).tobytes(), start[own].astype(np.int32).tobytes(),
                    keys[texts].tobytes(), again[own].tobytes(), b"", b"",
                ))
            types = [pa.int32()] + [pa.binary()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], names)

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        before = np.cumsum([0, *(len(k) // KEY_BYTES for k in rows["keys"])])
        hashes = np.frombuffer(b"".join(rows["hash"]), np.uint64)
        text = np.concatenate([np.frombuffer(t, np.int32) + b for t, b in zip(rows["text"], before, strict=False)])
        start = np.frombuffer(b"".join(rows["start"]), np.int32)
        again = np.frombuffer(b"".join(rows["again"]), bool)
        keys = np.frombuffer(b"".join(rows["keys"]), np.uint8).reshape(-1, KEY_BYTES)
        if spare_first and len(hashes):
            found = all_but_first(hashes, keys, text, start)
        else:
            found = np.flatnonzero(np.isin(hashes, repeated_values(hashes, hashes[again])))
        settled = np.frombuffer(b"".join(rows["settled_text"]), np.uint8).reshape(-1, KEY_BYTES)
        settled_start = np.frombuffer(b"".join(rows["settled_start"]), np.int32)
        return packed_by_text(np.concatenate([keys[text[found]], settled]), np.concatenate([start[found], settled_start]))

    hits = candidates.mapInArrow(tidy(compare), fields).groupBy("bucket").applyInPandas(tidy(match), "text_key binary, windows binary")
    return hits.groupBy("text_key").agg(F.collect_list("windows").alias("windows"))


def cut_words(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Words left when all repeated windows of a text are removed."""
    for texts, windows, widths in batches:
        out = []
        for text, found, width in zip(texts, windows, widths, strict=True):
            words = (text or "").encode("utf-8", "replace").split()  # splits at ASCII white space only
            removed = 0
            if found is not None and len(found):
                edge = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(np.frombuffer(b"".join(found), np.int32))
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + width, -1)
                stays = np.cumsum(edge)[:-1] == 0
                removed = int(len(words) - np.count_nonzero(stays))
                kept = [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
            else:
                kept = words
            out.append((len(words), removed, b" ".join(kept).decode()))
        yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = 35, text_col: str = "text", spare_first: bool = False) -> DataFrame:
    """Remove every word covered by a window of `window` words that occurs elsewhere too.

    Adds `n_words`, `n_removed` and `kept_text` (the words left, joined by one
    space) to the input's columns, replacing columns of those names.  Windows are
    judged on the input.  A window repeated within one document counts as well,
    and no copy is spared: equal texts of `window` words or more lose everything.

    With `spare_first` every repeated window stays in one place, so no passage is lost
    altogether.  Equal texts then count as one and are treated alike: drop copies first.

    A null text counts as empty.  Texts shorter than a window stay whole.
    Repeated rows are copies of each other.  An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession, 8 * WORDS_AT_ONCE)
    added = ("n_words", "n_removed", "kept_text")
    columns = [c for c in docs.columns if c.lower() not in added or c == text_col]
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = max(LEAST_BITS, int(np.ceil(np.log2(max(1, size / 6 / RUNS_PER_BUCKET)))))
    own = docs.select(F.struct(*[F.col(c) for c in columns]).alias("row"), text_key(F.col(text_col)).alias("text_key"))
    own = own.where("text_key is not null")
    text = F.col(f"row.`{text_col}`")
    sorted_texts = own.select("text_key", text.alias("text")).sortWithinPartitions("text_key")
    blocks = repeated_blocks(sorted_texts.select("text_key", word_hashes(F.col("text")).alias("hashes")), block, bits)
    # Both joins below read the same shuffled texts, with the same columns, so Spark shuffles them once.
    marked = own.join(blocks, "text_key", "left")
    near = marked.select("row", "text_key", F.when(F.col("starts").isNotNull(), word_hashes(text)).alias("hashes"), "starts")
    near = near.sortWithinPartitions("text_key")  # free where the join has sorted them
    windows = repeated_windows(near, block, window, max(LEAST_BITS, bits - 2), spare_first)
    cutter = F.pandas_udf(tidy(cut_words), "n_words long, n_removed long, kept_text string")
    cut = own.join(windows, "text_key", "left").select("row", cutter(text, "windows", F.lit(window)).alias("cut"))
    return cut.select(*[F.col(f"row.`{c}`").alias(c) for c in columns], *[F.col(f"cut.{c}").alias(c) for c in added])
