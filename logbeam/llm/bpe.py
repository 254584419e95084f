"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

Each distinct word is merged with a priority queue of merge ranks over a doubly
linked list of its symbols.  Queue entries whose symbols have changed since are
skipped.  Tasks remember the words they have merged.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from struct import pack, unpack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.llm.words import bound_batches, tidy

#: A task remembers at least so many of the latest words, and at most twice as many.
REMEMBERED_WORDS = 150_000


class Memory(dict):
    """Results of a function of one string; the oldest are forgotten."""

    def __init__(self, compute, size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: str):
        value = self.older[key] if key in self.older else self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokenizer:
    """Encodes and decodes with a vocabulary of words that end in a suffix.

    Built from the JSON text of a tokenizer file.  Supports what such files
    declare: NFC, white space and lower case as normalizers, one pattern that
    picks the words, byte-level letters, special tokens, and no decoder.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        pairs = [(self.ids[left], self.ids[right]) for left, right in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.merged = [self.ids[left + right] for left, right in model["merges"]]
        self.word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = byte_letters()
        self.inner = [self.ids.get(letter) for letter in letters]
        self.final = [self.ids.get(letter + self.suffix) for letter in letters]
        self.words = Memory(self._encode_word, REMEMBERED_WORDS)

    def normalize(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        # letter by letter: a capital sigma that ends a word becomes an ordinary sigma too
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def merge(self, word: str) -> list[int]:
        """Ids of one word."""
        letters = word.encode("utf-8", "replace")
        symbol = [self.inner[b] for b in letters[:-1]] + [self.final[letters[-1]]]
        if None in symbol:
            symbol = [s for s in symbol if s is not None]
        size, rank_of, merged = len(symbol), self.ranks.get, self.merged
        # a queue entry is rank * size + position: lowest rank first, then leftmost
        pairs = enumerate(map(rank_of, zip(symbol, symbol[1:])))
        entry = [None if rank is None else rank * size + i for i, rank in pairs] + [None]
        queue = [e for e in entry if e is not None]
        heapq.heapify(queue)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        while queue:
            first = heapq.heappop(queue)
            rank, i = divmod(first, size)
            if entry[i] != first:  # one of its symbols has changed since
                continue
            j = after[i]
            symbol[i], symbol[j] = merged[rank], None
            entry[i] = entry[j] = None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of((symbol[i], symbol[k]))) is not None:
                    entry[i] = rank * size + i
                    heapq.heappush(queue, entry[i])
            if (h := before[i]) >= 0:
                entry[h] = None
                if (rank := rank_of((symbol[h], symbol[i]))) is not None:
                    entry[h] = rank * size + h
                    heapq.heappush(queue, entry[h])
        return [s for s in symbol if s is not None]

    def _encode_word(self, word: str) -> bytes:
        ids = self.merge(word)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if "<|" in text and len(parts := self.cut.split(text)) > 1:
            return b"".join([pack("<I", self.special[p]) if p in self.special else self.encode(p) for p in parts])
        return b"".join(map(self.words.__getitem__, self.word.findall(self.normalize(text))))

    def decode(self, ids: bytes) -> str:
        """Vocabulary strings joined by a space, as the file names no decoder."""
        return " ".join(map(self.strings.__getitem__, unpack(f"<{len(ids) // 4}I", ids)))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the result.

    Returns the id, `n_tokens`, `ids` (binary: little-endian 32-bit integers)
    and `decoded`.  A null text counts as empty and has no ids.  Repeated rows
    and null ids pass through as they are; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                encoded = [tokenizer.encode(text) for text in part.column(1).to_pylist()]
                counts = pa.array([len(ids) // 4 for ids in encoded], pa.int64())
                decoded = pa.array(map(tokenizer.decode, encoded), pa.string())
                columns = [part.column(0), counts, pa.array(encoded, pa.binary()), decoded]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_tokens", "ids", "decoded"])

    return rows.mapInArrow(tidy(encode), schema)
