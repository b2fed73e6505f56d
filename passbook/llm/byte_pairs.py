"""Byte-level BPE by tree reduction.

The encodings of two neighbouring texts combine into that of their
concatenation: only tokens near the seam can change. So a text is encoded in
halves, recursively, and halves are joined by encoding a window around the
seam anew. The window grows until the tokens beside it are settled: a sequence
of tokens is the encoding of its bytes exactly if each two neighbours are the
encoding of theirs.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, words, numbers, other signs, white space; each is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a word always opens a new match of SPLIT; before white space it may not.
SPACE_BEFORE_SPACE = re.compile(r" (?=\s)")
LEAF_BYTES = 32
SHORT_BYTES = 256
#: Entries that one Python worker keeps of each of its tables.
ENTRIES_KEPT = 400_000


class Known(dict):
    """Remembers what a function returns for the texts met so far."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        found = self.find(text)
        if len(text) < 100:
            if len(self) > ENTRIES_KEPT:
                self.clear()
            self[text] = found
        return found


class BytePairEncoder:
    """Encodes and decodes by ranks: token bytes to id, lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.byte_pairs = [[ranks.get(bytes((a, b)), len(ranks)) for b in range(256)] for a in range(256)]
        self.split = regex.compile(split)
        self.matches = Known(lambda m: np.array(self.encode_match(m.encode()), dtype="<u4").tobytes())
        self.words = Known(self.encode_word)
        self.spaced_words = Known(lambda w: self.encode_word(" " + w))
        self.settled: dict[tuple[int, int], bool] = {}

    def merge(self, text: bytes) -> list[int]:
        """Encoding by its definition: of all neighbours that form a token, the
        one of lowest rank merges first, the leftmost among equals."""
        if (whole := self.ranks.get(text)) is not None:
            return [whole]
        return self._merge_short(text) if len(text) <= SHORT_BYTES else self._merge_long(text)

    def _merge_short(self, text: bytes) -> list[int]:
        """Looks for the lowest rank among all neighbours each time."""
        rank, none = self.ranks.get, len(self.ranks)
        cuts = list(range(len(text) + 1))
        pairs = [self.byte_pairs[a][b] for a, b in zip(text, text[1:])]
        while pairs and (low := min(pairs)) < none:
            k = pairs.index(low)
            del cuts[k + 1], pairs[k]
            if k < len(pairs):
                pairs[k] = rank(text[cuts[k]:cuts[k + 2]], none)
            if k:
                pairs[k - 1] = rank(text[cuts[k - 1]:cuts[k + 1]], none)
        return [self.ranks[text[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, text: bytes) -> list[int]:
        """Keeps the neighbours in a heap."""
        ends, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))

        def pair(a: int) -> list[tuple[int, int, int]]:
            b = ends[a]
            rank = self.ranks.get(text[a:ends[b]]) if b < len(text) else None
            return [] if rank is None else [(rank, a, ends[b])]

        heap = [p for a in range(len(text)) for p in pair(a)]
        heapify(heap)
        while heap:
            _, a, end = heappop(heap)
            b = ends[a]
            if b == 0 or b >= len(text) or ends[b] != end:  # one of the two has merged since
                continue
            ends[a], ends[b] = end, 0
            if end < len(text):
                before[end] = a
            for p in [*pair(a), *(pair(before[a]) if before[a] >= 0 else [])]:
                heappush(heap, p)
        out, a = [], 0
        while a < len(text):
            out.append(self.ranks[text[a:ends[a]]])
            a = ends[a]
        return out

    def stable(self, a: int, b: int) -> bool:
        """Whether tokens a and b stay apart as neighbours."""
        if (found := self.settled.get((a, b))) is None:
            if len(self.settled) > ENTRIES_KEPT:
                self.settled.clear()
            found = self.settled[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the concatenated texts of two encodings."""
        a = b = 1
        while True:
            window = self.merge(self.decode(left[-a:] + right[:b]))
            grow_left = a < len(left) and not self.stable(left[-a - 1], window[0])
            grow_right = b < len(right) and not self.stable(window[-1], right[b])
            if not grow_left and not grow_right:
                return left[:-a] + window + right[b:]
            a, b = a * (1 + grow_left), b * (1 + grow_right)

    def encode_match(self, text: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if len(text) <= LEAF_BYTES:
            return self.merge(text)
        half = len(text) // 2
        return self.join(self.encode_match(text[:half]), self.encode_match(text[half:]))

    def encode_word(self, word: str) -> bytes:
        return b"".join(map(self.matches.__getitem__, self.split.findall(word)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. Matches of the split
        pattern never merge, so above them the tree only concatenates."""
        if SPACE_BEFORE_SPACE.search(text):
            return b"".join(map(self.words.__getitem__, re.split(r"(?= \S)", text)))
        first, *rest = text.split(" ")
        return self.words[first] + b"".join(map(self.spaced_words.__getitem__, rest))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of this Python worker, from a rank file (a line for each
    token: its bytes in base64, its rank)."""
    with open(path, "rb") as f:
        return BytePairEncoder({base64.b64decode(t): int(i) for t, i in map(bytes.split, f)})


def encoded(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` (binary: little-endian unsigned 32-bit integers) of
    every row. Null texts count as empty; an empty text has no ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks_path)
        for batch in batches:
            ids = [bpe.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, "id long, ids binary"))


def decoded(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to every row of
    (id, ids)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks_path)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(i.as_py(), dtype="<u4").tolist()) for i in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=["id", "ids", "decoded"])

    return rows.select("id", "ids").mapInArrow(decode, "id long, ids binary, decoded binary")
