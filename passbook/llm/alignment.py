"""Where the tokens of two tokenizers meet in the same text.

The byte offsets at which tokens end are two sorted lists. Merging them gives
every pair of tokens that overlap, and the places where both end, which cut a
text into groups. The merge is divided along its path: binary searches on
evenly spaced diagonals find how far each list has got there, so all pieces are
equal work, whatever the texts' lengths, and advance independently side by
side. Groups that cross pieces are stitched from the pieces' common ends.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.sources.tables import shared_copy

#: Steps of the merge that one piece takes.
PIECE = 64
#: Bytes of text that are aligned together.
BYTES_AT_ONCE = 1_000_000
LINK_BYTES_AT_ONCE = 8_000_000
#: Pairs of ids whose corpus counts every worker holds, the most frequent
#: ones: 17 MB at most. Counts of the others are joined.
PAIRS_HELD = 1_000_000
#: How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens(NamedTuple):
    """A tokenizer: ids of a text, and the bytes of each id."""

    encode: Callable[[str], list[int]]
    bytes_of: list[bytes]


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable
    Latin-1 characters stand for themselves, the others for U+0100 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


@cache
def byte_level_tokens(path: str) -> Tokens:
    """Byte-level BPE from a file of the tokenizers library. Special tokens in
    texts are plain text. Where merges stand in the order of their ids and
    nothing else is set, the faster tiktoken library gives the same ids."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    letters, vocabulary = byte_letters(), parts["model"]["vocab"]
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    names = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for token, i in ranks.items():
        names[i] = token
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
    split = parts["pre_tokenizer"] or {}
    plain = (parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split["add_prefix_space"] and not parts["model"].get("ignore_merges"))
    if plain and merged == sorted(merged) and len(ranks) == len(merged) + 256:
        return Tokens(tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, names)
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    return Tokens(lambda text: model.encode(text, add_special_tokens=False).ids, names)


@cache
def piece_tokens(path: str) -> Tokens:
    """Pieces of a file of the sentencepiece library; ``<0xHH>`` is a byte and
    U+2581 a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
             for i in range(model.get_piece_size())]
    return Tokens(model.encode, names)


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """Merges two rising lists of token ends that stop at the same offset.

    Returns (token of ``a``, token of ``b``) of all overlaps in order, and
    (tokens of ``a``, tokens of ``b``) up to each common end."""
    steps = len(a) + len(b)
    diagonal = np.arange(0, steps, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = low + high >> 1
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(before | ~open_, high, middle)
    i, j = low, diagonal - low
    far = np.iinfo(np.int64).max
    a_end, b_end = np.append(a, far), np.append(b, far)  # a list that is used up stays behind
    reached = np.maximum(np.where(i > 0, a_end[i - 1], 0), np.where(j > 0, b_end[j - 1], 0))
    shape = (piece, len(diagonal))
    at_a, at_b, overlaps, common = np.empty(shape, np.int64), np.empty(shape, np.int64), np.zeros(shape, bool), np.zeros(shape, bool)
    for k in range(piece):
        next_a, next_b = a_end[i], b_end[j]
        of_a = next_a <= next_b
        end = np.where(of_a, next_a, next_b)
        at_a[k], at_b[k] = i, j
        overlaps[k] = (end > reached) & (end < far)
        common[k] = (end == reached) & (end < far)  # the other list had a token end here
        reached = end
        i, j = np.minimum(i + of_a, len(a)), np.minimum(j + ~of_a, len(b))
    own = np.arange(piece)[:, None] + diagonal < steps
    at_a, at_b, overlaps, common = (x.T.ravel() for x in (at_a, at_b, overlaps & own, common & own))
    return at_a[overlaps], at_b[overlaps], at_a[common], at_b[common] + 1


def _parts(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts or bytes have about ``most`` bytes."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.searchsorted(size, np.arange(0, size[-1] if len(size) else 0, most))).tolist() or [0]
    return (batch.slice(start, end - start) for start, end in zip(cuts, [*cuts[1:], len(batch)]))


class _Aligner:
    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.a_size, self.b_size = (np.array([len(x) for x in t.bytes_of]) for t in (a, b))
        texts = [f"{i}{end}" for n, ends in ((len(a.bytes_of), ",|"), (len(b.bytes_of), ",;")) for end in ends for i in range(n)]
        self.texts = pa.array([*texts, *(str(i) for i in range(len(b.bytes_of)))])

    def __call__(self, texts: list[str | None]) -> pa.RecordBatch:
        found = []
        for row, text in enumerate(texts):
            if text:
                whole = " " + text
                a, b, data = self.a.encode(whole), self.b.encode(text), whole.encode()
                if b"".join(map(self.a.bytes_of.__getitem__, a)) == data == b"".join(map(self.b.bytes_of.__getitem__, b)):
                    found.append((row, a, b))
        n = len(texts)
        n_a, n_b, n_groups, n_links = np.zeros((4, n), np.int64)
        groups, links = pa.array([""] * n, pa.string()), pa.array([b""] * n, pa.binary())
        if found:
            rows = np.array([r for r, _, _ in found])
            n_a[rows], n_b[rows] = [len(a) for _, a, _ in found], [len(b) for _, _, b in found]
            a, b = (np.fromiter((i for f in found for i in f[k]), np.int64) for k in (1, 2))
            # all texts in a row: each ends with a common end
            link_a, link_b, a_until, b_until = merge_ends(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))
            row_of_a = np.repeat(np.arange(n), n_a)
            n_groups[:] = np.bincount(row_of_a[a_until - 1], minlength=n)
            n_links[:] = np.bincount(row_of_a[link_a], minlength=n)
            groups, links = self._groups(a, b, a_until, b_until, n_a, n_b), self._links(a[link_a], b[link_b], n_links)
        return pa.record_batch([*map(pa.array, (n_a, n_b, n_groups, n_links)), groups, links],
                               names=["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    def _groups(self, a: np.ndarray, b: np.ndarray, a_until: np.ndarray, b_until: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
        """The groups of each text, written out."""
        a_close, b_close = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_close[a_until - 1] = b_close[b_until - 1] = 1
        b_close[np.cumsum(n_b)[n_b > 0] - 1] = 2  # nothing follows a text's last id
        codes = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.cumsum(a_close) - a_close, np.cumsum(b_close > 0) - (b_close > 0)
        codes[np.arange(len(a)) + np.append(0, b_until)[group_a]] = a + a_close * len(self.a_size)
        codes[np.arange(len(b)) + a_until[group_b]] = b + b_close * len(self.b_size) + 2 * len(self.a_size)
        offsets = pa.array(np.append(0, np.cumsum(n_a + n_b)).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.texts.take(pa.array(codes))), "")

    def _links(self, a: np.ndarray, b: np.ndarray, n_links: np.ndarray) -> pa.Array:
        data = np.stack([a, b], axis=1).astype("<u4").tobytes()
        offsets = np.append(0, np.cumsum(n_links) * 8).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(n_links), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])


def aligned(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens by two vocabularies, aligned by their bytes.

    ``id``; ``n_a`` and ``n_b``, the tokens by the byte-level and by the piece
    vocabulary; ``n_groups``; ``n_links``; ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2,b3``; ``links``, the overlapping pairs of ids as
    little-endian unsigned 32-bit integers. The byte-level vocabulary gets a
    space before the text, which the pieces add by themselves. Texts that are
    null or empty, or that a vocabulary does not give back byte by byte, have no
    tokens. Every row gives one, repeated ids and null ids too; other columns
    are ignored.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _Aligner(byte_level_tokens(byte_level_path), piece_tokens(piece_path))
        for batch in batches:
            for part in _parts(batch, 1, BYTES_AT_ONCE):
                found = align(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), *found.columns], names=["id", *found.schema.names])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        of_batches, "id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")


def _keys(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Links as ``a * 2**32 + b``, and how many each row has."""
    sizes = pc.binary_length(links).to_numpy(zero_copy_only=False) // 8
    pairs = np.frombuffer(b"".join(links.to_pylist()), "<u4").astype(np.int64)
    return (pairs[::2] << 32) + pairs[1::2], sizes


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``a, b, n`` and ``best``, whether
    that is the most of its ``b``. ``links`` has the column of that name."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _parts(batch, 0, LINK_BYTES_AT_ONCE)):
            key, n = np.unique(_keys(part.column(0))[0], return_counts=True)
            yield pa.record_batch([pa.array(key >> 32), pa.array(key & 0xFFFFFFFF), pa.array(n)], names=["a", "b", "n"])

    pairs = links.select("links").mapInArrow(counted, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    pairs = shared_copy(pairs, "token_pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def link_strength(found: DataFrame, pairs_held: int = PAIRS_HELD) -> DataFrame:
    """Adds to rows of :func:`aligned` how common their links are in all rows:
    ``n_best``, the links whose pair is the most frequent of its piece, and
    ``count_sum``, the pairs' numbers added up over the links. ``found`` is read
    several times and should be a written table."""
    place = found.columns.index("links")
    pairs = shared_copy(pair_counts(found), "token_pair_counts")
    held = pairs.orderBy(F.desc("n"), "a", "b").limit(pairs_held).toArrow().combine_chunks()  # bounded by the argument
    key = (held["a"].to_numpy() << 32) + held["b"].to_numpy()
    order = np.argsort(key)
    key = np.append(key[order], np.iinfo(np.int64).max)
    n, best = np.append(held["n"].to_numpy()[order], 0), np.append(held["best"].to_numpy()[order], False)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _parts(batch, place, LINK_BYTES_AT_ONCE)):
            links, sizes = _keys(part.column(place))
            at = np.searchsorted(key, links)
            at[key[at] != links] = len(key) - 1
            ends = np.append(0, np.cumsum(sizes))
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (best, n)]
            yield pa.record_batch([*part.columns, *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)],
                                  names=[*part.schema.names, "n_best", "count_sum"])

    schema = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    if len(held) < pairs_held:
        return found.mapInArrow(summed, schema)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _parts(batch, 1, LINK_BYTES_AT_ONCE)):
            links, sizes = _keys(part.column(1))
            row = np.repeat(part.column(0).to_numpy(), sizes)
            rare = key[np.searchsorted(key, links)] != links
            yield pa.record_batch([pa.array(row[rare]), pa.array(links[rare] >> 32), pa.array(links[rare] & 0xFFFFFFFF)], names=["_row", "a", "b"])

    rows = shared_copy(found.withColumn("_row", F.monotonically_increasing_id()), "aligned_rows")
    rest = (rows.select("_row", "links").mapInArrow(others, "_row long, a long, b long").join(pairs, ["a", "b"])
            .groupBy("_row").agg(F.count_if("best").alias("_best"), F.sum("n").alias("_sum")))
    known = rows.drop("_row").columns
    return (rows.mapInArrow(summed, rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema)
            .join(rest, "_row", "left")
            .select(*known, (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum")))
