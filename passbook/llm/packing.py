"""Packing documents into as few training sequences as possible.

Only lengths decide how well pieces fit, and there are no more lengths than a
sequence has tokens. So the table is reduced to counts by length, the bins are
planned on those, and the plan is dealt out to the pieces by their rank within
their length. The plan does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.llm.ranks import shuffled_ranks
from passbook.llm.tokens import word_tokenizer
from passbook.sources.tables import shared_copy


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, with how many of each, whose sum comes nearest to
    ``room``. Bit n of ``sums`` is set if some combination adds up to n."""
    sums, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, some = min(counts[length], room // length), 1
        while left > 0 and not sums >> room & 1:
            some = min(some, left)
            steps.append((sums, length, some))
            sums |= sums << length * some & within
            left, some = left - some, some * 2
    total, chosen = sums.bit_length() - 1, {}
    for before, length, some in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + some
            total -= length * some
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Bins of least slack: (pieces of each length, number of such bins). The
    longest piece left opens a bin, subset sums fill it as far as any
    combination can, and the combination is taken as often as it lasts."""
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        bin_ = _fullest(rest, capacity - longest)
        bin_[longest] = bin_.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in bin_.items())
        yield bin_, times
        for length, n in bin_.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``. Every sequence is gapless from offset 0. Any number of pieces
    may have the same length; an empty table gives an empty one. ``pieces``
    should be a written table of narrow rows."""
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    taken, sequence, plan = dict.fromkeys(counts, 0), 0, []
    for bin_, times in plan_bins(counts, capacity):
        offset = 0
        for length, n in sorted(bin_.items(), reverse=True):
            plan.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += length * n
        sequence += times
    lengths, first, each, start, at = np.array(sorted(plan) or [(0,) * 5], dtype=np.int64).T
    keys = (lengths << 44) + first
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            k = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            bins, slot = np.divmod(rank - first[k], each[k])
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["rank", "group_rows"]).columns, pa.array(start[k] + bins), pa.array(at[k] + slot * length)],
                names=names)

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return shuffled_ranks(pieces, "length").mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Each document's tokens and one ``end_id``, cut into pieces of
    ``capacity`` if longer: ``id``, ``piece`` (from 0), ``start``, ``length``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""
    end = np.array([end_id], dtype="<u4").tobytes()
    size = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.column(1))
            rows = [(key, k // size, k // 4, len(part) // 4, crc32(part))
                    for key, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts))
                    for whole in [ids + end] for k in range(0, len(whole), size) for part in [whole[k:k + size]]]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long"))


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Places every document's tokens in sequences of at most ``capacity``.

    One row per piece: the columns of :func:`token_pieces`, ``sequence_id`` and
    ``offset``. Null and empty texts are a lone end token. Repeated rows and
    rows without an id are packed like any other; other columns are ignored;
    an empty table gives an empty one.
    """
    return pack(shared_copy(token_pieces(docs, tokenizer_path, capacity, id_col, text_col), "token_pieces"), capacity)
