"""Document fingerprints that survive insertions and cuts.

A text is cut where a rolling hash of its last sixteen bytes has certain bits
zero, so the cuts move with the content. Before the normal chunk length more
bits must be zero than after it, which keeps lengths near the normal one. The
fingerprint is the set of chunk digests with the chunks' lengths.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from xxhash import xxh32_intdigest

LEAST, NORMAL, MOST = 16, 64, 255
STRICT, LOOSE = 0b1111111 << 8, 0b11111 << 8
GEAR = np.array([xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)
#: Bytes hashed at a time.
STRETCH = 1 << 20


def chunk_ends(text: bytes) -> Iterator[int]:
    """Where each chunk ends."""
    strict, loose = [], []
    for at in range(0, len(text), STRETCH):
        before = min(at, 15)
        rolled = GEAR[np.frombuffer(text, np.uint8, count=min(STRETCH, len(text) - at) + before, offset=at - before)]
        for step in (1, 2, 4, 8):
            longer = rolled.copy()
            longer[step:] += rolled[:-step] << np.uint32(step)
            rolled = longer
        zero = np.flatnonzero(rolled[before:] & np.uint32(LOOSE) == 0)
        loose += (zero + at + 1).tolist()
        strict += (zero[rolled[before:][zero] & np.uint32(STRICT) == 0] + at + 1).tolist()
    start = 0
    while start < len(text):
        end = min(start + MOST, len(text))
        k = bisect_left(strict, start + LEAST)
        if k < len(strict) and strict[k] < start + NORMAL:
            end = strict[k]
        elif (k := bisect_left(loose, start + NORMAL)) < len(loose):
            end = min(end, loose[k])
        yield end
        start = end


@lru_cache(maxsize=4)  # neighbouring rows often hold the same text
def fingerprint(text: bytes) -> str:
    """Ten hex digits for each distinct chunk: eight of its digest and two of
    its length, in ascending order. An empty text has an empty fingerprint."""
    start, found = 0, set()
    for end in chunk_ends(text):
        found.add(f"{xxh32_intdigest(text[start:end]):08x}{end - start:02x}")
        start = end
    return "".join(sorted(found))


def likeness(a: str, b: str) -> float:
    """Bytes in chunks that both fingerprints have, as a share of the smaller
    one's: 1 if one text's chunks are all in the other, 0 if none are."""
    if a == b:
        return 1.0
    left, right = ({f[k:k + 10] for k in range(0, len(f), 10)} for f in (a, b))
    weight = [sum(int(c[8:], 16) for c in chunks) for chunks in (left & right, left, right)]
    return weight[0] / min(weight[1:]) if min(weight[1:]) else 0.0


def compared(rows: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """Replaces text columns by fingerprints and likenesses.

    ``others`` names further text columns and, for each, the column that gets
    the likeness of ``text_col`` to it. Results: all other columns,
    ``fingerprint``, and for each further column ``<name>_fingerprint`` and its
    likeness. Null texts count as empty; whole texts are read. Repeated rows
    give repeated results.
    """
    texts = [text_col, *others]
    kept = [c for c in rows.columns if c not in texts]
    names = [*kept, "fingerprint", *(n for c, near in others.items() for n in (f"{c}_fingerprint", near))]
    schema = StructType([rows.schema[c] for c in kept] + [
        StructField(n, DoubleType() if n in others.values() else StringType()) for n in names[len(kept):]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in zip(*(batch.column(len(kept) + k) for k in range(len(texts)))):
                own, *prints = (fingerprint(t.as_py() or b"") for t in row)
                found.append([own, *(x for p in prints for x in (p, likeness(own, p)))])
            columns = list(zip(*found)) if found else [()] * (len(names) - len(kept))
            yield pa.record_batch([*batch.columns[:len(kept)], *(
                pa.array(c, pa.float64() if n in numbers else pa.string()) for n, c in zip(names[len(kept):], columns))], names=names)

    numbers = set(others.values())
    return rows.select(*kept, *(F.col(c).cast("binary").alias(c) for c in texts)).mapInArrow(compare, schema)
