"""Exact nearest vectors by cosine, as a block matrix join.

Queries and candidates are dealt into blocks; every pair of blocks is a tile,
worked on by one task. A tile is multiplied in 8-bit integers first. The
rounding error of each product has a known bound, so a candidate whose upper
bound is below the k-th best lower bound can be left out for certain. The
others are computed again from the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors of a block. Every candidate is sent once per block of queries, and the other way round.
QUERY_BLOCK = 8_192
CANDIDATE_BLOCK = 8_192
#: Room for the rounding of the bounds themselves.
MARGIN = 1e-6

FOUND = "query_id long, vec_id long, score double"


class _Block:
    """Vectors of one side of a tile, with their 8-bit form."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        values = rows["vector"].combine_chunks()
        self.vectors = np.asarray(values.flatten(), dtype=np.float64).reshape(len(self.ids), -1)
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        unit = self.vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.small = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.small * self.scale[:, None]) ** 2).sum(axis=1))


def _tile(k: int, queries: _Block, others: _Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, candidate, cosine) of the pairs that can be among a query's k
    nearest of this tile."""
    dims = queries.vectors.shape[1]
    exact = np.float32 if dims < 1_000 else np.float64  # holds the integer sums without rounding
    b = others.small.astype(exact).T
    for at in range(0, len(queries.ids), 256):
        part = slice(at, at + 256)
        about = (queries.small[part].astype(exact) @ b) * queries.scale[part, None] * others.scale
        about[queries.ids[part, None] == others.ids] = -np.inf  # a query is not its own neighbour
        # |q.c - q'.c'| <= |q - q'| |c| + |q'| |c - c'|, with |c| = 1 and |q'| <= 1 + |q - q'|
        off = queries.error[part, None] + (1 + queries.error[part, None]) * others.error + MARGIN
        low = about - off
        least = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        row, col = np.nonzero((about + off >= least[:, None]) & (about > -np.inf))
        for s in range(0, len(row), 65_536):
            q, c = row[s:s + 65_536] + at, col[s:s + 65_536]
            cosine = (queries.vectors[q] * others.vectors[c]).sum(axis=1) / (queries.norms[q] * others.norms[c])
            yield queries.ids[q], others.ids[c], cosine


def _best(k: int, query: np.ndarray, other: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of each query's k best, ties to the smaller id."""
    order = np.lexsort((other, -score, query))
    query = query[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return order[place < k]


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other rows: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (cosine), ties to the smaller id.

    ``is_query`` picks the queries among the rows of ``vectors``; all rows are
    candidates. Rows take no part whose id or vector is null, or whose vector
    is empty, all zero or holds a null, infinity or NaN. Vectors are compared
    with those of the same length. Repeated rows share an id, so they are one
    vector and no neighbours of each other. Queries with fewer than ``k``
    candidates get all of them. Other columns are ignored.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("is_query"))
            .where(sound & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
            .dropDuplicates(["id"]).withColumn("dims", F.size("vector")))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = n_queries // QUERY_BLOCK + 1, n // CANDIDATE_BLOCK + 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>")))
                .select("id", "vector", "dims", "across", "down"))

    def tile(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(queries) and len(others):
            for part in _tile(k, _Block(queries), _Block(others)):
                joined = [np.concatenate(c) for c in zip(found, part)]
                keep = _best(k, *joined)
                found = [c[keep] for c in joined]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    keys = ["dims", "across", "down"]
    found = (dealt(rows.where("is_query"), "across", across, "down", down).groupBy(*keys)
             .cogroup(dealt(rows, "down", down, "across", across).groupBy(*keys)).applyInArrow(tile, FOUND))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, other, score in zip(*(c.to_pylist() for c in batch.columns)):
                heaps.setdefault(query, []).append((-score, other))
                if len(heaps[query]) > 50 * k:
                    heaps[query] = nsmallest(k, heaps[query])
        rows = [(query, rank, other, -score) for query, heap in heaps.items()
                for rank, (score, other) in enumerate(nsmallest(k, heap), 1)]
        columns = zip(*rows) if rows else [()] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "rank", "vec_id", "score"])

    return found.repartition("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
