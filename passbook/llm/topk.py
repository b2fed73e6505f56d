"""Exact largest inner products, pruned by statistics of vector segments.

The nearest vectors by distance are those of largest inner product, less half
their squared length. Cut into segments of ``n`` components with means ``m``
and deviations ``s``, two vectors are at least ``n * ((m - m')^2 + (s - s')^2)``
apart in each, so their product is at most ``n * (m * m' + s * s')``. Coarse
segments rule out most candidates cheaply, finer ones most of the rest, and
only survivors are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block. Candidates are copied once for each block of queries.
QUERY_BLOCK = 32_768
CANDIDATE_BLOCK = 16_384
#: Pairs whose bounds are held at a time.
PAIRS_AT_ONCE = 1_000_000
#: Share of pairs above which bounds are worked out for all of them at once.
DENSE = 0.1
#: Room for the rounding of the bounds, as a share of the vectors' lengths.
MARGIN = 1e-10
#: Larger components count as this.
LARGEST = 1e100

FOUND = "query_id long, vec_id long, score long"
LIMITS = np.iinfo(np.int64)


class _Block:
    """Vectors of one side, longest first, with the statistics of ever finer
    segments. Each product of two rows of statistics is an upper bound of the
    vectors' own, with room for rounding."""

    def __init__(self, rows: pa.Table, scale: int):
        ids, values = rows["id"].to_numpy(), np.asarray(rows["vector"].combine_chunks().flatten(), dtype=np.float64)
        vectors = np.floor(np.clip(values, -LARGEST, LARGEST) * scale).reshape(len(ids), rows["dims"][0].as_py())
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        order = np.argsort(-norms, kind="stable")
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]
        dims = vectors.shape[1]
        room = np.stack([self.norms, np.ones(len(ids))], axis=1) * np.sqrt(MARGIN)
        self.levels, parts = [], 1
        while parts * 4 <= dims:
            edges = np.arange(parts) * dims // parts
            size = np.diff(np.append(edges, dims))
            mean = np.add.reduceat(self.vectors, edges, axis=1) / size
            spread = np.add.reduceat((self.vectors - np.repeat(mean, size, axis=1)) ** 2, edges, axis=1)
            self.levels.append(np.concatenate([mean * np.sqrt(size), np.sqrt(spread), room], axis=1))
            parts *= 4
        self.levels.append(np.concatenate([self.vectors, room], axis=1))


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of the rows of two arrays of whole numbers, exactly.
    Products beyond a 64-bit integer count as its limit."""
    if largest < 2 ** 53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    exact = [sum(int(x) * int(y) for x, y in zip(*rows)) for rows in zip(a, b)]
    return np.array([min(max(x, LIMITS.min), LIMITS.max) for x in exact], dtype=np.int64)


def _best(k: int, query: np.ndarray, other: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of each query's k largest scores, ties to the smaller id."""
    order = np.lexsort((other, ~score, query))
    query = query[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])[:len(query)])
    return order[np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query)))) < k]


def _search(k: int, queries: _Block, others: _Block) -> Iterator[tuple[np.ndarray, ...]]:
    """Each query's k largest products with one block of candidates."""
    first = max(len(others.ids) // 8, k + 1)
    for at in range(0, len(queries.ids), step := max(1, PAIRS_AT_ONCE // len(others.ids))):
        part = slice(at, at + step)
        ids, vectors = queries.ids[part], queries.vectors[part]
        floor = np.full((len(ids), 1), -np.inf)
        if len(others.ids) > k:  # the k-th largest of some candidates, one more as the query may be among them
            some = vectors @ others.vectors[:first].T
            room = (queries.norms[part] * others.norms[0] + 1) * MARGIN
            floor = np.partition(some, -k - 1, axis=1)[:, [-k - 1]] - room[:, None]
        alive = None
        for of_query, of_other in zip(queries.levels, others.levels):
            if alive is None or np.count_nonzero(alive) > DENSE * alive.size:
                alive = of_query[part] @ of_other.T >= floor if alive is None else alive & (of_query[part] @ of_other.T >= floor)
            else:
                row, col = np.nonzero(alive)
                alive[row, col] = np.einsum("ij,ij->i", of_query[part][row], of_other[col]) >= floor[row, 0]
        row, col = np.nonzero(alive)
        other = ids[row] != others.ids[col]
        row, col = row[other], col[other]
        largest = queries.norms[part][0] * others.norms[0]
        score = np.concatenate([_products(vectors[row[s:s + 65_536]], others.vectors[col[s:s + 65_536]], largest)
                                for s in range(0, len(row), 65_536)] or [np.empty(0, np.int64)])
        keep = _best(k, ids[row], others.ids[col], score)
        yield ids[row[keep]], others.ids[col[keep]], score[keep]


def largest_products(vectors: DataFrame, is_query: F.Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` largest inner products with other rows, in whole
    numbers: every component x counts as ``floor(scale * x)``.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller id. ``is_query`` picks the queries among the rows; all rows are
    candidates. Rows take no part whose id or vector is null, or whose vector
    holds a null, infinity or NaN; zero and empty vectors do. Vectors are
    compared with those of the same length. Of rows that share an id one vector
    counts, the smallest. Queries with fewer than ``k`` candidates get all of
    them; products beyond a 64-bit integer count as its limit, components beyond 1e100
    as that. Other columns are ignored, and an empty table gives an empty one.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("is_query"))
            .where(sound & F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector"), F.first("is_query").alias("is_query"))
            .withColumn("dims", F.size("vector")))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = n_queries // QUERY_BLOCK + 1, n // CANDIDATE_BLOCK + 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>")))
                .select("id", "vector", "dims", "across", "down"))

    def tile(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = [tuple(np.empty((3, 0), np.int64))]
        if len(queries) and len(others):
            found += _search(k, _Block(queries, scale), _Block(others, scale))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    keys = ["dims", "across", "down"]
    found = (dealt(rows.where("is_query"), "across", across, "down", down).groupBy(*keys)
             .cogroup(dealt(rows, "down", down, "across", across).groupBy(*keys)).applyInArrow(tile, FOUND))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
