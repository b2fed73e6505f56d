"""Connected components of link tables, without gathering a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.sources.tables import shared_copy


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of one task as stars: every node that is not the smallest of its
    group, with that smallest node. Same groups, at most one link a node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, nearer := new[new]):
            new = nearer
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _linked_to_lowest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the node's smallest neighbour."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    return (both.join(lowest, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root")))


def _gathered_below(links: DataFrame) -> DataFrame:
    """Each node's smaller neighbours, and the node, move to the smallest."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    return (links.join(lowest, "node")
            .select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
            .where("node > root"))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links``: columns ``node`` and ``root`` (bigint), ``node > root``. The
    result has the same columns, one row per node that is not itself the
    smallest of its component; nodes without links don't appear. An empty
    table gives an empty one.

    Alternates two steps that keep connectivity and shorten paths (large star
    and small star), each an aggregate with map-side combine and a join, until
    nothing changes. Rounds grow with the logarithm of the longest path.
    """
    links = shared_copy(links.distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return links
        seen = state
        links = shared_copy(_gathered_below(_linked_to_lowest(links).distinct()).distinct(), "links")
