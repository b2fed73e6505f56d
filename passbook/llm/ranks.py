"""Numbering the rows of groups of any size."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffled_ranks(rows: DataFrame, group_col: str, seed: int = 0) -> DataFrame:
    """Adds ``rank`` (from 0, gapless, in a seeded random order) and
    ``group_rows`` within each value of ``group_col``; null is a value too.

    The order is that of a hash of the whole row, so it does not depend on how
    rows are dealt out, and equal rows can stand for each other. Rows are
    numbered within ranges of the hash and the ranges' counts are added up, so
    a group that holds most rows is no single task's work. ``rows`` is read
    twice and should be a narrow, written table.
    """
    ranges = max(1, ceil(sqrt(rows.count())))
    keyed = (rows.withColumn("_group", F.xxhash64(group_col))
             .withColumn("_order", F.xxhash64(F.lit(seed), *rows.columns))
             .withColumn("_range", F.floor(F.shiftrightunsigned("_order", 33) * ranges / F.lit(2.0 ** 31))))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("_group", "_range").agg(F.count("*").alias("_n"))
              .select("_group", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                      F.sum("_n").over(Window.partitionBy("_group")).alias("group_rows")))
    place = F.row_number().over(Window.partitionBy("_group", "_range").orderBy("_order"))
    return (keyed.withColumn("_place", place).join(starts, ["_group", "_range"])
            .select(*rows.columns, (F.col("_start") + F.col("_place") - 1).alias("rank"), "group_rows"))
