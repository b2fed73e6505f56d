"""Shards that all hold the sources in the corpus's own mixture."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passbook.llm.ranks import shuffled_ranks
from passbook.sources.tables import shared_copy


def interleaved_shards(rows: DataFrame, n_shards: int, source_col: str = "source", seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (place in the shard,
    gapless from 0) to every row.

    Each source's rows are shuffled by the seed and spread evenly over the
    unit interval, from a start of the source's own, also drawn by the seed, so
    that many small sources spread too. The interval is then cut into shards of
    equal row counts (at most one apart). So every shard, and every stretch of a
    shard, has the sources in the proportions of the whole.

    A null source is a source of its own. Repeated rows each get a place. With
    fewer rows than shards, some shards stay empty; an empty table gives an
    empty one. ``rows`` should hold the columns that identify a row, not the
    texts; the texts can follow by a join. Columns of ``rows`` named ``shard`` or
    ``slot`` are replaced; all others are kept, whatever their names.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("_row")
    ranked = shared_copy(shuffled_ranks(rows.select(kept, F.col(source_col).alias("_source")), "_source", seed), "ranked_rows")
    total = ranked.count()
    stretches = max(1, ceil(sqrt(total)))
    start = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / (1 << 20)
    spread = (ranked.withColumn("_at", (F.col("rank") + start) / F.col("group_rows"))
              .withColumn("_stretch", F.floor(F.col("_at") * stretches)))
    # one row a stretch: the square root of the table's rows
    starts = (spread.groupBy("_stretch").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.sum("_n").over(Window.orderBy("_stretch")) - F.col("_n")))
    place = F.row_number().over(Window.partitionBy("_stretch").orderBy("_at", F.xxhash64("_source"), "rank"))
    placed = (spread.withColumn("_place", place).join(starts, "_stretch")
              .withColumn("_position", F.col("_start") + F.col("_place") - 1)
              .withColumn("shard", F.expr(f"CAST(_position * {n_shards} DIV {max(total, 1)} AS INT)")))
    first = F.expr(f"(shard * {total}L + {n_shards - 1}) DIV {n_shards}")
    return placed.select("_row.*", "shard", (F.col("_position") - first).alias("slot"))
