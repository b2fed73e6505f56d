"""Spend totals for any mix of dimensions, and summaries that answer for any
range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.functions import payment_type

DIMENSIONS = ("account_id", "quarter", "category", "payment_type")
#: Sketch sizes: distinct counts within 5 % and ranks within 0.01, by a wide margin.
DISTINCT_BITS, RANK_SIZE = 14, 1_600


def spend_cube(spend: DataFrame) -> DataFrame:
    """Spend and rows by every combination of account, quarter, category and
    payment type; a null dimension stands for all its values.

    Rows are summed by all four dimensions first, so only these sums are copied
    for the 16 groupings."""
    quarter = F.concat(F.year("date"), F.lit("-Q"), F.quarter("date"))
    finest = (spend.select("account_id", quarter.alias("quarter"), "category", payment_type("narration").alias("payment_type"), "spend")
              .groupBy(*DIMENSIONS).agg(F.sum("spend").alias("_spend"), F.count("*").alias("_rows")))
    return finest.cube(*DIMENSIONS).agg(F.sum("_spend").cast("decimal(38,2)").alias("spend"), F.sum("_rows").alias("rows"))


def daily_summaries(spend: DataFrame) -> DataFrame:
    """Per day and category: rows, and sketches of the merchants and of the
    spend values, which can be combined. They have a fixed size at most."""
    return spend.groupBy("date", "category").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("merchant", F.lit(DISTINCT_BITS)).alias("merchants"),
        F.kll_sketch_agg_double(F.col("spend").cast("double"), F.lit(RANK_SIZE)).alias("spends"))


def spend_between(summaries: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Rows, distinct merchants and spend quantiles per category for a range of
    days, both included, from :func:`daily_summaries` alone."""
    merged = (summaries.where(F.col("date").between(F.lit(from_date), F.lit(to_date))).groupBy("category")
              .agg(F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchants"),
                   F.kll_merge_agg_double("spends", F.lit(RANK_SIZE)).alias("_spends")))
    return merged.select("category", "rows", "merchants", *[
        F.kll_sketch_get_quantile_double("_spends", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])
