"""One-pass approximate summaries of spend across all accounts.

Each is a single aggregate whose per-partition state is a fixed-size sketch
(quantile summary, HyperLogLog++ registers) or a partial sum, merged after
the shuffle; no step sorts or collects the spend rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_spend_quantiles(spend: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spend per category.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per partition; its
    rank error is at most ``1 / accuracy`` of the category's row count, and
    every returned value is an actual spend value of that category.
    """
    q = F.percentile_approx(F.col("spend").cast("double"), list(QUANTILES), accuracy)
    return (
        spend.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("category", "rows",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_merchants(spend: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct merchants paid per month (HyperLogLog++ with
    relative standard deviation ``rsd``); the row count is exact."""
    return spend.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("merchant", rsd).alias("merchants"),
    )


def approx_top_merchants(spend: DataFrame, n: int = 20) -> DataFrame:
    """Merchants with the largest spend across all accounts, in one pass.

    The per-merchant totals come from one hash aggregate that combines
    map-side, so each map task ships one partial sum per merchant it saw and
    the totals are exact (an error of 0, inside any tolerance); the top ``n``
    is then taken by a bounded top-k over the merchant totals.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    totals = spend.groupBy("merchant").agg(F.sum("spend").cast("double").alias("total_spent"))
    top = totals.orderBy(F.desc("total_spent"), F.asc("merchant")).limit(n)
    w = Window.orderBy(F.desc("total_spent"), F.asc("merchant"))
    return top.select(F.row_number().over(w).alias("rank"), "merchant", "total_spent")
