"""Unusually large or small spend within each account and category.

A spend row's z-score compares it with the mean and sample deviation of its
account's category, the row itself included. The statistics are an
aggregate (one small row per account and category) joined back to the spend
rows, rather than a window over each account and category: a window would put
all rows of a hot category (one food-delivery merchant dominates) into one
task, while the aggregate combines map-side and the join is broadcast or, when
large, split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_Z = 2.0


def category_stats(spend: DataFrame) -> DataFrame:
    """Per account and category: rows, mean spend and sample deviation
    (null for a single row)."""
    s = F.col("spend").cast("double")
    return spend.groupBy("account_id", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s).alias("cat_mean"),
        F.stddev_samp(s).alias("cat_std"),
    )


def spend_zscores(spend: DataFrame) -> DataFrame:
    """Every spend row with its category's mean, deviation and z-score. The
    score is null when the deviation is null or 0."""
    stats = category_stats(spend).drop("rows")
    z = F.when(F.col("cat_std") != 0,
               (F.col("spend").cast("double") - F.col("cat_mean")) / F.col("cat_std"))
    return (
        spend.join(stats, ["account_id", "category"], "left")
        .select("account_id", "file_id", "line_no", "date", "narration", "category",
                "merchant", "spend", "cat_mean", "cat_std", z.alias("z_score"))
    )


def _is_outlier(z_thresh: float):
    return F.coalesce(F.abs(F.col("z_score")) > F.lit(float(z_thresh)), F.lit(False))


def detect_outliers(scored: DataFrame, z_thresh: float = DEFAULT_Z) -> DataFrame:
    """High and low outliers: rows whose |z| is strictly above ``z_thresh``."""
    return scored.where(_is_outlier(z_thresh))


def outlier_count(scored: DataFrame, z_thresh: float = DEFAULT_Z) -> DataFrame:
    """Outlier rows per account with spend (0 when none)."""
    return scored.groupBy("account_id").agg(F.count_if(_is_outlier(z_thresh)).alias("outliers"))


def spend_distribution(scored: DataFrame, z_thresh: float = DEFAULT_Z) -> DataFrame:
    """Every spend row with its category and outlier flag (never null)."""
    return scored.select("file_id", "line_no", "account_id", "category", "spend",
                         _is_outlier(z_thresh).alias("is_outlier"))


def top_outliers(scored: DataFrame, k: int = 10, z_thresh: float = DEFAULT_Z) -> DataFrame:
    """Each account's ``k`` highest-scoring outliers; low outliers come last.

    Outliers are few, and the per-account limit trims each partition before
    the final sort.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    w = Window.partitionBy("account_id").orderBy(
        F.desc("z_score"), F.asc("date"), F.asc("file_id"), F.asc("line_no"))
    return (
        detect_outliers(scored, z_thresh)
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("account_id", "rank", "date", "category", "merchant", "spend", "z_score")
    )


def format_outliers(top: DataFrame) -> DataFrame:
    """Display text: ISO date, whole rupees with thousands separators and a
    two-decimal score, both rounded half to even."""
    return top.select(
        "account_id", "rank",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "category", "merchant",
        F.format_number(F.col("spend"), 0).alias("spend"),
        F.regexp_replace(F.format_number(F.col("z_score"), 2), ",", "").alias("z_score"),
    )
