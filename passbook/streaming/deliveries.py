"""Bursts of arriving lines per account, kept current.

Each micro-batch is reduced to its own bursts: at most one row per account, day
and export, then one per burst. These are appended; readers join bursts that
touch. A burst's rows never meet in one task, and lines that come late, or in
any order, still end up in the delivery they belong to, so no watermark is
needed and no state is lost at a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passbook.sources.tables import new_run_id, read_if_written

GAP_DAYS = 7
_SCHEMA = "account_id bigint, file_id bigint, started_at timestamp, last_at timestamp, lines bigint, batch_id bigint, written string"


def _arrivals(lines: DataFrame) -> DataFrame:
    """Lines of each export that came within one hour: few rows, however many
    lines an account gets."""
    return lines.groupBy("account_id", "file_id", F.date_trunc("hour", "received_at").alias("_hour")).agg(
        F.min("received_at").alias("started_at"), F.max("received_at").alias("last_at"), F.count("*").alias("lines")).drop("_hour")


def delivery_process(out: str):
    """Appends what a micro-batch brings to ``<out>/arrivals``. Of a batch that
    is replayed after a crash, readers take the last attempt."""
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = _arrivals(batch).withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "written": F.lit(new_run_id())})
        rows.write.mode("append").parquet(f"{out}/arrivals")
    return process


def sessions(arrivals: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Deliveries: runs of an account's arrivals, each at most ``gap_days`` days
    after the one before. ``exports`` counts the different exports, ``lines``
    the landed rows."""
    order = Window.partitionBy("account_id").orderBy("started_at", "last_at", "file_id")
    before = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("started_at") > before + F.expr(f"INTERVAL {gap_days} DAYS")), F.col("started_at"))
    return (arrivals.withColumn("_starts", starts).withColumn("_delivery", F.max("_starts").over(order))
            .groupBy("account_id", "_delivery")
            .agg(F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"),
                 F.count_distinct("file_id").alias("exports"), F.sum("lines").alias("lines"))
            .drop("_delivery"))


def read_deliveries(spark: SparkSession, out: str, gap_days: int = GAP_DAYS) -> DataFrame:
    arrivals = read_if_written(spark, f"{out}/arrivals", _SCHEMA)
    if arrivals is None:
        arrivals = spark.createDataFrame([], _SCHEMA)
    last = arrivals.groupBy("batch_id").agg(F.max("written").alias("written"))
    return sessions(arrivals.join(last, ["batch_id", "written"], "left_semi"), gap_days)
