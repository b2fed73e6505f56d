"""How far the figures of each statement export can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.functions import null_if_na, parse_day_first_date, parse_money, read_money, strip_ws
from passbook.operators import ingest

AMOUNTS = ("withdrawal_amt", "deposit_amt", "closing_balance")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Per distinct landed line: its date, whether an amount in it cannot be
    read, its net amount, and its closing balance if one can be read. Narrow,
    and read twice by :func:`export_quality_report`."""
    def unread(name: str) -> F.Column:
        text = null_if_na(F.col(name))
        return text.isNotNull() & (strip_ws(text) != "") & read_money(text).isNull()

    return ingest.distinct_lines(lines).select(
        "file_id", "line_no", parse_day_first_date(null_if_na(F.col("txn_date"))).alias("date"),
        (unread(AMOUNTS[0]) | unread(AMOUNTS[1]) | unread(AMOUNTS[2])).alias("unread"),
        (parse_money(null_if_na(F.col("deposit_amt"))) - parse_money(null_if_na(F.col("withdrawal_amt")))).alias("net"),
        read_money(null_if_na(F.col("closing_balance"))).alias("balance"))


def export_quality_report(checked: DataFrame, files: DataFrame) -> DataFrame:
    """One row per export: its lines, numbers missing among them, dates that
    cannot be read or lie outside its period, lines with an amount that would
    count as 0 though something is printed, and closing balances that do not
    follow from the line before."""
    period = files.select("file_id", "period_start", "period_end")
    before = checked.select("file_id", (F.col("line_no") + 1).alias("line_no"), F.col("balance").alias("_before"))
    outside = (F.col("date") < F.col("period_start")) | (F.col("date") > F.col("period_end"))
    breaks = F.col("balance") != F.col("_before") + F.col("net")
    counts = (
        checked.join(before, ["file_id", "line_no"], "left").join(period, "file_id").groupBy("file_id").agg(
            F.count("*").alias("lines"), (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") > 0)).alias("missing_lines"),
            F.count_if(F.col("date").isNull()).alias("bad_dates"), F.count_if(outside).alias("outside_period"),
            F.count_if("unread").alias("unread_amounts"), F.count_if(breaks).alias("balance_breaks")))
    names = ("lines", "missing_lines", "bad_dates", "outside_period", "unread_amounts", "balance_breaks")
    return ingest.header_validation(files).join(counts, "file_id", "left").select(
        "file_id", "account_id", "accepted", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])
