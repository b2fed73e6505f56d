"""What accounts held when exports landed, and money that only passes through."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passbook.operators.sequence import SUM_TYPE, _opening


def balance_at_upload(ledger: DataFrame, files: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Each account's balance at the end of the UTC day on which each of its
    exports landed, and the date of the last row it rests on.

    Rows count by their date, whichever export brought them. They are summed per
    day first, so what is put in order is one row a day and account, together
    with the days that exports landed on. Without rows by then, the balance is
    the opening balance (0 if unknown).
    """
    landed = files.select("file_id", "account_id", "uploaded_at",
                          F.date_from_unix_date(F.floor(F.unix_micros("uploaded_at") / 86_400_000_000).cast("int")).alias("_day"))
    days = ledger.groupBy("account_id", F.col("date").alias("_day")).agg(F.sum("amount").cast(SUM_TYPE).alias("_sum"))
    asked = landed.select("account_id", "_day").distinct().withColumn("_sum", F.lit(None).cast(SUM_TYPE))
    so_far = Window.partitionBy("account_id").orderBy("_day")  # rows of the same day count together
    found = (days.unionByName(asked)
             .withColumns({"_total": F.sum("_sum").over(so_far), "last_date": F.max(F.when(F.col("_sum").isNotNull(), F.col("_day"))).over(so_far)})
             .where("_sum IS NULL").drop("_sum"))
    opening = _opening(accounts)
    rows = landed.join(found, ["account_id", "_day"], "left")
    rows = rows.withColumn("_opening", F.lit(0)) if opening is None else rows.join(opening, "account_id", "left")
    balance = F.coalesce("_opening", F.lit(0)) + F.coalesce("_total", F.lit(0))
    return rows.select("file_id", "account_id", "uploaded_at", "last_date", balance.cast(SUM_TYPE).alias("balance"))


def quick_cash_outs(ledger: DataFrame, min_in: Decimal | int = 10_000, days: int = 3, kept_percent: int = 20) -> DataFrame:
    """Days on which an account got ``min_in`` or more and had passed on all but
    ``kept_percent`` of it within ``days`` days.

    ``kept`` is everything that came in and went out from that day through
    ``left_on``, the first day it is low enough; so later money in makes up for
    money out. Rows are summed per day first, so an account's window holds one
    row a day.
    """
    money_in = F.sum(F.when(F.col("amount") > 0, F.col("amount")))
    daily = (ledger.groupBy("account_id", "date").agg(money_in.cast(SUM_TYPE).alias("money_in"), F.sum("amount").cast(SUM_TYPE).alias("_sum"))
             .withColumn("_day", F.unix_date("date")))
    order = Window.partitionBy("account_id").orderBy("_day")
    through = [F.sum("_sum").over(order.rangeBetween(0, k)).cast(SUM_TYPE) for k in range(days + 1)]
    low = F.array_compact(F.array(*[
        F.when(kept * 100 <= F.col("money_in") * kept_percent, F.struct(F.lit(k).alias("after"), kept.alias("kept")))
        for k, kept in enumerate(through)]))
    return (daily.withColumn("_low", F.get(low, F.lit(0))).where((F.col("money_in") >= F.lit(min_in)) & F.col("_low").isNotNull())
            .select("account_id", "date", "money_in", F.date_add("date", F.col("_low.after")).alias("left_on"), F.col("_low.kept").alias("kept")))
