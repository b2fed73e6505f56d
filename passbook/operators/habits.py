"""What an account does regularly, and what it usually holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passbook.operators.sequence import SUM_TYPE, _opening

#: Days between two payments that count as a month apart.
MONTHLY = (25, 35)


def recurring_payments(spend: DataFrame) -> DataFrame:
    """Payments that repeat monthly at the same amount: subscriptions,
    instalments, rent.

    Spend rows of one account, merchant, category and amount are a series. It
    recurs if it has at least three dates and three quarters of the gaps
    between them are 25 to 35 days. ``next_expected`` is the day of the last
    payment, a month on. Series that have ended are listed too.

    A series is gathered as its set of dates, combined before the shuffle, so
    its size is bounded by the calendar.
    """
    series = spend.groupBy("account_id", "merchant", "category", F.col("spend").alias("amount")).agg(
        F.array_sort(F.collect_set("date")).alias("_dates"))
    gaps = F.transform(F.sequence(F.lit(2), F.size("_dates")),
                       lambda k: F.date_diff(F.element_at("_dates", k), F.element_at("_dates", k - 1)))
    monthly = F.size(F.filter("_gaps", lambda g: g.between(*MONTHLY)))
    return (
        series.where(F.size("_dates") >= 3).withColumn("_gaps", F.array_sort(gaps))
        .where(monthly * 4 >= F.size("_gaps") * 3)
        .select("account_id", "merchant", "category", "amount",
                F.size("_dates").cast("bigint").alias("payments"),
                F.element_at("_dates", 1).alias("first_date"), F.element_at("_dates", -1).alias("last_date"),
                F.element_at("_gaps", F.expr("int((size(_gaps) + 1) div 2)")).alias("cadence_days"),
                F.add_months(F.element_at("_dates", -1), 1).alias("next_expected"))
    )


def monthly_average_balance(ledger: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Average and lowest end-of-day balance per account and month, from the
    account's first ledger day to its last. Days without rows keep the balance
    of the day before.

    Rows are summed per day before anything is ordered, so the window sees one
    row a day however busy the account is.
    """
    days = ledger.groupBy("account_id", "date").agg(F.sum("amount").alias("_sum"))
    opening = _opening(accounts)
    days = (days.withColumn("_opening", F.lit(0)) if opening is None
            else days.join(opening, "account_id", "left"))
    order = Window.partitionBy("account_id").orderBy("date")
    balance = F.coalesce("_opening", F.lit(0)) + F.sum("_sum").over(order)
    held = days.select("account_id", "date", balance.cast(SUM_TYPE).alias("_balance"),
                       F.coalesce(F.lead("date").over(order), F.date_add("date", 1)).alias("_until"))
    months = F.sequence(F.trunc("date", "month"), F.date_sub("_until", 1), F.expr("INTERVAL 1 MONTH"))
    n = F.date_diff(F.least("_until", F.add_months("_month", 1)), F.greatest("date", "_month"))
    return (
        held.withColumn("_month", F.explode(months)).withColumn("_days", n)
        .groupBy("account_id", F.date_format("_month", "yyyy-MM").alias("month"))
        .agg(F.sum("_days").cast("int").alias("days"),
             (F.sum(F.col("_balance") * F.col("_days")).cast("double") / F.sum("_days")).alias("average_balance"),
             F.min("_balance").alias("lowest_balance"))
    )
