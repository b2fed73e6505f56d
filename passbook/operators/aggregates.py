"""Money aggregates over the ledger: summaries, monthly trends, category and
merchant totals.

Every aggregate is a hash aggregate with map-side partial aggregation, so the
shuffle carries one partial row per key and map task, whatever the skew of
accounts or merchants. Rankings run over the aggregated rows only, never over
transaction rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passbook.functions import UNCATEGORIZED, payment_type

SUM_TYPE = "decimal(38,2)"
INVESTING = ("Investments", "Loan EMI")


def _money_sum(c: Column) -> Column:
    return F.sum(c).cast(SUM_TYPE)


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def _income() -> Column:
    return F.when(F.col("amount") > 0, F.col("amount"))


def _outflow() -> Column:
    return F.when(F.col("amount") < 0, -F.col("amount"))


def _ratio_pct(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double") * 100)


# --------------------------------------------------------------------------- summaries

def summary_stats(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Seven headline figures, over all rows or per ``by`` key.

    Spend here is every outgoing amount, income-labelled debits included; it
    can therefore exceed the spend of the category reports. Without rows every
    figure is 0.
    """
    grouped = ledger.groupBy(*by) if by else ledger
    agg = grouped.agg(
        F.count_distinct("month").alias("months_covered"),
        F.count(F.lit(1)).alias("transaction_count"),
        _zero_sum(_income()).alias("total_income"),
        _zero_sum(_outflow()).alias("total_spend"),
    )
    income, spend, months = F.col("total_income"), F.col("total_spend"), F.col("months_covered")
    net = (income - spend).cast(SUM_TYPE)
    return agg.select(
        *by, "months_covered", "transaction_count", "total_income", "total_spend",
        net.alias("net_savings"),
        F.coalesce(_ratio_pct(net, income), F.lit(0.0)).alias("savings_rate_pct"),
        F.coalesce(F.when(months != 0, spend.cast("double") / months), F.lit(0.0))
        .alias("avg_monthly_spend"),
    )


def account_month_panel(ledger: DataFrame) -> DataFrame:
    """One row per account and month: rows, income, spend, net and savings
    rate (null without income)."""
    agg = ledger.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        _zero_sum(_income()).alias("income"),
        _zero_sum(_outflow()).alias("spend"),
    )
    net = (F.col("income") - F.col("spend")).cast(SUM_TYPE)
    return agg.select(
        "account_id", "month", "rows", "income", "spend", net.alias("net"),
        _ratio_pct(net, F.col("income")).alias("savings_rate_pct"),
    )


def cumulative_savings(ledger: DataFrame) -> DataFrame:
    """Net savings per account and month, with the running total to date.

    The window runs over the monthly panel (one row per account and month),
    never over transaction rows.
    """
    w = (Window.partitionBy("account_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    panel = account_month_panel(ledger)
    return panel.select(
        "account_id", "month", "net",
        F.sum("net").over(w).cast(SUM_TYPE).alias("cumulative_net"),
    )


def statement_gaps(ledger: DataFrame) -> DataFrame:
    """Calendar months without ledger rows between each account's first and
    last active month."""
    months = ledger.select("account_id", F.to_date(F.concat("month", F.lit("-01"))).alias("m"))
    span = months.groupBy("account_id").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    calendar = span.select(
        "account_id",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    present = months.distinct()
    return (
        calendar.join(present, ["account_id", "m"], "left_anti")
        .select("account_id", F.date_format("m", "yyyy-MM").alias("month"))
    )


# --------------------------------------------------------------------------- monthly

def monthly_income(ledger: DataFrame) -> DataFrame:
    """Money received per account and month; every credit counts."""
    return (
        ledger.where(F.col("amount") > 0)
        .groupBy("account_id", "month").agg(_money_sum(F.col("amount")).alias("income"))
    )


def monthly_spend(spend: DataFrame) -> DataFrame:
    return spend.groupBy("account_id", "month").agg(_money_sum(F.col("spend")).alias("spend"))


def monthly_category_spend_long(spend: DataFrame) -> DataFrame:
    return spend.groupBy("account_id", "month", "category").agg(
        _money_sum(F.col("spend")).alias("spend"),
        F.count(F.lit(1)).alias("rows"),
    )


def monthly_category_spend(spend: DataFrame, categories: Sequence[str] | None = None,
                           by: Sequence[str] = ()) -> DataFrame:
    """Month by category matrix: one row per month (and ``by`` key), one
    column per category, empty cells 0. Passing ``categories`` fixes the
    columns without a job to discover them."""
    pivoted = spend.groupBy(*by, "month").pivot("category", list(categories) if categories else None)
    return pivoted.agg(_money_sum(F.col("spend"))).na.fill(0)


def monthly_net_savings(enriched: DataFrame, income_like: Sequence[str] = ("Income",)) -> DataFrame:
    """Income minus spend for each account month that has spend rows.

    One aggregate computes both sides; income is null in a month without
    credits, and then so is the net. Months with credits only are absent.
    """
    is_spend = (F.col("amount") < 0) & ~F.col("category").isin(*income_like)
    agg = enriched.groupBy("account_id", "month").agg(
        _money_sum(_income()).alias("income"),
        _money_sum(F.when(is_spend, -F.col("amount"))).alias("spend"),
        F.count_if(is_spend).alias("spend_rows"),
    )
    return agg.where(F.col("spend_rows") > 0).select(
        "account_id", "month", "income", "spend",
        (F.col("income") - F.col("spend")).cast(SUM_TYPE).alias("net_savings"),
    )


def savings_split(enriched: DataFrame, income_like: Sequence[str] = ("Income",),
                  investing: Sequence[str] = INVESTING) -> DataFrame:
    """Monthly outflow split into consumption and investing, and what was saved.

    Income-labelled debits are in neither part."""
    is_spend = (F.col("amount") < 0) & ~F.col("category").isin(*income_like)
    invest = is_spend & F.col("category").isin(*investing)
    consume = is_spend & ~F.col("category").isin(*investing)
    agg = enriched.groupBy("account_id", "month").agg(
        _zero_sum(_income()).alias("income"),
        _zero_sum(F.when(consume, -F.col("amount"))).alias("consumption"),
        _zero_sum(F.when(invest, -F.col("amount"))).alias("investing"),
    )
    saved = (F.col("income") - F.col("consumption") - F.col("investing")).cast(SUM_TYPE)
    return agg.select("account_id", "month", "income", "consumption", "investing",
                      saved.alias("saved"))


def category_share_by_month(spend: DataFrame) -> DataFrame:
    """Each category's share of the account's spend that month."""
    long = monthly_category_spend_long(spend)
    total = F.sum("spend").over(Window.partitionBy("account_id", "month"))
    return long.select("account_id", "month", "category", "spend",
                       _ratio_pct(F.col("spend"), total).alias("share_pct"))


def month_report(spend: DataFrame, month: str | Column) -> DataFrame:
    """Category spend of one month per account, with each category's share."""
    chosen = F.lit(month) if isinstance(month, str) else month
    agg = (
        spend.where(F.col("month") == chosen)
        .groupBy("account_id", "category").agg(_money_sum(F.col("spend")).alias("spend"))
    )
    total = F.sum("spend").over(Window.partitionBy("account_id"))
    return agg.select("account_id", "category", "spend",
                      _ratio_pct(F.col("spend"), total).alias("share_pct"))


def recent_months(spend: DataFrame, n: int = 5) -> DataFrame:
    """Category spend of each account's ``n`` latest months with spend."""
    if n < 0:
        raise ValueError("n must be non-negative")
    latest = F.dense_rank().over(Window.partitionBy("account_id").orderBy(F.desc("month")))
    return (
        monthly_category_spend_long(spend).withColumn("r", latest).where(F.col("r") <= n)
        .select("account_id", "month", "category", "spend")
    )


# --------------------------------------------------------------------------- categories

def category_totals(spend: DataFrame) -> DataFrame:
    """All-time spend per account and category, ranked within the account."""
    agg = spend.groupBy("account_id", "category").agg(_money_sum(F.col("spend")).alias("spend"))
    w = Window.partitionBy("account_id").orderBy(F.desc("spend"), F.asc("category"))
    return agg.select("account_id", "category", "spend",
                      F.row_number().over(w).alias("rank"))


def category_counts(enriched: DataFrame) -> DataFrame:
    """Rows per account and category, credits and zero amounts included."""
    return enriched.groupBy("account_id", "category").agg(F.count(F.lit(1)).alias("rows"))


def uncategorized_share(enriched: DataFrame) -> DataFrame:
    """Keyword-rule coverage per account: rows no rule matched, and their
    share of all rows."""
    agg = enriched.groupBy("account_id").agg(
        F.count_if(F.col("category") == UNCATEGORIZED).alias("uncategorized"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select("account_id", "uncategorized", "total",
                      (F.col("uncategorized") / F.col("total")).alias("share"))


# --------------------------------------------------------------------------- payment types

def payment_type_mix(ledger: DataFrame) -> DataFrame:
    """Rows and money in and out per account and payment format."""
    return (
        ledger.withColumn("payment_type", payment_type("narration"))
        .groupBy("account_id", "payment_type").agg(
            F.count(F.lit(1)).alias("rows"),
            _zero_sum(_income()).alias("money_in"),
            _zero_sum(_outflow()).alias("money_out"),
        )
    )


def value_date_lag(ledger: DataFrame) -> DataFrame:
    """How many days value dates trail transaction dates, per payment type."""
    lag = F.datediff("value_date", "date")
    return (
        ledger.where(F.col("value_date").isNotNull())
        .select(payment_type("narration").alias("payment_type"), lag.alias("lag"))
        .groupBy("payment_type").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("lag").cast("int").alias("min_lag"),
            F.max("lag").cast("int").alias("max_lag"),
            F.avg("lag").alias("mean_lag"),
            F.count_if(F.col("lag") != 0).alias("lagged"),
        )
    )


# --------------------------------------------------------------------------- merchants

def top_merchants(spend: DataFrame, n: int = 10) -> DataFrame:
    """Each account's ``n`` merchants with the largest spend (ties by name).

    The per-account limit is applied on the aggregated merchant rows; Spark
    plans it as a group limit that trims each partition before sorting.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    agg = spend.groupBy("account_id", "merchant").agg(
        _money_sum(F.col("spend")).alias("total_spent"),
        F.count(F.lit(1)).alias("transactions"),
    )
    w = Window.partitionBy("account_id").orderBy(F.desc("total_spent"), F.asc("merchant"))
    return (
        agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select("account_id", "rank", "merchant", "total_spent", "transactions")
    )


def top_merchants_overall(spend: DataFrame, n: int = 10) -> DataFrame:
    """Merchants with the largest spend across all accounts."""
    if n < 0:
        raise ValueError("n must be non-negative")
    top = (
        spend.groupBy("merchant").agg(
            _money_sum(F.col("spend")).alias("total_spent"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .orderBy(F.desc("total_spent"), F.asc("merchant")).limit(n)
    )
    w = Window.orderBy(F.desc("total_spent"), F.asc("merchant"))
    return top.select(F.row_number().over(w).alias("rank"), "merchant", "total_spent",
                      "transactions", "accounts")
