"""Long-format tables behind the command-line run and the report pages.

Each section is an ordinary aggregate over the enriched ledger; sections are
stacked into one ``account_id, section, name, rank, value`` table so a report
renderer (or a BI tool) can read any page with one filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.operators import aggregates as agg
from passbook.operators import enrich, outliers

SUMMARY_FIELDS = (
    "months_covered", "transaction_count", "total_income", "total_spend", "net_savings",
    "savings_rate_pct", "avg_monthly_spend",
)


def _long(df: DataFrame, section: str, name, value, rank=None) -> DataFrame:
    return df.select(
        "account_id", F.lit(section).alias("section"), name.alias("name"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        value.cast("double").alias("value"),
    )


def summary_section(enriched: DataFrame) -> DataFrame:
    s = agg.summary_stats(enriched, by=("account_id",))
    pairs = ", ".join(f"'{f}', cast({f} as double)" for f in SUMMARY_FIELDS)
    stacked = s.select("account_id", F.expr(f"stack({len(SUMMARY_FIELDS)}, {pairs}) as (name, value)"))
    return _long(stacked, "summary", F.col("name"), F.col("value"))


def merchant_section(spend: DataFrame, n: int) -> DataFrame:
    top = agg.top_merchants(spend, n)
    return _long(top, "merchant", F.col("merchant"), F.col("total_spent"), F.col("rank"))


def console_sections(enriched: DataFrame, top_n: int = 10, z_thresh: float = 2.0) -> dict[str, DataFrame]:
    spend = enrich.spend_only(enriched)
    counts = outliers.outlier_count(outliers.spend_zscores(spend), z_thresh)
    return {
        "summary": summary_section(enriched),
        "merchant": merchant_section(spend, top_n),
        "outliers": _long(counts, "outliers", F.lit("count"), F.col("outliers")),
    }


def report_sections(enriched: DataFrame, merchants: int = 10, top_k: int = 20,
                    z_thresh: float = 2.0) -> dict[str, DataFrame]:
    """The report's pages: summary, monthly category spend, category totals,
    top merchants and top outliers, each in long form."""
    spend = enrich.spend_only(enriched)
    scored = outliers.spend_zscores(spend)
    monthly = agg.monthly_category_spend_long(spend)
    totals = agg.category_totals(spend)
    top = outliers.top_outliers(scored, top_k, z_thresh)
    return {
        "summary": summary_section(enriched),
        "monthly": _long(monthly, "monthly",
                         F.concat_ws("|", "month", "category"), F.col("spend")),
        "category": _long(totals, "category", F.col("category"), F.col("spend")),
        "merchant": merchant_section(spend, merchants),
        "outlier": _long(top, "outlier", F.col("rank").cast("string"), F.col("z_score"),
                         F.col("rank")),
    }


def stack_sections(sections: dict[str, DataFrame]) -> DataFrame:
    frames = list(sections.values())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
