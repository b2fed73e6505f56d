"""Physical plan checks: no Python evaluation of rows, no query gathering
transaction rows into one partition, and per-account rankings limited before
their shuffle."""

import pytest

from passbook.operators import dedup, ingest
from passbook.plans import jobs, workspace
from passbook.plans.workspace import Workspace

# one result over all accounts: their single-partition step sees partial
# aggregates or at most n ranked rows, never transaction rows
BOUNDED_GLOBAL = {"top_merchants_overall", "approx_top_merchants", "summary_stats"}

QUERIES = [
    "statement_ingest", "add_categories", "monthly_category_spend_long", "summary_stats",
    "account_summary", "top_merchants", "top_merchants_overall", "detect_outliers",
    "top_outliers", "running_balance", "balance_reconciliation", "chronological",
    "uncategorized_rows", "payment_type_mix", "merchant_entity_resolution", "label_resolution",
    "approx_spend_quantiles", "approx_top_merchants", "savings_split", "statement_gaps",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, odd_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, odd_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    if name not in BOUNDED_GLOBAL:
        assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["chronological", "uncategorized_rows", "top_merchants"])
def test_per_account_rankings_limit_before_shuffle(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.collect()
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_categorizing_adds_no_shuffle(spark, odd_dir):
    ws = Workspace(spark, odd_dir)
    before = plan_of(ws.ledger).count("Exchange")
    after = plan_of(ws.enriched).count("Exchange")
    assert after == before


def test_lines_are_scanned_once(spark, odd_dir, monkeypatch):
    """Each query parses the landed lines in one pass: here, or before, for a
    written copy."""
    passes = []
    classify = ingest.classify
    monkeypatch.setattr(ingest, "classify", lambda *tables: passes.append(1) or classify(*tables))
    for name in ("summary_stats", "monthly_category_spend_long", "top_merchants", "detect_outliers", "recent_months", "refund_matching",
                 "console_analysis", "approx_spend_quantiles", "corrected_ledger", "statement_ingest"):
        passes.clear()
        plan = getattr(jobs, name)(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert len(passes) == 1 and "withdrawal_amt" not in plan


@pytest.mark.parametrize("name", ["report_tables", "spend_zscores", "console_analysis"])
def test_the_ledger_is_written_once(spark, odd_dir, monkeypatch, name):
    """Analyses that read categorized rows several times share one copy, which
    serves as the ledger too."""
    copies = []
    shared_copy = workspace.shared_copy
    for module in (workspace, jobs):
        monkeypatch.setattr(module, "shared_copy", lambda df, name: copies.append(name) or shared_copy(df, name))
    ws = Workspace(spark, odd_dir)
    getattr(jobs, name)(spark, ws)
    assert len(copies) == 1
    assert rounded(ws.ledger) == rounded(jobs.ledger_dedup(spark, odd_dir)) and len(copies) == 1


def rounded(df) -> list:
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())


def test_removing_repeats_shuffles_the_rows_once(spark):
    rows = spark.createDataFrame([], ingest.ledger_schema())
    assert plan_of(dedup.ledger_dedup(rows)).count("Exchange") == 1
    assert plan_of(dedup.ledger_dedup(rows, by_month=True)).count("Exchange") == 1
