"""Queries without reference SQL, checked against brute force or their
stated tolerances on the odd-rows data set."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from passbook.operators import labels
from passbook.plans import jobs
from passbook.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, odd_dir):
    return Workspace(spark, odd_dir)


@pytest.fixture(scope="module")
def spend_rows(ws):
    return ws.spend.select("account_id", "month", "category", "merchant", "spend").collect()


def test_quantiles_within_rank_tolerance(spark, odd_dir, spend_rows):
    by_cat = defaultdict(list)
    for r in spend_rows:
        by_cat[r.category].append(float(r.spend))
    got = jobs.approx_spend_quantiles(spark, odd_dir).collect()
    assert {r.category for r in got} == set(by_cat)
    for r in got:
        values = sorted(by_cat[r.category])
        assert r.rows == len(values)
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert values[0] <= v <= values[-1]
            # with tied values, some copy of v must rank within 0.01 of q
            below = sum(1 for x in values if x < v) / n
            upto = sum(1 for x in values if x <= v) / n
            assert below - 0.01 - 1 / n <= q <= upto + 0.01 + 1 / n


def test_distinct_merchants_within_five_percent(spark, odd_dir, spend_rows):
    exact = defaultdict(set)
    rows = Counter()
    for r in spend_rows:
        exact[r.month].add(r.merchant)
        rows[r.month] += 1
    for r in jobs.approx_distinct_merchants(spark, odd_dir).collect():
        assert r.rows == rows[r.month]
        assert abs(r.merchants - len(exact[r.month])) <= 0.05 * len(exact[r.month])


def test_heavy_hitters(spark, odd_dir, spend_rows):
    totals = Counter()
    for r in spend_rows:
        totals[r.merchant] += float(r.spend)
    got = jobs.approx_top_merchants(spark, odd_dir).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert math.isclose(r.total_spent, totals[r.merchant], rel_tol=0.01)
    nth = sorted(totals.values(), reverse=True)[len(got) - 1]
    must = {m for m, t in totals.items() if t > nth * 1.02}
    assert must <= {r.merchant for r in got}


def test_category_model_beats_rules_on_held_out_lines(spark, odd_dir, tmp_path, ws):
    out = str(tmp_path / "model")
    pred = jobs.narration_category_model(spark, odd_dir, out=out)
    acc = spark.read.parquet(f"{out}/accuracy").first()
    assert acc.held_out > 0 and acc.model_accuracy >= acc.rules_accuracy
    assert pred.count() == ws.ledger.count()
    assert pred.select("file_id", "line_no").distinct().count() == pred.count()
    labelled = {r.category for r in jobs.label_resolution(spark, odd_dir).collect()}
    rules = {c for c, _ in ws.rules} | {"Uncategorized"}
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= labelled | rules


def test_copies_of_a_transaction_are_held_out_together(ws):
    copies = ws.ingested.limit(300)
    lines = copies.union(copies.withColumn("file_id", -F.col("file_id")))  # as if exported twice
    marked = labels.labelled_lines(lines, lines.select("file_id", "line_no", F.lit("Rent").alias("category")))
    sides = marked.groupBy(F.abs("file_id"), "line_no").agg(F.count_distinct("holdout").alias("n"), F.max("holdout").alias("held"))
    assert sides.where("n > 1").count() == 0 < sides.where("held").count() < sides.count()


def test_console_analysis_sections(spark, odd_dir):
    long = jobs.console_analysis(spark, odd_dir)
    summary = {r.account_id: r for r in jobs.account_summary(spark, odd_dir).collect()}
    for r in long.where("section = 'summary'").collect():
        assert r.value == pytest.approx(float(getattr(summary[r.account_id], r.name)))
    merchants = {(r.account_id, r.merchant): (r.rank, float(r.total_spent))
                 for r in jobs.top_merchants(spark, odd_dir).collect()}
    got = {(r.account_id, r.name): (r.rank, r.value)
           for r in long.where("section = 'merchant'").collect()}
    assert got == merchants
    counts = {r.account_id: float(r.outliers) for r in jobs.outlier_count(spark, odd_dir).collect()}
    assert {r.account_id: r.value for r in long.where("section = 'outliers'").collect()} == counts


def test_report_tables_sections(spark, odd_dir, tmp_path):
    long = jobs.report_tables(spark, odd_dir, out=str(tmp_path / "report"))
    sections = {r.section: r.n for r in long.groupBy("section").agg(F.count("*").alias("n")).collect()}
    assert sections["monthly"] == jobs.monthly_category_spend_long(spark, odd_dir).count()
    assert sections["category"] == jobs.category_totals(spark, odd_dir).count()
    assert sections["outlier"] == jobs.top_outliers(spark, odd_dir, k=20).count()
    assert long.select("account_id", "section", "name").distinct().count() == long.count()
    for name in ("summary", "monthly", "category", "merchant", "outlier"):
        assert spark.read.parquet(str(tmp_path / "report" / name)).count() == sections[name]


def test_formatted_outliers(spark, odd_dir):
    raw = {(r.account_id, r.rank): r for r in jobs.top_outliers(spark, odd_dir, k=20).collect()}
    for r in jobs.top_outliers_formatted(spark, odd_dir).collect():
        src = raw[(r.account_id, r.rank)]
        assert r.date == src.date.isoformat()
        assert r.spend == format(src.spend.quantize(Decimal(1), rounding=ROUND_HALF_EVEN), ",")
        assert r.z_score == format(src.z_score, ".2f")


def test_month_by_category_matrix_equals_long_form(spark, odd_dir):
    wide = jobs.monthly_category_spend(spark, odd_dir)
    cats = [c for c in wide.columns if c not in ("account_id", "month")]
    got = {}
    for r in wide.collect():
        for c in cats:
            if r[c] != 0:
                got[(r.account_id, r.month, c)] = r[c]
    want = {(r.account_id, r.month, r.category): r.spend
            for r in jobs.monthly_category_spend_long(spark, odd_dir).collect()}
    assert got == want
