"""Cash flow, series, drill-down, misspelt names, export quality and rule
changes against plain Python versions. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from passbook.operators import cash_flow, drill_down, export_quality, rule_review, series

from helpers import BANK_HEADER, FILE_SCHEMA, LINE_SCHEMA, TEST_RULES, export, line

DAY = dt.date(2024, 1, 1)
LEDGER = "account_id long, date date, amount decimal(19,2), narration string"
SPEND = "account_id long, date date, month string, category string, merchant string, narration string, spend decimal(19,2)"


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def ledger_rows():
    rnd = random.Random(4)
    return [(rnd.randint(1, 4), DAY + dt.timedelta(days=rnd.randint(0, 60)), Decimal(rnd.randint(-90, 100) * 100), "x") for _ in range(300)]


@pytest.fixture(scope="module")
def spend_rows():
    rnd = random.Random(6)
    rows = []
    for _ in range(900):
        day = DAY + dt.timedelta(days=rnd.randint(0, 400))
        kind = rnd.choice(["UPI-A-x@y-B-1-UPI", "POS 1 SHOP NOIDA", "NWD-1"])
        rows.append((rnd.randint(1, 3), day, f"{day:%Y-%m}", rnd.choice("CDE"), f"m{rnd.randint(0, 80)}", kind, Decimal(rnd.randint(1, 10 ** rnd.randint(1, 6))) / 100))
    return rows


def test_balance_at_upload_equals_a_plain_sum(spark, ledger_rows):
    at = [dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc) for d, h in ((1, 0), (5, 23), (5, 1), (31, 12))] + [dt.datetime(2020, 5, 5, tzinfo=dt.timezone.utc)]
    files = [(10 * a + k, a, f"f{k}", None, None, t, BANK_HEADER) for a in (1, 2, 9) for k, t in enumerate(at)]
    accounts = spark.createDataFrame([(1, Decimal("50.50")), (9, None)], "account_id long, opening_balance decimal(18,2)")
    expected = []
    for file_id, account, *_, uploaded, _ in files:
        seen = [r for r in ledger_rows if r[0] == account and r[1] <= uploaded.date()]
        expected.append((file_id, max((r[1] for r in seen), default=None), sum((r[2] for r in seen), Decimal("50.50") if account == 1 else Decimal(0))))
    found = cash_flow.balance_at_upload(spark.createDataFrame(ledger_rows, LEDGER), spark.createDataFrame(files, FILE_SCHEMA), accounts)
    assert rows_of(found.select("file_id", "last_date", "balance")) == sorted(expected, key=str)


def test_quick_cash_outs_equal_a_plain_walk(spark, ledger_rows):
    expected = []
    for account, day in sorted({r[:2] for r in ledger_rows}):
        own = [r for r in ledger_rows if r[0] == account]
        money_in = sum(r[2] for r in own if r[1] == day and r[2] > 0)
        for k in range(4):
            kept = sum(r[2] for r in own if day <= r[1] <= day + dt.timedelta(days=k))
            if money_in >= 5000 and kept * 5 <= money_in:
                expected.append((account, day, money_in, day + dt.timedelta(days=k), kept))
                break
    assert expected and rows_of(cash_flow.quick_cash_outs(spark.createDataFrame(ledger_rows, LEDGER), 5000)) == sorted(expected, key=str)


def test_spend_cube_equals_sums_of_every_grouping(spark, spend_rows):
    kinds = {"UPI-A-x@y-B-1-UPI": "UPI", "POS 1 SHOP NOIDA": "POS", "NWD-1": "ATM"}
    expected = defaultdict(lambda: [Decimal(0), 0])
    for account, day, _, category, _, narration, spend in spend_rows:
        whole = account, f"{day.year}-Q{(day.month + 2) // 3}", category, kinds[narration]
        for kept in itertools.product((True, False), repeat=4):
            total = expected[tuple(v if keep else None for v, keep in zip(whole, kept))]
            total[0] += spend
            total[1] += 1
    found = {tuple(r)[:4]: [r.spend, r.rows] for r in drill_down.spend_cube(spark.createDataFrame(spend_rows, SPEND)).collect()}
    assert found == expected


@pytest.mark.parametrize("days", [0, 30, 400])
def test_summaries_answer_for_any_range(spark, spend_rows, days):
    start, end = spend_rows[0][1], spend_rows[0][1] + dt.timedelta(days=days)
    start = DAY if days == 400 else start
    summaries = drill_down.daily_summaries(spark.createDataFrame(spend_rows, SPEND))
    by_category = defaultdict(list)
    for r in spend_rows:
        if start <= r[1] <= end:
            by_category[r[3]].append(r)
    found = {r.category: r for r in drill_down.spend_between(summaries, start, end).collect()}
    assert set(found) == set(by_category)
    for category, rows in by_category.items():
        r, values = found[category], sorted(float(x[6]) for x in rows)
        assert r.rows == len(rows) and abs(r.merchants - len({x[4] for x in rows})) <= 0.05 * len({x[4] for x in rows})
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert bisect_left(values, value) / len(values) <= q + 0.01 and bisect_right(values, value) / len(values) >= q - 0.01


# --------------------------------------------------------------------------- names

def errors_between(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


# --------------------------------------------------------------------------- series

def test_monthly_series_are_dense(spark):
    ledger = [(1, dt.date(2023, 11, 3), 5, "x"), (1, dt.date(2024, 2, 1), -9, "x"), (2, dt.date(2024, 1, 1), -1, "x")]
    spend = [(1, dt.date(2023, 12, 3), "", "C", "", "", Decimal(4)), (1, dt.date(2023, 12, 9), "", "C", "", "", Decimal("0.5"))]
    found = series.monthly_series(spark.createDataFrame([(*r[:2], Decimal(r[2]), r[3]) for r in ledger], LEDGER), spark.createDataFrame(spend, SPEND))
    assert rows_of(found) == [(1, "C", dt.date(2023, 11, 1), [Decimal(0), Decimal("4.5"), Decimal(0), Decimal(0)])]


def plain_cut(values: list[float]) -> list[int]:
    """The best of all ways to cut a series."""
    n, x = len(values), np.array(values)
    penalty = 3 * np.log(n) * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0
    near, best = 1e-9 * (x ** 2).sum(), None
    for count in range(n // 3):
        for cut in itertools.combinations(range(3, n - 2), count):
            edges = [0, *cut, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * count
                if best is None or cost < best[0] - near:
                    best = cost, list(cut)
    return best[1] if best else []


def test_levels_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 6, 7, 12, 15):
        values = np.round(rng.normal(0, 1, (25, n)) + 8 * (np.arange(n) >= rng.integers(0, n, (25, 1))) * rng.integers(0, 2, (25, 1)), 2)
        values[0], values[1] = 7, np.arange(n) >= n // 2
        assert series.level_starts(values) == [plain_cut(v) for v in values.tolist()]


SERIES = "account_id long, category string, first_month date, spend array<decimal(38,2)>"


def test_change_points_name_the_month_and_the_levels(spark):
    rows = [(1, "C", dt.date(2023, 11, 1), [Decimal(v) for v in (10, 10, 11, 50, 50, 51)]), (1, "D", DAY, [Decimal(1)]), (2, "C", DAY, [Decimal(5)] * 9)]
    found = series.spend_change_points(spark.createDataFrame(rows, SERIES)).collect()
    assert [(r.account_id, r.category, r.month, round(r.level_before, 6), round(r.level_after, 6)) for r in found] == [
        (1, "C", "2024-02", round(31 / 3, 6), round(151 / 3, 6))]


def test_forecasts_are_medians_of_the_year_before(spark):
    rnd = random.Random(7)
    rows = [(k, "C", dt.date(2023, 11, 1), [Decimal(rnd.randint(0, 900)) for _ in range(n)]) for k, n in enumerate((1, 3, 4, 5, 15, 16, 30))]
    expected = []
    for account, category, _, spend in rows:
        n, values = len(spend), [float(v) for v in spend]
        month = [f"{2023 + (10 + k) // 12}-{(10 + k) % 12 + 1:02d}" for k in range(n + 3)]
        before = float(np.median(values[:-3][-12:])) if n > 3 else None
        error = None if n <= 3 else round(sum(abs(v - before) for v in values[-3:]) / 3, 6)
        expected += [(account, category, month[k], False, None, float(np.median(values[-12:])), error) for k in range(n, n + 3)]
        expected += [(account, category, month[k], True, spend[k], before, error) for k in range(n - 3, n) if n > 3]
    found = series.spend_forecast(spark.createDataFrame(rows, SERIES)).withColumn("mean_error", F.round("mean_error", 6))
    assert rows_of(found) == sorted(expected, key=str)


# --------------------------------------------------------------------------- exports and rules

def test_export_quality_of_a_small_export(spark):
    lines = [line(1, 1, 7, "01/01/2024", "a", wd="10", bal="90"), line(1, 1, 7, "01/01/2024", "a", wd="10", bal="90"),
             line(1, 2, 7, "32/01/2024", "a", wd="10.00", bal="80"),       # no such date; balance follows
             line(1, 3, 7, "03/01/2025", "a", dep="5 Cr", bal="85"),       # outside the period; unread; so the balance breaks
             line(1, 6, 7, "04/01/2024", "a", dep="1", bal="1"),           # lines 4 and 5 are missing
             line(1, 7, 7, "05/01/2024", "a", dep="NA", bal="(5)"),        # a missing-value token is no amount, (5) is unread
             line(1, 8, 7, "05/01/2024", "a", dep="1", bal="7"), line(1, 9, 7, "05/01/2024", "a", dep="1", bal=" ")]
    files = spark.createDataFrame([export(1, 7), export(2, 8, ["Date"])], FILE_SCHEMA)
    checked = export_quality.checked_lines(spark.createDataFrame(lines, LINE_SCHEMA))
    assert rows_of(export_quality.export_quality_report(checked, files)) == [
        (1, 7, True, 7, 2, 1, 1, 2, 1), (2, 8, False, 0, 0, 0, 0, 0, 0)]


def test_rule_changes_move_rows_and_money(spark):
    rules = [(c, [k]) for _, c, k in TEST_RULES]
    ledger = spark.createDataFrame([(1, DAY, Decimal(-5), "UPI-RENTAL CARS-x"), (2, DAY, Decimal(7), "RENTAL REFUND"), (2, DAY, Decimal(-1), "PETROL"),
                                    (2, DAY, Decimal(-3), "RENTAL")], LEDGER)
    edited = rule_review.with_first_suggestion(
        spark.createDataFrame([("CARS", "Travel", 3, 1), ("RENTAL", "Travel", 3, 0), ("ZOO", "Fun", 3, 0)], "word string, category string, gained long, lost long"), rules)
    assert edited[0] == ("Travel", ["RENTAL"]) and edited[1:] == rules
    assert rows_of(rule_review.rule_change_impact(ledger, rules, edited)) == [("Rent", "Travel", 3, 2, Decimal(7), Decimal(8))]
    assert rows_of(rule_review.rule_change_impact(ledger, edited, rules)) == [("Travel", "Rent", 3, 2, Decimal(7), Decimal(8))]
    assert rule_review.rule_change_impact(ledger, rules, rules).count() == 0
