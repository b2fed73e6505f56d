"""Analytics on a golden one-account statement, and brute-force checks of the
ordered and graph operators on the odd-rows data set.

The golden statement is made up for the tests; expected figures are worked
out by hand from the statement.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from passbook.operators import labels, sequence
from passbook.plans import jobs
from passbook.plans.workspace import Workspace

from helpers import export, write_tables

A = 1
GOLDEN = [
    ("05/01/2024", "UPI-ASHA RAO-asha@oksbi-SBIN0000001-200000000002-Rent JAN24", "15,000.00", None, "45,000.00"),
    ("01/01/2024", "NEFT CR-HDFCN1000000000001-ACME LTD-SALARY-JAN24", None, "50,000.00", "60,000.00"),
    ("06/01/2024", "UPI-MEALDASH-food@icici-ICIC0000001-200000000003-UPI", "100.00", None, "44900.00"),
    ("07/01/2024", "  UPI-MEALDASH-food@icici-ICIC0000001-200000000004-UPI ", " 100.00 ", None, "44800.00"),
    ("08/01/2024", "UPI-MEALDASH-food@icici-ICIC0000001-200000000005-UPI", "100.00", None, "44700.00"),
    ("10/01/2024", "POS 400123XXXXXX1111 HP PETROL PUMP SEC-15 NEW DELHI", "500.00", None, "44200.00"),
    ("20/01/2024", "CHQ PAID-100001-GARDEN CREW SALARY", "3000.00", None, "41200.00"),
    ("03/02/2024", "UPI-MEALDASH-food@icici-ICIC0000001-200000000008-UPI", "100.00", None, "41100.00"),
    ("04/02/2024", "UPI-MEALDASH-food@icici-ICIC0000001-200000000009-UPI", "100.00", None, "41000.00"),
    ("05/02/2024", "UPI-FORKFLEET-food@ybl-YESB0000001-200000000010-UPI", "700.00", None, "40300.00"),
    ("08/02/2024", "ECOM PUR/400123XXXXXX1111/REELBOX.COM", "649.00", None, "39651.00"),
    ("10/02/2024", "UPI-HP PETROL PUMP SEC-15-pump@icici-ICIC0000001-200000000012-UPI", "500.00", None, "39151.00"),
    ("31/02/2024", "UPI-MEALDASH-food@icici-ICIC0000001-200000000013-UPI", "999.00", None, None),
    ("05/03/2024", "UPI-SHOPNEST-shop@apl-AIRP0000001-200000000014-Refund/Reversal", None, "250.00", "39401.00"),
    ("06/03/2024", None, "abc", None, None),
]
# a second account whose bank printed one wrong balance
SECOND = [
    ("01/01/2024", "UPI-A-x@y-B-1-UPI", "10.00", None, "90.00"),
    ("02/01/2024", "UPI-A-x@y-B-2-UPI", "10.00", None, ""),
    ("03/01/2024", "UPI-A-x@y-B-3-UPI", "10.00", None, "75.00"),
    ("04/01/2024", "UPI-A-x@y-B-4-UPI", "10.00", None, "65.00"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    t = dt.datetime(2024, 4, 1)
    lines = [(1, i + 1, A, d, n, f"R{i:02d}", d, w, dep, b, t) for i, (d, n, w, dep, b) in enumerate(GOLDEN)]
    lines += [(2, i + 1, 2, d, n, "R", d, w, dep, b, t) for i, (d, n, w, dep, b) in enumerate(SECOND)]
    accounts = [(A, "X", "SAVINGS", "I", None, dt.date(2020, 1, 1), Decimal("10000.00")),
                (2, "Y", "SAVINGS", "I", None, dt.date(2020, 1, 1), Decimal("100.00"))]
    return write_tables(spark, root, lines, [export(1, A), export(2, 2)], accounts=accounts)


def one_account(df):
    return df.where(F.col("account_id") == A)


def test_summary(spark, golden):
    r = one_account(jobs.account_summary(spark, golden)).first()
    assert (r.months_covered, r.transaction_count) == (3, 14)
    assert (r.total_income, r.total_spend, r.net_savings) == (
        Decimal("50250.00"), Decimal("20849.00"), Decimal("29401.00"))
    assert r.savings_rate_pct == pytest.approx(58.509453, abs=1e-6)
    assert r.avg_monthly_spend == pytest.approx(6949.666667, abs=1e-6)


def test_monthly_and_category_figures(spark, golden):
    long = {(r.month, r.category): r.spend for r in
            one_account(jobs.monthly_category_spend_long(spark, golden)).collect()}
    assert long == {("2024-01", "Food Delivery"): Decimal("300.00"), ("2024-01", "Fuel"): Decimal("500.00"),
                    ("2024-01", "Rent"): Decimal("15000.00"), ("2024-02", "Food Delivery"): Decimal("900.00"),
                    ("2024-02", "Fuel"): Decimal("500.00"), ("2024-02", "Subscriptions"): Decimal("649.00")}
    totals = [(r.category, r.spend, r.rank) for r in
              one_account(jobs.category_totals(spark, golden)).orderBy("rank").collect()]
    assert totals == [("Rent", Decimal("15000.00"), 1), ("Food Delivery", Decimal("1200.00"), 2),
                      ("Fuel", Decimal("1000.00"), 3), ("Subscriptions", Decimal("649.00"), 4)]
    counts = {r.category: r.rows for r in one_account(jobs.category_counts(spark, golden)).collect()}
    assert counts == {"Food Delivery": 6, "Fuel": 2, "Income": 2, "Rent": 1, "Shopping": 1,
                      "Subscriptions": 1, "Uncategorized": 1}
    income = {r.month: r.income for r in one_account(jobs.monthly_income(spark, golden)).collect()}
    assert income == {"2024-01": Decimal("50000.00"), "2024-03": Decimal("250.00")}
    net = {r.month: r.net_savings for r in one_account(jobs.monthly_net_savings(spark, golden)).collect()}
    assert net == {"2024-01": Decimal("34200.00"), "2024-02": None}
    shares = one_account(jobs.category_share_by_month(spark, golden)).groupBy("month").agg(
        F.sum("share_pct").alias("s")).collect()
    assert all(r.s == pytest.approx(100.0) for r in shares)


def test_merchants_and_outliers(spark, golden):
    top = [(r.rank, r.merchant, r.total_spent, r.transactions) for r in
           one_account(jobs.top_merchants(spark, golden)).orderBy("rank").collect()]
    assert top == [(1, "Asha Rao", Decimal("15000.00"), 1), (2, "Forkfleet", Decimal("700.00"), 1),
                   (3, "Other", Decimal("649.00"), 1), (4, "Hp Petrol Pump Sec", Decimal("500.00"), 1),
                   (5, "Hp Petrol Pump Sec-15", Decimal("500.00"), 1), (6, "Mealdash", Decimal("500.00"), 5)]
    out = one_account(jobs.detect_outliers(spark, golden)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.date, r.merchant, r.spend) == (dt.date(2024, 2, 5), "Forkfleet", Decimal("700.00"))
    assert (r.cat_mean, r.cat_std, r.z_score) == pytest.approx((200.0, 244.948974, 2.041241), abs=1e-6)
    fmt = one_account(jobs.top_outliers_formatted(spark, golden)).first()
    assert (fmt.date, fmt.spend, fmt.z_score) == ("2024-02-05", "700", "2.04")


def test_rows_without_a_rule_and_first_rows(spark, golden):
    """Only the undescribed row of 6 March matches no rule."""
    rows = [(r.rank, r.date, r.narration, r.amount) for r in one_account(jobs.uncategorized_rows(spark, golden)).collect()]
    assert rows == [(1, dt.date(2024, 3, 6), "", Decimal("0.00"))]
    share = one_account(jobs.uncategorized_share(spark, golden)).first()
    assert (share.uncategorized, share.total, share.share) == (1, 14, pytest.approx(1 / 14))
    first = one_account(jobs.chronological(spark, golden, n=4)).orderBy("rank").collect()
    assert [(r.rank, r.date, r.line_no) for r in first] == [  # line 1 is dated after line 2
        (1, dt.date(2024, 1, 1), 2), (2, dt.date(2024, 1, 5), 1), (3, dt.date(2024, 1, 6), 3), (4, dt.date(2024, 1, 7), 4)]


def test_category_statistics_and_distribution(spark, golden):
    """Food Delivery: five times 100 and once 700, so the mean is 200 and the
    squared deviations are 5 * 10,000 + 250,000 over 5."""
    stats = {r.category: (r.rows, r.cat_mean, r.cat_std) for r in one_account(jobs.category_stats(spark, golden)).collect()}
    assert stats == {"Food Delivery": (6, 200.0, pytest.approx(60_000 ** 0.5)), "Fuel": (2, 500.0, 0.0), "Rent": (1, 15_000.0, None),
                     "Subscriptions": (1, 649.0, None)}
    marked = {r.line_no: (r.spend, r.is_outlier) for r in one_account(jobs.spend_distribution(spark, golden)).collect()}
    assert marked == {k: (Decimal(v), k == 10) for k, v in
                      {1: 15000, 3: 100, 4: 100, 5: 100, 6: 500, 8: 100, 9: 100, 10: 700, 11: 649, 12: 500}.items()}
    recent = {(r.month, r.category, r.spend) for r in one_account(jobs.recent_months(spark, golden, n=1)).collect()}
    assert recent == {("2024-02", "Food Delivery", Decimal(900)), ("2024-02", "Fuel", Decimal(500)), ("2024-02", "Subscriptions", Decimal(649))}


def test_rules_are_judged_by_labels(spark, golden):
    """Of three lines labelled Food Delivery the rules call one Fuel; the one
    labelled Gifts is Rent to them; labels on unknown lines do not count."""
    ws = Workspace(spark, golden)
    resolved = spark.createDataFrame([(1, 3, "Food Delivery"), (1, 4, "Food Delivery"), (1, 6, "Food Delivery"), (1, 1, "Gifts"), (9, 1, "Gifts")],
                                     "file_id long, line_no int, category string")
    found = {r.category: (r.labelled, r.agreed, r.accuracy) for r in labels.rule_accuracy(resolved, ws.dated, ws.rules).collect()}
    assert found == {"Food Delivery": (3, 2, pytest.approx(2 / 3)), "Gifts": (1, 0, 0.0)}


def test_running_balance_matches_printed_balances(spark, golden):
    got = {r.line_no: r.balance for r in one_account(jobs.running_balance(spark, golden)).collect()}
    printed = {i + 1: Decimal(b.replace(",", "")) for i, (d, _, _, _, b) in enumerate(GOLDEN)
               if b and d != "31/02/2024"}
    for line_no, bal in printed.items():
        assert got[line_no] == bal
    assert got[15] == Decimal("39401.00")  # the last row adds 0
    wrong = [(r.account_id, r.line_no, r.reported, r.expected) for r in
             jobs.balance_reconciliation(spark, golden).collect()]
    assert wrong == [(2, 3, Decimal("75.00"), Decimal("70.00"))]


def _brute_force_balances(ledger_rows, opening):
    by_account = {}
    for r in sorted(ledger_rows, key=lambda r: (r.account_id, r.date, r.file_id, r.line_no)):
        by_account.setdefault(r.account_id, []).append(r)
    balance, mismatch = {}, {}
    for acc, rs in by_account.items():
        total = opening.get(acc) or Decimal(0)
        base = None
        for r in rs:
            total += r.amount
            balance[(r.file_id, r.line_no)] = total
            if r.balance_printed:
                expected = total if base is None else base + total
                if r.closing_balance != expected:
                    mismatch[(r.file_id, r.line_no)] = expected
                base = r.closing_balance - total
            if base is None:
                pass
    return balance, mismatch


@pytest.mark.parametrize("chunk_rows", [1, 3, 250_000])
def test_prefix_sums_equal_brute_force(spark, odd_dir, chunk_rows):
    ws = Workspace(spark, odd_dir)
    rows = ws.ledger_rows.select("account_id", "file_id", "line_no", "date", "amount",
                                 "closing_balance", "balance_printed").collect()
    opening = {r.account_id: r.opening_balance for r in ws.tables.accounts.collect()}
    want_balance, want_mismatch = _brute_force_balances(rows, opening)
    got = sequence.running_balance(ws.ledger_rows, ws.tables.accounts, chunk_rows=chunk_rows)
    assert {(r.file_id, r.line_no): r.balance for r in got.collect()} == want_balance
    rec = sequence.balance_reconciliation(ws.ledger_rows, ws.tables.accounts, chunk_rows=chunk_rows)
    assert {(r.file_id, r.line_no): r.expected for r in rec.collect()} == want_mismatch


def _components(merchants):
    def key(m):
        return m.lower().split("-", 1)[0].strip()
    parent = {m: m for m in merchants}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    ms = sorted(merchants)
    for a in ms:
        for b in ms:
            ka, kb = key(a), key(b)
            if ka == kb or kb.startswith(ka + " "):
                parent[find(a)] = find(b)
    groups = {}
    for m in ms:
        groups.setdefault(find(m), []).append(m)
    return {m: min(g) for g in groups.values() for m in g}
