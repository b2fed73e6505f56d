"""Refund matching against a plain search, on made-up ledgers."""

import datetime as dt
import random
from decimal import Decimal

from passbook.functions import merchant, payment_type
from passbook.operators.refunds import refund_matching
from passbook.plans.workspace import Workspace

LEDGER = "account_id bigint, file_id bigint, line_no int, date date, narration string, amount decimal(19,2)"
REFUND = "UPI-{}-x@bank-1-Refund/Reversal"


def searched(ledger):
    """Every refund in turn looks through all purchases left."""
    rows = sorted(ledger.select("account_id", "file_id", "line_no", "date", "amount", merchant("narration").alias("merchant"),
                                payment_type("narration").alias("type")).collect(),
                  key=lambda r: (r.date, r.file_id, r.line_no))
    taken, out = set(), set()
    for r in rows:
        if r.type != "REFUND" or r.amount <= 0:
            continue
        found = [p for p in rows if p.account_id == r.account_id and p.merchant == r.merchant != "Other" and p.amount < 0
                 and 2 <= (r.date - p.date).days <= 6 and -p.amount >= r.amount and (p.file_id, p.line_no) not in taken]
        best = min(found, key=lambda p: (-p.amount, -p.date.toordinal(), -p.file_id, -p.line_no), default=None)
        if best:
            taken.add((best.file_id, best.line_no))
        out.add((r.account_id, r.file_id, r.line_no, r.date, r.merchant, r.amount,
                 *((best.file_id, best.line_no, best.date, -best.amount) if best else (None,) * 4)))
    return out


def test_refunds_of_busy_and_quiet_accounts(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(900):  # account 1 has refunds nearly every day, account 2 few
        account, shop = rnd.choice([1, 1, 1, 2]), rnd.choice(["Shopnest", "Shopnest", "Forkfleet"])
        refund = rnd.random() < (0.3 if account == 1 else 0.05)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(120))
        amount = Decimal(rnd.choice([100, 100, 250, 400, 999])) * (1 if refund else -1)
        rows.append((account, k % 4, k, day, REFUND.format(shop) if refund else f"UPI-{shop}-x@bank-1", amount))
    rows.append((3, 9, 1, dt.date(2024, 1, 9), REFUND.format("Shopnest"), Decimal(5)))
    ledger = spark.createDataFrame(rows, LEDGER)
    found = refund_matching(ledger).collect()
    assert {tuple(r) for r in found} == searched(ledger) and len(found) == len({(r.file_id, r.line_no) for r in found})
    assert sum(r.purchase_date is None for r in found) > 1 < sum(r.purchase_date is not None for r in found)
    assert refund_matching(ledger.limit(0)).count() == 0


def test_refunds_of_landed_statements(spark, odd_dir):
    ledger = Workspace(spark, odd_dir).ledger
    assert {tuple(r) for r in refund_matching(ledger).collect()} == searched(ledger)
