"""Ingest, header validation, quarantine and cross-export de-duplication on
small landed tables built here. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from passbook.plans import jobs

from helpers import BANK_HEADER, CLEAN_HEADER, export, line, write_tables

BOM = "﻿"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    files = [
        export(11, 2),
        export(12, 2),
        export(13, 3, [BOM + "Date", "Narration", "Value Dt", "Chq./Ref.No.", "Withdrawal Amt.",
                       "Deposit Amt.", "Closing Balance", "Txn Type"]),
        export(14, 3, CLEAN_HEADER),
        export(15, 3, ["Date", "Narration", "Chq./Ref.No.", "Withdrawal Amt.", "Closing Balance"]),
        export(16, 3, ["DATE", "Narration ", "Chq./Ref.No.", "Value Dt", "Withdrawal Amt.",
                       "Deposit Amt.", "Closing Balance"]),
        export(17, 3, None),
        export(18, 3, [BOM + BOM + "Date"] + BANK_HEADER[1:]),
    ]
    files[6] = (17, 3, "stmt_17.csv", dt.date(2024, 1, 1), dt.date(2024, 1, 31),
                dt.datetime(2024, 2, 1), None)
    lines = [
        # export 11: two identical purchases on one day, and a one-off
        line(11, 1, 2, "02/01/2024", "UPI-MEALDASH-f@x-A-1-UPI", wd="100.00"),
        line(11, 2, 2, "02/01/2024", "UPI-MEALDASH-f@x-A-1-UPI", wd="100.00"),
        line(11, 3, 2, "03/01/2024", "UPI-FORKFLEET-f@x-A-2-UPI", wd="250.00"),
        line(11, 3, 2, "03/01/2024", "UPI-FORKFLEET-f@x-A-2-UPI", wd="250.00"),  # delivered twice
        line(11, 4, 2, "31/02/2024", "UPI-FORKFLEET-f@x-A-3-UPI", wd="9.00"),    # impossible date
        # export 12 overlaps 11: the pair once, the one-off twice
        line(12, 1, 2, "02/01/2024", "UPI-MEALDASH-f@x-A-1-UPI", wd="100.00"),
        line(12, 2, 2, "03/01/2024", "UPI-FORKFLEET-f@x-A-2-UPI", wd="250.00"),
        line(12, 3, 2, "03/01/2024", "UPI-FORKFLEET-f@x-A-2-UPI", wd="250.00"),
        line(12, 4, 2, "NA", "UPI-X-f@x-A-4-UPI", wd="1.00"),
        # accepted exports of account 3
        line(13, 1, 3, "05/01/2024", "  NA", dep="1,00,000.00"),
        line(14, 1, 3, "5/1/2024", "NA", dep="5", ref="0002"),
        line(18, 1, 3, "06/01/2024", "X", dep="1"),
        # rejected and unknown exports
        line(15, 1, 3, "05/01/2024", "Y", wd="1"),
        line(16, 1, 3, "05/01/2024", "Y", wd="1"),
        line(17, 1, 3, "05/01/2024", "Y", wd="1"),
        line(99, 1, 3, "05/01/2024", "Z", wd="1"),
    ]
    return write_tables(spark, root, lines, files)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_header_validation(spark, landed):
    got = {r.file_id: (r.accepted, r.missing) for r in jobs.header_validation(spark, landed).collect()}
    assert got[11] == (True, [])
    assert got[13] == (True, [])
    assert got[14] == (True, [])
    assert got[15] == (False, ["deposit", "value_date"])
    assert got[16] == (False, ["date", "narration"])
    assert got[17] == (False, sorted(["date", "narration", "ref_no", "value_date", "withdrawal",
                                      "deposit", "closing_balance"]))
    assert got[18] == (False, ["date"])  # only one byte-order mark is removed


def test_quarantine_and_audit_account_for_every_line(spark, landed):
    q = jobs.file_quarantine(spark, landed)
    assert rows(q, "file_id", "reason") == [
        (15, "missing columns: deposit, value_date"),
        (16, "missing columns: date, narration"),
        (17, "missing columns: closing_balance, date, deposit, narration, ref_no, value_date, "
             "withdrawal"),
        (18, "missing columns: date"),
        (99, "unknown file"),
    ]
    audit = {r.file_id: (r.dropped, r.kept) for r in jobs.load_audit(spark, landed).collect()}
    assert audit == {11: (1, 3), 12: (1, 3), 13: (0, 1), 14: (0, 1)}
    ingested = jobs.statement_ingest(spark, landed)
    distinct_lines = 15  # 16 landed rows, one delivered twice
    dropped = sum(d for d, _ in audit.values())
    assert ingested.count() + q.count() + dropped == distinct_lines


def test_ingest_values(spark, landed):
    got = {(r.file_id, r.line_no): r for r in jobs.statement_ingest(spark, landed).collect()}
    r = got[(13, 1)]
    # a padded token is not a missing-value token: it is kept, then stripped
    assert (r.narration, r.deposit, r.amount, r.direction, r.month) == (
        "NA", Decimal("100000.00"), Decimal("100000.00"), "credit", "2024-01")
    r = got[(14, 1)]
    assert (r.narration, r.ref_no, r.date, r.amount) == (
        "", "0002", dt.date(2024, 1, 5), Decimal("5.00"))
    assert got[(11, 1)].direction == "debit"


def test_ledger_keeps_the_file_holding_a_transaction_most_often(spark, landed):
    ledger = jobs.ledger_dedup(spark, landed)
    got = rows(ledger.where("account_id = 2"), "file_id", "line_no")
    # the pair stays in export 11 (2 > 1); the one-off comes from export 12 (2 > 1)
    assert got == [(11, 1), (11, 2), (12, 2), (12, 3)]
    dups = jobs.duplicate_lines(spark, landed)
    assert rows(dups, "file_id", "first_line", "copies") == [(11, 1, 2), (12, 2, 2)]
