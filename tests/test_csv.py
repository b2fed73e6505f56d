"""Statement CSV reading, header checks, and the bank-layout round trip.
The statement rows are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from passbook.operators import sequence
from passbook.sources.csv import (
    load_transactions, read_statement_csv, standardize_columns, write_statement_csv,
)
from passbook.plans.workspace import Workspace

HEADER = "Date,Narration,Chq./Ref.No.,Value Dt,Withdrawal Amt.,Deposit Amt.,Closing Balance"


def write(path, text, bom=False):
    path.write_bytes((("﻿" if bom else "") + text).encode("utf-8"))
    return str(path)


def test_reads_bom_quotes_and_na_tokens(spark, tmp_path):
    f = write(tmp_path / "s.csv", HEADER + "\n"
              '05/01/2024,"a ""q"", b",0002,05/01/2024,"1,23,456.78",,"45,000.00"\n'
              "06/01/2024,NA,R1,junk,1e3,,\n"
              "31/02/2024,X,R2,31/02/2024,5,,\n", bom=True)
    rows = load_transactions(spark, f, account_id=7).orderBy("line_no").collect()
    assert len(rows) == 2
    assert (rows[0].narration, rows[0].ref_no, rows[0].withdrawal, rows[0].closing_balance) == (
        'a "q", b', "0002", Decimal("123456.78"), Decimal("45000.00"))
    assert (rows[1].narration, rows[1].value_date, rows[1].withdrawal) == ("", None, Decimal("1000.00"))
    assert rows[0].account_id == 7 and rows[0].line_no == 1


def test_missing_columns_raise_with_clean_names(spark, tmp_path):
    f = write(tmp_path / "m.csv", "Date,Narration,Chq./Ref.No.,Withdrawal Amt.,Closing Balance\n"
              "05/01/2024,X,R,1,2\n")
    with pytest.raises(ValueError, match="deposit, value_date"):
        standardize_columns(read_statement_csv(spark, f))


def test_clean_and_extra_headers_are_accepted(spark, tmp_path):
    f = write(tmp_path / "c.csv", "narration,date,Txn Type,ref_no,value_date,withdrawal,deposit,"
              "closing_balance\nX,05/01/2024,DR,R,05/01/2024,1,,2\n")
    rows = load_transactions(spark, f).collect()
    assert rows[0].date == dt.date(2024, 1, 5) and rows[0].narration == "X"


def test_files_with_different_column_order_are_an_error(spark, tmp_path):
    d = tmp_path / "two"
    d.mkdir()
    write(d / "a.csv", HEADER + "\n05/01/2024,X,R,05/01/2024,1,,2\n")
    write(d / "b.csv", "Narration,Date,Chq./Ref.No.,Value Dt,Withdrawal Amt.,Deposit Amt.,"
          "Closing Balance\nY,06/01/2024,R,06/01/2024,1,,2\n")
    with pytest.raises(Exception):
        load_transactions(spark, str(d)).collect()


def test_bank_layout_round_trip(spark, odd_dir, tmp_path):
    ledger = Workspace(spark, odd_dir).ledger
    out = str(tmp_path / "export")
    write_statement_csv(ledger, out)
    back = load_transactions(spark, f"{out}/*/*.csv", multi_line=True)
    cols = ["date", "month", "narration", "ref_no", "withdrawal", "deposit", "amount",
            "direction", "closing_balance", "value_date"]
    want = Counter(tuple(r) for r in ledger.select(*cols).collect())
    got = Counter(tuple(r) for r in back.select(*cols).collect())
    assert got == want


def test_exported_statements_read_back_to_the_same_ledger(spark, tmp_path):
    f = write(tmp_path / "s.csv", HEADER + "\n"
              '05/01/2024," NA ","x ""y"", z",,10,,0\n'
              '05/01/2024,"two\nlines été",-,06/01/2024,,"1,000.5",7\n')
    ledger = load_transactions(spark, f, account_id=7, multi_line=True)
    write_statement_csv(ledger, str(tmp_path / "out"))
    back = load_transactions(spark, str(tmp_path / "out" / "account_id=7"), account_id=7, multi_line=True)
    same = [c for c in ledger.columns if c != "file_id"]
    assert ledger.count() == 2
    assert Counter(back.select(same).collect()) == Counter(ledger.select(same).collect())


def test_a_large_file_is_numbered_in_ranges(spark, tmp_path):
    f = write(tmp_path / "l.csv", HEADER + "\n" + "".join(f"05/01/2024,N{k},R,05/01/2024,1,,2\n" for k in range(1, 2_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        ledger = load_transactions(spark, f)
        assert read_statement_csv(spark, f).rdd.getNumPartitions() > 4
        assert {(r.line_no, r.narration) for r in ledger.collect()} == {(k, f"N{k}") for k in range(1, 2_001)}
        numbering = ledger._jdf.queryExecution().optimizedPlan().toString().split("row_number() windowspecdefinition(")[1]
        assert "_range" in numbering.split(" ASC")[0]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_positions_come_with_their_rows(spark):
    """So the export needs no join to number its rows. The row is made up."""
    ledger = spark.sql("SELECT 1L account_id, 2L file_id, 3 line_no, DATE'2024-01-01' date, '2024-01' month, 'TEA' narration, 5BD amount, 'credit' direction")
    assert [(r.narration, r.position) for r in sequence.positions(ledger).collect()] == [("TEA", 1)]
