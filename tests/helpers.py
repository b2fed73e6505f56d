"""Builders for small landed tables used by the tests.

Every narration, name and number here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

LINE_SCHEMA = (
    "file_id bigint, line_no int, account_id bigint, txn_date string, narration string, "
    "ref_no string, value_dt string, withdrawal_amt string, deposit_amt string, "
    "closing_balance string, received_at timestamp"
)
FILE_SCHEMA = (
    "file_id bigint, account_id bigint, file_name string, period_start date, period_end date, "
    "uploaded_at timestamp, header array<string>"
)
RULE_SCHEMA = "rule_no int, category string, keyword string"

BANK_HEADER = ["Date", "Narration", "Chq./Ref.No.", "Value Dt", "Withdrawal Amt.",
               "Deposit Amt.", "Closing Balance"]
CLEAN_HEADER = ["date", "narration", "ref_no", "value_date", "withdrawal", "deposit",
                "closing_balance"]

# A made-up keyword rule set in the shape of the production rule table.
TEST_RULES = [
    (1, "Income", "SALARY"), (1, "Income", "NEFT CR"), (1, "Income", "INT.PD"),
    (2, "Rent", "RENT"),
    (3, "Loan EMI", " EMI"), (3, "Loan EMI", "HOMELOAN EMI"),
    (4, "Investments", "MF SIP"),
    (8, "Food Delivery", "MEALDASH"), (8, "Food Delivery", "FORKFLEET"),
    (12, "Fuel", "PETROL"),
    (13, "Shopping", "SHOPNEST"),
    (7, "Subscriptions", "REELBOX"),
    (18, "ATM Withdrawal", "NWD-"),
    (20, "Cheque Payment", "CHQ PAID"),
    (21, "Transfer", "UPI-"),
]

T0 = dt.datetime(2024, 4, 1, 10, 0, 0)


def line(file_id, line_no, account_id, date, narration, wd=None, dep=None, bal=None,
         value=None, ref="R", received=T0):
    return (file_id, line_no, account_id, date, narration, ref, value if value is not None else date,
            wd, dep, bal, received)


def export(file_id, account_id, header=None):
    return (file_id, account_id, f"stmt_{file_id}.csv", dt.date(2024, 1, 1), dt.date(2024, 3, 31),
            T0, BANK_HEADER if header is None else header)


def write_tables(spark, root, lines, files, rules=TEST_RULES, accounts=None, labels=None):
    """Write landed tables under ``root`` in the layout the jobs read."""
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{root}/statement_lines.parquet")
    spark.createDataFrame(files, FILE_SCHEMA).write.parquet(f"{root}/statement_files.parquet")
    spark.createDataFrame(rules, RULE_SCHEMA).write.parquet(f"{root}/category_rules.parquet")
    spark.createDataFrame(
        accounts or [], "account_id bigint, holder_name string, account_type string, "
        "branch_ifsc string, branch_city string, opened_on date, opening_balance decimal(18,2)"
    ).write.parquet(f"{root}/accounts.parquet")
    spark.createDataFrame(
        labels or [], "label_id bigint, file_id bigint, line_no int, category string, "
        "labelled_at timestamp, source string"
    ).write.parquet(f"{root}/category_labels.parquet")
    return root
