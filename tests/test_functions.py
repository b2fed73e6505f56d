"""Column expressions: narration reading, parsing and text cleaning."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from passbook.functions import (
    category, clean_text, merchant, null_if_na, parse_day_first_date, parse_money,
    payment_type, strip_ws, title_case,
)
from passbook.operators.enrich import load_rules

from helpers import RULE_SCHEMA, TEST_RULES


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


# Narration shapes of the bank formats, with the merchant each should give.
# The names are made up.
MERCHANTS = [
    ("NEFT CR-HDFCN1000000000001-ACME LTD-SALARY-JAN24", "Other"),
    ("UPI-ASHA RAO-asha@oksbi-SBIN0000001-200000000002-Rent Split", "Asha Rao"),
    ("ACH D-HDFC LTD-HOMELOAN EMI-M1001", "Hdfc Ltd"),
    ("ECOM PUR/400123XXXXXX1111/SHOPNEST PRIME", "Other"),
    ("POS 400123XXXXXX1111 HP PETROL PUMP SEC-15 NEW DELHI", "Hp Petrol Pump Sec-15"),
    ("UPI-HP PETROL PUMP SEC-15-pump@icici-ICIC0000001-200000000013-UPI", "Hp Petrol Pump Sec"),
    ("POS 400123XXXXXX1111 MYNTRA MUMBAI", "Myntra"),
    ("POS 400123XXXXXX1111 PVR CINEMAS PUNE", "Other"),
    ("NWD-400123XXXXXX1111-SBIN0000001-ATM CASH WDL", "ATM Withdrawal"),
    ("MIN BAL CHARGES+GST", "Other"),
    ("CHQ PAID-100001-SOCIETY MAINTENANCE", "Society Maintenance"),
    ("UPI-MCDONALD'S 24X7-food@ybl-YESB0000001-200000000026-UPI", "Mcdonald'S 24X7"),
    ("upi-forkfleet-food@ybl-yesb0000001-200000000027-upi", "Other"),
    ("CHQ PAID", "Cheque Payment"),
    ("ACH D-", ""),
    ("", "Other"),
    (None, "Other"),
    ("  UPI-MEALDASH-food@icici-ICIC0000001-200000000004-UPI \t", "Mealdash"),
    ("POS 4001XX  BIG  BAZAAR   GURGAON", "Big  Bazaar"),
]


def test_merchant_by_payment_format(spark):
    got = _one(spark, [n for n, _ in MERCHANTS], merchant)
    assert got == [m for _, m in MERCHANTS]


@pytest.mark.parametrize("text,expected", [
    ("MCDONALD'S 24X7", "Mcdonald'S 24X7"),
    ("hp petrol pump sec-15", "Hp Petrol Pump Sec-15"),
    ("o'neil-x", "O'Neil-X"),
    ("a  b\tc", "A  B\tC"),
    ("ÉCOLE ñandu", "École Ñandu"),
    ("", ""),
])
def test_title_case(spark, text, expected):
    assert _one(spark, [text], title_case) == [expected]


def test_money_parsing(spark):
    values = ["1,23,456.78", "1e3", "(5)", "5 Cr", "abc", "-5", " 1,234.50 ", "", None,
              "0.005", "+7", ".5", "99999999999999999.99", "₹100", "1_000", "NaN"]
    expected = ["123456.78", "1000.00", "0.00", "0.00", "0.00", "-5.00", "1234.50", "0.00",
                "0.00", "0.01", "7.00", "0.50", "0.00", "0.00", "0.00", "0.00"]
    assert _one(spark, values, parse_money) == [Decimal(x) for x in expected]


def test_day_first_dates(spark):
    values = ["05/03/2024", "5/3/2024", " 05/03/2024\t", "31/02/2023", "29/02/2024",
              "00/00/0000", "2024-03-05", "05/03/24", "junk", "", None, "1/1/0000", "05/13/2024"]
    expected = [dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), None,
                dt.date(2024, 2, 29), None, None, None, None, None, None, None, None]
    assert _one(spark, values, parse_day_first_date) == expected


def test_missing_value_tokens_and_strip(spark):
    values = ["NA", "N/A", "null", "None", "nan", "#N/A", "<NA>", "", " NA", "na", "x"]
    assert _one(spark, values, null_if_na) == [None] * 8 + [" NA", "na", "x"]
    assert _one(spark, ["  a b \t\n", None, "　x "], clean_text) == ["a b", "", "x"]
    assert _one(spark, ["0002 "], strip_ws) == ["0002"]


def test_payment_types(spark):
    values = ["UPI-SHOPNEST-shop@apl-AIRP0000001-200000000024-Refund/Reversal",
              "UPI-X-y@z-A-1-UPI", "POS 4001 X MUMBAI", "ECOM PUR/4001/REELBOX",
              "NEFT CR-X-Y", "ACH D-X-Y", "NWD-1-2-ATM CASH WDL", "CHQ PAID-1-X",
              "INT.PD:01/01/2024 TO 31/03/2024", "SMS ALERT CHARGES+GST", "CASH DEP", None]
    assert _one(spark, values, payment_type) == [
        "REFUND", "UPI", "POS", "ECOM", "NEFT", "ACH", "ATM", "CHEQUE", "INTEREST", "CHARGE",
        "OTHER", "OTHER"]


def test_category_rules_first_match_wins(spark):
    rules = load_rules(spark.createDataFrame(TEST_RULES + TEST_RULES[:2], RULE_SCHEMA))
    values = ["NEFT CR-X-ACME-SALARY", "UPI-ASHA-a@b-C-1-Rent Split", "UPI-TORRENT-x",
              "upi-forkfleet-food", "ACH D-HDFC-HOMELOAN EMI-1", "UPI-TEA STALL-t@x-A-1-UPI",
              "CHQ PAID-1-GARDEN CREW SALARY", "", "SOMETHING ELSE", None, "NWD-1"]
    got = _one(spark, values, lambda c: category(c, rules))
    assert got == ["Income", "Rent", "Rent", "Food Delivery", "Loan EMI", "Transfer", "Income",
                   "Uncategorized", "Uncategorized", "Uncategorized", "ATM Withdrawal"]


def test_rules_load_in_order_and_dedupe(spark):
    rules = load_rules(spark.createDataFrame(TEST_RULES + TEST_RULES[:3], RULE_SCHEMA))
    assert rules[0] == ("Income", ["INT.PD", "NEFT CR", "SALARY"])
    assert [c for c, _ in rules][:3] == ["Income", "Rent", "Loan EMI"]


def test_category_in_agrees_with_category(spark):
    rules = load_rules(spark.createDataFrame(TEST_RULES, RULE_SCHEMA))
    from passbook.functions import category_in
    values = ["NEFT CR-X", "UPI-A-RENT", "", None, "NOTHING", "UPI-SALARY-X", "CHQ PAID-1-SALARY",
              "NWD-1", "upi-forkfleet"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for names in (["Income"], ["Rent", "Transfer"], ["Uncategorized"], ["Uncategorized", "Fuel"], []):
        got = df.select(category("s", rules).isin(*names) if names else F.lit(False),
                        category_in("s", rules, names)).collect()
        assert all(a == b for a, b in got), names
