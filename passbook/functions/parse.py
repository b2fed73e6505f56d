"""Lenient parsers for the text fields of bank statement exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from passbook.functions.text import _col, strip_ws

MONEY_TYPE = "decimal(18,2)"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. ASCII digits only.
_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-first date with a one- or two-digit day and month and a four-digit year.
_DAY_FIRST_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def read_money(c: Column | str) -> Column:
    """Statement money text as exact ``decimal(18,2)``, null if it states no
    number of that size."""
    text = strip_ws(F.replace(_col(c), F.lit(","), F.lit("")))
    return F.when(text.rlike(_NUMBER_RE), text.try_cast(MONEY_TYPE))


def parse_money(c: Column | str) -> Column:
    """Statement money text to exact ``decimal(18,2)``.

    Commas are removed (so Western and Indian digit grouping both work), the
    text is stripped, and a plain decimal number is read, rounding half up to
    two places. Null, blank, junk ("(5)", "5 Cr", currency signs) and values
    that do not fit ``decimal(18,2)`` all give 0.
    """
    return F.coalesce(read_money(c), F.lit(0).cast(MONEY_TYPE))


def parse_day_first_date(c: Column | str) -> Column:
    """``D/M/YYYY`` text to a date; anything else (ISO dates, two-digit years,
    impossible days such as 31/02, year 0000, words, blanks) gives null."""
    text = strip_ws(_col(c))
    ok = text.rlike(_DAY_FIRST_RE) & (F.substring_index(text, "/", -1) != "0000")
    return F.when(ok, F.try_to_date(text, "d/M/yyyy"))
