"""Column expressions: text cleaning, parsing and narration reading."""

from passbook.functions.narration import (
    POS_CITIES, UNCATEGORIZED, category, category_in, merchant, payment_type,
)
from passbook.functions.parse import MONEY_TYPE, parse_day_first_date, parse_money, read_money
from passbook.functions.text import NA_TOKENS, clean_text, null_if_na, strip_ws, title_case

__all__ = [
    "MONEY_TYPE", "NA_TOKENS", "POS_CITIES", "UNCATEGORIZED", "category", "category_in",
    "clean_text",
    "merchant", "null_if_na", "parse_day_first_date", "parse_money", "payment_type",
    "read_money",
    "strip_ws", "title_case",
]
