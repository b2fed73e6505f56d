"""Expressions that read meaning out of a bank narration.

Statement narrations follow a handful of bank formats (``UPI-<name>-<vpa>-...``,
``POS <card> <name> <city>``, ``ACH D-<payee>-...``). These helpers turn them into
a merchant name, a payment type and a spending category, all as built-in
column expressions with no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from passbook.functions.text import WS_CLASS, _col, strip_ws, title_case

UNCATEGORIZED = "Uncategorized"

# Cities whose in-store card narrations carry a readable merchant name.
POS_CITIES = ("NEW DELHI", "GURGAON", "NOIDA", "BENGALURU", "MUMBAI")

# "POS", the masked card, the merchant name (shortest), then a known city.
_POS_RE = (
    rf"(?U)^POS{WS_CLASS}+[^\s\x1c-\x1f]+{WS_CLASS}+([^\n]+?){WS_CLASS}+"
    rf"(?:{'|'.join(POS_CITIES)})$"
)
# "UPI-", the payee name up to the next hyphen.
_UPI_RE = r"^UPI-([^-]+)-"


def merchant(narration: Column | str) -> Column:
    """Counterparty of a transaction, by payment format (case-sensitive,
    first match wins):

    1. in-store card purchase in a known city: the merchant name;
    2. UPI payment: the payee name before the next hyphen;
    3. ATM withdrawal: ``ATM Withdrawal``;
    4. direct debit (``ACH D-``): the second hyphen-separated part;
    5. cheque (``CHQ PAID``): the last hyphen-separated part, or
       ``Cheque Payment`` without a hyphen;
    6. anything else: ``Other``.

    Extracted names are stripped and title-cased.
    """
    text = strip_ws(F.coalesce(_col(narration), F.lit("")))
    extracted = (
        F.when(text.rlike(_POS_RE), F.regexp_extract(text, _POS_RE, 1))
        .when(text.rlike(_UPI_RE), F.regexp_extract(text, _UPI_RE, 1))
        .when(text.startswith("ACH D-"), F.split_part(text, F.lit("-"), F.lit(2)))
        .when(text.startswith("CHQ PAID") & text.contains("-"),
              F.split_part(text, F.lit("-"), F.lit(-1)))
    )
    return (
        F.when(extracted.isNotNull(), title_case(strip_ws(extracted)))
        .when(text.startswith("NWD-"), F.lit("ATM Withdrawal"))
        .when(text.startswith("CHQ PAID"), F.lit("Cheque Payment"))
        .otherwise(F.lit("Other"))
    )


def payment_type(narration: Column | str) -> Column:
    """Payment format of a narration, from its stripped text (case-sensitive,
    first match wins)."""
    t = strip_ws(F.coalesce(_col(narration), F.lit("")))
    return (
        F.when(t.startswith("UPI-") & t.endswith("Refund/Reversal"), F.lit("REFUND"))
        .when(t.startswith("UPI-"), F.lit("UPI"))
        .when(t.startswith("POS "), F.lit("POS"))
        .when(t.startswith("ECOM PUR/"), F.lit("ECOM"))
        .when(t.startswith("NEFT CR-"), F.lit("NEFT"))
        .when(t.startswith("ACH D-"), F.lit("ACH"))
        .when(t.startswith("NWD-"), F.lit("ATM"))
        .when(t.startswith("CHQ PAID"), F.lit("CHEQUE"))
        .when(t.startswith("INT.PD:"), F.lit("INTEREST"))
        .when(t.endswith("+GST"), F.lit("CHARGE"))
        .otherwise(F.lit("OTHER"))
    )


def category(narration: Column | str,
             rules: Sequence[tuple[str, Iterable[str]]]) -> Column:
    """Spending category by ordered keyword rules.

    ``rules`` is an ordered list of ``(category, keywords)``. The upper-cased
    narration gets the category of the first rule having any keyword as a
    plain substring (no word boundaries; spaces, dots and hyphens are literal).
    No match, or an empty narration, gives ``Uncategorized``. The rules compile
    to one ``CASE WHEN`` that stops at the first matching rule.
    """
    text = F.upper(F.coalesce(_col(narration), F.lit("")))
    expr = F.when(text == "", F.lit(UNCATEGORIZED))
    for cat, keywords in rules:
        hit = None
        for kw in keywords:
            cond = text.contains(kw)
            hit = cond if hit is None else hit | cond
        if hit is not None:
            expr = expr.when(hit, F.lit(cat))
    return expr.otherwise(F.lit(UNCATEGORIZED))


def category_in(narration: Column | str, rules: Sequence[tuple[str, Iterable[str]]],
                names: Iterable[str]) -> Column:
    """True when ``category(narration, rules)`` is one of ``names``, as a
    shorter expression: the rule chain stops after the last rule that can
    give one of ``names``. Used to filter rows without evaluating the whole
    chain a second time in the filter."""
    wanted = set(names)
    text = F.upper(F.coalesce(_col(narration), F.lit("")))
    last = max((i for i, (cat, _) in enumerate(rules) if cat in wanted), default=-1)
    tail = UNCATEGORIZED in wanted
    expr = F.when(text == "", F.lit(tail))
    for cat, keywords in rules[:last + 1]:
        hit = None
        for kw in keywords:
            cond = text.contains(kw)
            hit = cond if hit is None else hit | cond
        if hit is not None:
            expr = expr.when(hit, F.lit(cat in wanted))
    if tail:
        for cat, keywords in rules[last + 1:]:
            hit = None
            for kw in keywords:
                cond = text.contains(kw)
                hit = cond if hit is None else hit | cond
            if hit is not None:
                expr = expr.when(hit, F.lit(False))
    return expr.otherwise(F.lit(tail))
