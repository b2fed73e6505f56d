"""Category and merchant for every ledger row, and the spend rows.

The keyword rules live in a small table that people write. They are read once
on the driver and compiled into one ``CASE WHEN`` over the upper-cased
narration, so categorizing is a projection in the same stage as the scan: no
join, no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.functions import category, category_in, merchant

# Categories whose outgoing money is not spending.
INCOME_LIKE = ("Income",)

Rules = Sequence[tuple[str, Sequence[str]]]


def load_rules(rules: DataFrame) -> list[tuple[str, list[str]]]:
    """Ordered ``(category, keywords)`` list from a ``rule_no, category,
    keyword`` table. Repeated rows count once; lower ``rule_no`` wins."""
    rows = rules.select("rule_no", "category", "keyword").dropDuplicates().collect()
    by_rule: dict[tuple[int, str], list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.rule_no, r.category, r.keyword)):
        by_rule.setdefault((r.rule_no, r.category), []).append(r.keyword)
    return [(cat, kws) for (_, cat), kws in sorted(by_rule.items(), key=lambda kv: kv[0])]


def categorize(ledger: DataFrame, rules: Rules) -> DataFrame:
    return ledger.withColumn("category", category("narration", rules))


def extract_merchant(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("merchant", merchant("narration"))


def add_categories(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Appends ``category`` and ``merchant``, each from the narration only."""
    return ledger.withColumns({
        "category": category("narration", rules),
        "merchant": merchant("narration"),
    })


def spend_only(enriched: DataFrame, income_like: Sequence[str] = INCOME_LIKE) -> DataFrame:
    """Outgoing money not labelled income, as positive ``spend``. Credits and
    zero amounts are not spend."""
    return (
        enriched.where((F.col("amount") < 0) & ~F.col("category").isin(*income_like))
        .withColumn("spend", -F.col("amount"))
    )


ENRICHED_COLUMNS = (
    "account_id", "file_id", "line_no", "date", "month", "narration", "ref_no",
    "withdrawal", "deposit", "amount", "direction", "closing_balance", "value_date",
    "category", "merchant",
)

def spend_rows(ledger: DataFrame, rules: Rules,
               income_like: Sequence[str] = INCOME_LIKE) -> DataFrame:
    """Enriched spend rows straight from the ledger: the same rows and
    columns as ``spend_only(add_categories(ledger, rules))``, but the filter
    uses a rule chain cut after the income-like rules, so the full chain runs
    once per kept row instead of once more inside the filter."""
    keep = (F.col("amount") < 0) & ~category_in("narration", rules, income_like)
    return spend_only(add_categories(ledger.where(keep), rules), income_like)


SPEND_COLUMNS = (
    "account_id", "file_id", "line_no", "date", "month", "narration", "category",
    "merchant", "spend",
)
