"""Keeping a saved ledger and its monthly spend up to date.

Copies of a transaction have the same date, so exports that land later change
only the months they have rows of. Which export keeps a transaction depends on a
maximum over exports, and the saved ledger holds the winner so far: removing
repeats among its rows and the new ones gives the ledger of all exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.operators import dedup

_CELL = ["account_id", "month", "category"]


def merged_months(saved: DataFrame, arrived: DataFrame) -> DataFrame:
    """The ledger of the months in ``saved`` with the rows of newly landed
    exports. Rows of these exports that ``saved`` already has, from a run that
    died half-way, are replaced. Rows come out gathered by month."""
    kept = saved.join(arrived.select("file_id").distinct(), "file_id", "left_anti")
    return dedup.ledger_dedup(kept.unionByName(arrived), by_month=True)


def changed_figures(before: DataFrame, after: DataFrame, reported: DataFrame) -> DataFrame:
    """The (account, month, category) whose spend or number of rows differs
    between two versions of the monthly spend; 0 where a version has no such row.
    ``restated`` is true for the account months in ``reported``, which had ledger
    rows before, and false for new ones."""
    old = before.select(*_CELL, F.col("spend").alias("spend_before"), F.col("rows").alias("rows_before"))
    new = after.select(*_CELL, F.col("spend").alias("spend_after"), F.col("rows").alias("rows_after"))
    both = old.join(new, _CELL, "full").na.fill(0, ["spend_before", "rows_before", "spend_after", "rows_after"])
    known = reported.select("account_id", "month", F.lit(True).alias("known")).distinct()
    return (both.where("spend_before <> spend_after OR rows_before <> rows_after")
            .join(known, ["account_id", "month"], "left")
            .select(*_CELL, *(F.col(c).cast("decimal(38,2)").alias(c) for c in ("spend_before", "spend_after")),
                    "rows_before", "rows_after", F.coalesce("known", F.lit(False)).alias("restated")))
