"""Transactions repeated across overlapping exports, and genuine repeats.

Accounts sometimes export overlapping periods, so one transaction lands in
two files. Two identical purchases on one day, on the other hand, appear twice
in the *same* file and are both real. The ledger therefore keeps, for every
transaction identity, as many rows as the file that holds it most often, and
takes that file's rows.

Plan: the rows are shuffled once, by their identity, and each identity's rows are
counted and compared where they lie. Columns that follow from the identity are
left out of the shuffle and derived again. An identity names one account, one day
and one reference, so the rows that meet are the copies of one transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passbook.operators.ingest import IDENTITY, direction, month_key, signed_amount

#: Ledger columns that follow from the identity.
DERIVED = {"month": month_key, "amount": signed_amount, "direction": lambda: direction(signed_amount())}

#: Over so many tasks at most a month's rows are dealt when they are gathered by month.
MONTH_TASKS = 32


def _same(left: DataFrame, right: DataFrame, cols: tuple[str, ...]):
    """Null-safe equality on every column of ``cols``."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def by_transaction(rows: DataFrame, place: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """``rows`` with the copies of each transaction brought together, and the
    columns to partition a window by. ``place`` are columns that follow from the
    identity and are to decide where rows go instead."""
    # sorting compares the hash first, and the texts only where hashes are equal
    return rows.repartition(*(place or IDENTITY)).withColumn("_hash", F.xxhash64(*IDENTITY)), [*place, "_hash", *IDENTITY]


def ledger_dedup(ingested: DataFrame, by_month: bool = False) -> DataFrame:
    """The ledger: ``statement_ingest`` rows with cross-export repeats removed.

    For each identity, with ``n_f`` its row count in file ``f``, keeps the
    ``max_f n_f`` rows of the file with the largest ``n_f`` (ties to the
    smallest file_id). Nulls in the identity compare equal. Columns beyond
    the ledger's own pass through unchanged.

    With ``by_month``, rows come out gathered and sorted by month, ready to be
    written partitioned by it without another shuffle.
    """
    derived = {c: make() for c, make in DERIVED.items() if c in ingested.columns and not (by_month and c == "month")}
    rows, place = ingested.drop(*derived), ()
    if by_month:
        place = ("month", "_task")
        rows = rows.withColumn("_task", F.pmod(F.xxhash64(*IDENTITY), F.lit(MONTH_TASKS)).cast("int"))
    rows, same = by_transaction(rows, place)
    best = F.max(F.struct("_copies", F.bitwise_not("file_id").alias("_order"))).over(Window.partitionBy(*same))
    return (
        rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*same, "file_id")))
        .withColumn("_best", best).where(F.col("_best._order") == F.bitwise_not("file_id"))
        .withColumns(derived).select(*ingested.columns)
    )


def duplicate_lines(ingested: DataFrame) -> DataFrame:
    """Identical transactions appearing more than once within one file.

    They are genuine repeats and stay in the ledger; this reports them. One
    row per (file, identity) group with at least two lines: the group size
    and its first line number.
    """
    return (
        ingested.groupBy("file_id", *IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"),
             F.min("line_no").alias("first_line"))
        .where(F.col("copies") >= 2)
        .select("file_id", "first_line", "account_id", "date", "narration",
                (F.col("deposit") - F.col("withdrawal")).alias("amount"), "copies")
    )
