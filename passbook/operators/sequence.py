"""Operators over each account's rows in posting order.

Posting order within an account is ``date, file_id, line_no``.

A running balance is a prefix sum over an account's rows. A window
partitioned by account alone would send a whole account to one task, and one
business account holds a large share of all rows. The prefix sum is therefore
computed in two levels:

1. rows are cut into *chunks* ``(account_id, date, file_id, line_no div C)``;
   a chunk is contiguous in posting order and holds at most ``C`` rows. A
   window per chunk gives each row's running sum within its chunk;
2. one row per chunk (its total and its last printed balance) goes through a
   window per account. An account has at most ``days x files + rows / C``
   chunks, so this window stays small even for the largest account;
3. each row adds its chunk's offset. The chunk table joins back on the chunk
   key the rows are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 250_000
ORDER = ("date", "file_id", "line_no")
_CHUNK_KEY = ("account_id", "date", "file_id", "_chunk")
SUM_TYPE = "decimal(38,2)"


def _opening(accounts: DataFrame | None) -> DataFrame | None:
    if accounts is None:
        return None
    return accounts.select("account_id", F.col("opening_balance").alias("_opening"))


def _prefix_sums(ledger: DataFrame, accounts: DataFrame | None, chunk_rows: int,
                 printed: Column | None = None) -> DataFrame:
    """Adds ``_cum`` (sum of ``amount`` over this and all earlier rows of the
    account), ``_opening`` (0 when unknown) and, when ``printed`` is given,
    ``_base``: the printed balance minus ``_cum`` of the latest earlier row
    whose balance was printed, or the opening balance when there is none."""
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    rows = ledger.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_rows)))
    in_chunk = Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.sum("amount").over(upto))
    chunk_aggs = [F.sum("amount").alias("_total")]
    if printed is not None:
        # w = printed balance minus the running sum within the chunk
        rows = rows.withColumn("_w", F.when(printed, F.col("closing_balance") - F.col("_in")))
        rows = rows.withColumn("_prev_w", F.last("_w", ignorenulls=True).over(before))
        chunk_aggs.append(
            F.max(F.when(printed, F.struct("line_no", "_w"))).getField("_w").alias("_last_w"))

    # One row per chunk; the rows are already partitioned by the chunk key.
    chunks = rows.groupBy(*_CHUNK_KEY).agg(*chunk_aggs)
    per_account = Window.partitionBy("account_id").orderBy("date", "file_id", "_chunk")
    earlier = per_account.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    keep = [*_CHUNK_KEY, "_offset"]
    if printed is not None:
        chunks = chunks.withColumn(
            "_carry", F.last(F.col("_last_w") - F.col("_offset"), ignorenulls=True).over(earlier))
        keep.append("_carry")
    chunks = chunks.select(*keep)
    opening = _opening(accounts)
    if opening is not None:
        chunks = chunks.join(opening, "account_id", "left")
    else:
        chunks = chunks.withColumn("_opening", F.lit(None).cast("decimal(18,2)"))
    chunks = chunks.withColumn("_opening", F.coalesce("_opening", F.lit(0).cast("decimal(18,2)")))

    out = rows.join(chunks, list(_CHUNK_KEY)).withColumn("_cum", F.col("_offset") + F.col("_in"))
    if printed is not None:
        out = out.withColumn(
            "_base",
            F.coalesce(F.col("_prev_w") - F.col("_offset"), F.col("_carry"), F.col("_opening")))
    return out


def running_balance(ledger: DataFrame, accounts: DataFrame | None = None,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Balance after every ledger row: the account's opening balance (0 when
    unknown) plus all amounts up to and including the row, in posting order."""
    out = _prefix_sums(ledger, accounts, chunk_rows)
    return out.select(
        "account_id", "file_id", "line_no", "date", "amount",
        (F.col("_opening") + F.col("_cum")).cast(SUM_TYPE).alias("balance"),
    )


def positions(ledger: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every ledger row with its ``position`` (1, 2, ... within the account, in
    posting order): a running balance of ones. Without the columns that follow
    from others (see :mod:`~passbook.operators.dedup`)."""
    out = _prefix_sums(ledger.drop("month", "direction").withColumn("amount", F.lit(1)), None, chunk_rows)
    return out.select(*[c for c in ledger.columns if c not in ("month", "direction", "amount")], F.col("_cum").cast("bigint").alias("position"))


def balance_reconciliation(ledger: DataFrame, accounts: DataFrame | None = None,
                           printed: Column | str = "balance_printed",
                           chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows whose printed closing balance does not follow from the previous
    printed balance (or the opening balance) plus the amounts since.

    ``printed`` flags rows whose export printed a balance; rows without one
    are skipped as checkpoints but their amounts count.
    """
    flag = F.col(printed) if isinstance(printed, str) else printed
    out = _prefix_sums(ledger, accounts, chunk_rows, printed=flag)
    expected = (F.col("_base") + F.col("_cum")).cast(SUM_TYPE)
    return (
        out.where(flag)
        .select("account_id", "file_id", "line_no", "date",
                F.col("closing_balance").alias("reported"), expected.alias("expected"))
        .withColumn("difference", (F.col("reported") - F.col("expected")).cast(SUM_TYPE))
        .where(F.col("difference") != 0)
    )


def first_rows(ledger: DataFrame, n: int, columns: tuple[str, ...]) -> DataFrame:
    """Each account's first ``n`` rows in posting order, ranked 1..n.

    Spark plans the rank filter as a group limit that keeps at most ``n`` rows
    per account in every partition before the shuffle, so a large account
    costs no more than a small one.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    w = Window.partitionBy("account_id").orderBy(*ORDER)
    return (
        ledger.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        .select("account_id", "rank", *columns)
    )


def chronological(ledger: DataFrame, n: int = 5) -> DataFrame:
    return first_rows(ledger, n, ("file_id", "line_no", "date", "narration", "amount"))


def uncategorized_rows(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Each account's first ``n`` rows that no keyword rule matched."""
    return first_rows(enriched.where(F.col("category") == "Uncategorized"), n,
                      ("date", "narration", "amount"))
