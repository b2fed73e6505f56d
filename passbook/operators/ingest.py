"""From landed statement lines to a typed, tidy transaction ledger.

Landed lines are text exactly as the bank printed them. Ingest validates each
export's header, sets aside lines of rejected exports, reads missing-value
tokens as null, parses dates and money, cleans text, drops undated lines and
derives the signed amount, direction and month.

All steps are narrow column expressions except two shuffles: removing
duplicate deliveries of a line (a hash aggregate over the line's columns with
map-side combine, so a file delivered many times collapses before the
shuffle) and the join to the file table (broadcast or sort-merge as adaptive
execution decides from runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passbook.functions import (
    clean_text, null_if_na, parse_day_first_date, parse_money, strip_ws,
)

# Raw text fields of a landed line, in statement order.
RAW_FIELDS = (
    "txn_date", "narration", "ref_no", "value_dt", "withdrawal_amt", "deposit_amt",
    "closing_balance",
)

# Required statement columns: (bank header, clean header), in statement order.
REQUIRED_COLUMNS = (
    ("Date", "date"),
    ("Narration", "narration"),
    ("Chq./Ref.No.", "ref_no"),
    ("Value Dt", "value_date"),
    ("Withdrawal Amt.", "withdrawal"),
    ("Deposit Amt.", "deposit"),
    ("Closing Balance", "closing_balance"),
)

# Columns of the tidy ledger, in order.
LEDGER_COLUMNS = (
    "account_id", "file_id", "line_no", "date", "month", "narration", "ref_no",
    "withdrawal", "deposit", "amount", "direction", "closing_balance", "value_date",
)

# Why lines of exports without a row in the file table are set aside.
UNKNOWN_FILE = "unknown file"

# What makes two ledger rows the same transaction.
IDENTITY = (
    "account_id", "date", "narration", "ref_no", "withdrawal", "deposit",
    "closing_balance", "value_date",
)


# --------------------------------------------------------------------------- lines

def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_id, line_no)``: a re-delivered export repeats its
    lines identically, and they count once. Identical lines at different
    ``line_no`` stay separate.

    Landed rows with the same ``(file_id, line_no)`` are copies, so a
    ``distinct`` over the line's columns is the same as keeping one row per
    key; it runs as a hash aggregate (keys of any width, no per-column
    buffers), which collapses a repeated delivery in the map-side combine
    before anything is shuffled.
    """
    return lines.select("file_id", "line_no", "account_id", *RAW_FIELDS).distinct()


def read_statement_text(lines: DataFrame) -> DataFrame:
    """The seven raw fields with missing-value tokens read as null."""
    return lines.select(
        "file_id", "line_no", "account_id",
        *[null_if_na(F.col(c)).alias(c) for c in RAW_FIELDS],
    )


def parse_dates(text: DataFrame) -> DataFrame:
    """Adds ``date`` (from ``txn_date``) and ``value_date`` (from ``value_dt``)."""
    return text.withColumns({
        "date": parse_day_first_date("txn_date"),
        "value_date": parse_day_first_date("value_dt"),
    })


def parse_amounts(text: DataFrame) -> DataFrame:
    """Adds ``withdrawal``, ``deposit`` and ``closing_balance_amt`` as money."""
    return text.withColumns({
        "withdrawal": parse_money("withdrawal_amt"),
        "deposit": parse_money("deposit_amt"),
        "closing_balance_amt": parse_money("closing_balance"),
    })


def normalize_text(text: DataFrame) -> DataFrame:
    """``narration`` and ``ref_no``: missing becomes empty, then stripped."""
    return text.withColumns({
        "narration": clean_text("narration"),
        "ref_no": clean_text("ref_no"),
    })


def signed_amount() -> Column:
    """Money in minus money out; a row with both sides set is netted, and a
    negative withdrawal adds money."""
    return F.col("deposit") - F.col("withdrawal")


def direction(amount: Column | str = "amount") -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a >= 0, F.lit("credit")).otherwise(F.lit("debit"))


def month_key(date: Column | str = "date") -> Column:
    """Calendar month of the transaction date as ``yyyy-MM``."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


def tidy(lines: DataFrame) -> DataFrame:
    """Typed ledger columns from distinct landed lines (no row removed), plus
    ``balance_printed``: whether the export printed a closing balance."""
    text = read_statement_text(lines)
    parsed = normalize_text(parse_amounts(parse_dates(text)))
    amount = signed_amount()
    return parsed.select(
        "account_id", "file_id", "line_no", "date",
        month_key("date").alias("month"),
        "narration", "ref_no", "withdrawal", "deposit",
        amount.alias("amount"),
        direction(amount).alias("direction"),
        F.col("closing_balance_amt").alias("closing_balance"),
        "value_date",
        F.coalesce(strip_ws(F.col("closing_balance")) != "", F.lit(False)).alias("balance_printed"),
    )


# --------------------------------------------------------------------------- files

def header_validation(files: DataFrame) -> DataFrame:
    """Per export: which of the seven required columns its header lacks.

    A column is present if the header holds its bank name or its clean name,
    exactly and case-sensitively, after removing one leading byte-order mark
    from the first name only. Order and extra names do not matter. ``missing``
    lists absent clean names sorted; ``accepted`` is true when none is absent.
    """
    header = F.transform(
        F.coalesce(F.col("header"), F.array().cast("array<string>")),
        lambda name, i: F.coalesce(F.when(i == 0, F.regexp_replace(name, "^\ufeff", "")).otherwise(name), F.lit("")),
    )
    absent = [
        F.when(~(F.array_contains(header, bank) | F.array_contains(header, clean)), F.lit(clean))
        for bank, clean in REQUIRED_COLUMNS
    ]
    missing = F.array_sort(F.array_compact(F.array(*absent)))
    return (
        files.select("file_id", "account_id", missing.alias("missing"))
        .select("file_id", "account_id", (F.size("missing") == 0).alias("accepted"), "missing")
    )


def accepted_files(files: DataFrame) -> DataFrame:
    return header_validation(files).where("accepted").select("file_id")


def file_reasons(files: DataFrame) -> DataFrame:
    """Per export: why its lines are set aside (null when its header is
    accepted), and the account the export belongs to."""
    return header_validation(files).select(
        "file_id",
        F.col("account_id").alias("file_account_id"),
        F.when(~F.col("accepted"),
               F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
        .otherwise(F.lit(None).cast("string")).alias("reason"),
        F.lit(True).alias("known_file"),
    )


def classify(lines: DataFrame, files: DataFrame, received: bool = False) -> DataFrame:
    """Every distinct landed line, parsed once, with what ingest does with it.

    Columns: the tidy ledger columns and ``balance_printed``; ``reason``
    (null for lines of accepted exports, ``unknown file`` for exports not in
    the file table); ``file_account_id`` (the export's account); and the raw
    text of the fields a quarantine keeps (``raw_*``). The ledger, the
    quarantine and the drop audit are filters and aggregates of this one
    pass over the landed lines. With ``received``, each line also keeps when it
    first arrived (``received_at``).
    """
    # joined first: when the file table is too large to broadcast, the join's shuffle
    # by file also brings the copies of a line together
    landed = lines.select("file_id", "line_no", "account_id", *RAW_FIELDS, *(["received_at"] if received else []))
    joined = landed.join(file_reasons(files), "file_id", "left")
    if not received:
        return _classified(joined.distinct())
    return _classified(joined.groupBy(*[c for c in joined.columns if c != "received_at"]).agg(F.min("received_at").alias("received_at")))


def _classified(joined: DataFrame) -> DataFrame:
    """Parses distinct lines already joined to their export's reason."""
    cols = [F.col(c).alias(f"raw_{c}")
            for c in ("txn_date", "narration", "withdrawal_amt", "deposit_amt")]
    others = [c for c in joined.columns if c == "received_at"]
    text = joined.select(
        "file_id", "line_no", "account_id", "file_account_id", "known_file", "reason", *cols, *others,
        *[null_if_na(F.col(c)).alias(c) for c in RAW_FIELDS],
    )
    parsed = normalize_text(parse_amounts(parse_dates(text)))
    amount = signed_amount()
    reason = (F.when(F.col("known_file").isNull(), F.lit(UNKNOWN_FILE))
              .otherwise(F.col("reason")))
    return parsed.select(
        "account_id", "file_id", "line_no", "date",
        month_key("date").alias("month"),
        "narration", "ref_no", "withdrawal", "deposit",
        amount.alias("amount"),
        direction(amount).alias("direction"),
        F.col("closing_balance_amt").alias("closing_balance"),
        "value_date",
        F.coalesce(strip_ws(F.col("closing_balance")) != "", F.lit(False)).alias("balance_printed"),
        reason.alias("reason"),
        "file_account_id", *others,
        # raw text is kept only where a quarantine needs it
        *[F.when(reason.isNotNull(), F.col(c)).alias(c)
          for c in ("raw_txn_date", "raw_narration", "raw_withdrawal_amt", "raw_deposit_amt")],
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines set aside, with the reason and their raw text unchanged."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "account_id", "reason",
        F.col("raw_txn_date").alias("txn_date"), F.col("raw_narration").alias("narration"),
        F.col("raw_withdrawal_amt").alias("withdrawal_amt"),
        F.col("raw_deposit_amt").alias("deposit_amt"),
    )


def drop_audit(classified: DataFrame) -> DataFrame:
    """Per accepted export with lines: lines dropped for a bad date, kept."""
    return (
        classified.where(F.col("reason").isNull())
        .groupBy("file_id", "file_account_id").agg(
            F.count_if(F.col("date").isNull()).alias("dropped"),
            F.count("date").alias("kept"))
        .select("file_id", F.col("file_account_id").alias("account_id"), "dropped", "kept")
    )


def accepted_dated(classified: DataFrame) -> DataFrame:
    """Tidy rows of accepted exports whose date parses (with the
    ``balance_printed`` flag)."""
    return classified.where(F.col("reason").isNull() & F.col("date").isNotNull()).select(
        *LEDGER_COLUMNS, "balance_printed")


def ingest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Tidy rows of every distinct line of an accepted export, undated lines
    included (``date`` may be null). ``statement_ingest`` drops those."""
    return classify(lines, files).where(F.col("reason").isNull()).select(
        *LEDGER_COLUMNS, "balance_printed")


def dated_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Tidy rows of accepted exports whose date parses, with the
    ``balance_printed`` flag kept for balance checks."""
    return accepted_dated(classify(lines, files))


def statement_ingest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The tidy ledger before de-duplication across exports: one row per
    distinct line of an accepted export whose date parses."""
    return dated_rows(lines, files).select(*LEDGER_COLUMNS)


def drop_invalid_dates(lines: DataFrame, files: DataFrame) -> DataFrame:
    return statement_ingest(lines, files).select("file_id", "line_no", "date")


def load_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per accepted export with lines: lines dropped for an unparseable date
    and lines kept."""
    return drop_audit(classify(lines, files))


def file_quarantine(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of exports whose header fails validation, or whose export is not
    in the file table, with the reason. Raw text is copied unchanged."""
    return quarantined(classify(lines, files))


def ledger_schema() -> str:
    """DDL schema of the tidy ledger."""
    return (
        "account_id bigint, file_id bigint, line_no int, date date, month string, "
        "narration string, ref_no string, withdrawal decimal(18,2), deposit decimal(18,2), "
        "amount decimal(19,2), direction string, closing_balance decimal(18,2), value_date date"
    )
