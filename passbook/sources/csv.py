"""Bank statement CSV files: reading them as text, and writing a ledger back
in the bank's layout.

A statement export is a headed UTF-8 CSV (a byte-order mark is accepted)
whose seven columns carry the bank names below, in any order, possibly with
extra columns or with the clean names instead. Every field is read as text;
parsing is the ingest operators' job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passbook.functions.text import NA_TOKENS
from passbook.operators import ingest

# Bank header -> clean column name, in statement order.
BANK_TO_CLEAN = dict(ingest.REQUIRED_COLUMNS)
CLEAN_TO_BANK = {clean: bank for bank, clean in ingest.REQUIRED_COLUMNS}

# Clean statement column -> the landed-line field it fills.
CLEAN_TO_FIELD = {
    "date": "txn_date", "narration": "narration", "ref_no": "ref_no", "value_date": "value_dt",
    "withdrawal": "withdrawal_amt", "deposit": "deposit_amt", "closing_balance": "closing_balance",
}

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_statement_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Statement CSV files (a file, a folder or a glob) with every column as
    text, plus ``_file`` (the source file) and ``_seq`` (the row's position in
    reading order, for ordering only).

    All files must share the first file's header: each file's header is
    checked against it by name, so a file with its columns in another order is
    an error rather than silently read into the wrong columns. Quoted fields
    with doubled quotes are read as written; line breaks inside quotes need
    ``multi_line=True`` (which makes each file one split).
    """
    options = dict(CSV_OPTIONS, multiLine=str(multi_line).lower())
    first = spark.read.options(**options).csv(path)
    schema = ", ".join(f"`{c}` string" for c in first.columns)
    df = (
        spark.read.options(**options, enforceSchema="false").schema(schema).csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    return df


def standardize_columns(df: DataFrame) -> DataFrame:
    """Renames the bank headers to clean names (clean headers pass as they
    are) and checks that all seven are present, raising ``ValueError`` with
    the sorted clean names that are missing. Extra columns are kept here and
    dropped by the tidy projection."""
    names = {c.lstrip("\ufeff"): c for c in df.columns}
    renames = {}
    present = set()
    for bank, clean in ingest.REQUIRED_COLUMNS:
        if bank in names:
            renames[names[bank]] = clean
            present.add(clean)
        elif clean in names:
            renames[names[clean]] = clean
            present.add(clean)
    missing = sorted(set(CLEAN_TO_BANK) - present)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.withColumnsRenamed(renames)


def load_transactions(spark: SparkSession, path: str, account_id: int | None = None,
                      multi_line: bool = False) -> DataFrame:
    """Statement CSV files to the tidy ledger columns, undated rows dropped.

    ``file_id`` is a hash of the source file name and ``line_no`` the row's
    data line number within its file. Lines are numbered within the ranges that
    a file is read in and the ranges' counts are added up, so a large file is
    no single task's work. ``account_id`` is taken as given.
    """
    raw = (standardize_columns(read_statement_csv(spark, path, multi_line))
           .withColumn("_range", F.shiftright("_seq", 33)))  # the task that read the line
    before = Window.partitionBy("_file").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (raw.groupBy("_file", "_range").agg(F.count("*").alias("_n"))
              .select("_file", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_file", "_range").orderBy("_seq"))
    lines = raw.withColumn("_place", place).join(starts, ["_file", "_range"]).select(
        F.lit(account_id).cast("bigint").alias("account_id"),
        F.xxhash64("_file").alias("file_id"),
        (F.col("_start") + F.col("_place")).cast("int").alias("line_no"),
        *[F.col(clean).alias(field) for clean, field in CLEAN_TO_FIELD.items()],
    )
    return (
        ingest.tidy(lines).where(F.col("date").isNotNull())
        .select(*ingest.LEDGER_COLUMNS)
    )


def _money_text(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c).cast("decimal(18,2)").cast("string")).otherwise("")


def _kept_text(c: str) -> Column:
    """Text that reads back the same: one that looks like a missing value gets
    a space, which reading strips."""
    return F.when(F.col(c).isin(*NA_TOKENS) & (F.col(c) != ""), F.concat(c, F.lit(" "))).otherwise(F.col(c))


def statement_fields(ledger: DataFrame, *others: str) -> DataFrame:
    """Ledger rows with their text fields as a bank statement prints them:
    ``DD/MM/YYYY`` dates, two decimals without separators, blank where a
    withdrawal or deposit is zero. The columns ``others`` are kept as they are."""
    return ledger.select(
        "account_id", "file_id", "line_no", *others,
        F.date_format("date", "dd/MM/yyyy").alias("txn_date"),
        _kept_text("narration").alias("narration"), _kept_text("ref_no").alias("ref_no"),
        F.coalesce(F.date_format("value_date", "dd/MM/yyyy"), F.lit("")).alias("value_dt"),
        _money_text("withdrawal").alias("withdrawal_amt"), _money_text("deposit").alias("deposit_amt"),
        F.col("closing_balance").cast("decimal(18,2)").cast("string").alias("closing_balance"))


def bank_layout(ledger: DataFrame) -> DataFrame:
    """Rows under the seven bank headers, plus ``account_id``, in posting order.

    Rows are range-partitioned on (account, date), so every task writes one
    contiguous slice of the posting order, a day is never split, and a large
    account is spread over several tasks (its files are in order by name).
    """
    printed = ledger.select("account_id", "file_id", "line_no", "date", "narration", "ref_no", "value_date",
                            "withdrawal", "deposit", "closing_balance")
    ordered = (printed.repartitionByRange("account_id", "date")
               .sortWithinPartitions("account_id", "date", "file_id", "line_no"))
    return statement_fields(ordered).select("account_id", *[F.when(F.col(field) != "", F.col(field)).alias(CLEAN_TO_BANK[clean])
                                          for clean, field in CLEAN_TO_FIELD.items()])


def write_statement_csv(ledger: DataFrame, path: str) -> None:
    """Writes ledger rows as headed CSV statements in the bank's layout, one
    folder per account (``account_id=<id>``)."""
    bank_layout(ledger).write.options(**CSV_OPTIONS).partitionBy("account_id").mode("errorifexists").csv(path)
