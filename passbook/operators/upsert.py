"""Merging newly landed exports into a persisted ledger, idempotently.

State lives under one folder::

    <state>/ledger/run=<id>/      ledger of the account months that run touched
    <state>/ingested/run=<id>/    tidy rows of the exports merged by one run
    <state>/quarantine/run=<id>/  lines of rejected exports of that run
    <state>/merged/run=<id>/      the export ids that run merged (its commit)

A run writes its rows, then the ledger of every account month they belong to,
recomputed from all rows of that month, and last its ``merged`` record. Readers
only take runs that have one, and per account month the latest. So a run that
dies half-way adds nothing, and re-running it (or merging any export again) is
a no-op because exports already recorded are skipped. Nothing is ever rewritten
or deleted.

Copies of a transaction have the same account and date, so a month's ledger
needs no other month, and merging exports in any order, any number of times,
gives the ledger of all exports merged so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.operators import dedup, ingest
from passbook.sources.tables import gathered_by, new_run_id, read_if_written

_MERGED_SCHEMA = "file_id bigint, accepted boolean"


def merged_files(spark: SparkSession, state: str) -> DataFrame:
    """Export ids merged so far (committed runs only)."""
    df = read_if_written(spark, f"{state}/merged")
    if df is None:
        return spark.createDataFrame([], _MERGED_SCHEMA + ", run string")
    return df


def _write_ledger(spark: SparkSession, state: str, run: str) -> None:
    """The ledger of the account months that ``run`` brought rows for. Months
    are read on the driver, one value per calendar month, so that the scan
    skips all others."""
    stored = read_if_written(spark, f"{state}/ingested")
    if stored is None:
        return
    fresh = stored.where(F.col("run") == run)
    months = [r.month for r in fresh.select("month").distinct().collect()]
    runs = merged_files(spark, state).select("run").distinct()
    before = stored.where(F.col("month").isin(months)).join(runs, "run", "left_semi")
    rows = before.unionByName(fresh).join(fresh.select("account_id", "month").distinct(), ["account_id", "month"], "left_semi")
    (dedup.ledger_dedup(rows, by_month=True).select(*ingest.LEDGER_COLUMNS)
     .write.mode("errorifexists").partitionBy("month").parquet(f"{state}/ledger/run={run}"))


def merge_files(spark: SparkSession, state: str, lines: DataFrame, files: DataFrame,
                file_ids: DataFrame) -> str:
    """Merge the exports listed in ``file_ids`` (column ``file_id``) into the
    ledger under ``state``; returns the run id. Exports already merged are
    skipped; rejected exports are quarantined and recorded as merged."""
    run = new_run_id()
    todo = (
        file_ids.select("file_id").distinct()
        .join(merged_files(spark, state).select("file_id"), "file_id", "left_anti")
        .join(files.select("file_id"), "file_id", "left_semi")
    )
    batch_files = files.join(todo, "file_id", "left_semi")
    batch_lines = lines.join(todo, "file_id", "left_semi")
    # one parse of the batch's lines feeds the rows and the quarantine
    classified = ingest.classify(batch_lines, batch_files).persist()
    try:
        rows = ingest.accepted_dated(classified).select(*ingest.LEDGER_COLUMNS)
        gathered_by(rows, "month").write.mode("errorifexists").partitionBy("month").parquet(f"{state}/ingested/run={run}")
        (ingest.quarantined(classified)
         .write.mode("errorifexists").parquet(f"{state}/quarantine/run={run}"))
    finally:
        classified.unpersist()
    _write_ledger(spark, state, run)
    record = ingest.header_validation(batch_files).select("file_id", "accepted")
    record.write.mode("errorifexists").parquet(f"{state}/merged/run={run}")
    return run


def current_ledger(spark: SparkSession, state: str) -> DataFrame:
    """The persisted ledger of all exports merged so far."""
    rows = read_if_written(spark, f"{state}/ledger")
    if rows is None:
        return spark.createDataFrame([], ingest.ledger_schema())
    rows = rows.join(merged_files(spark, state).select("run").distinct(), "run", "left_semi")
    latest = rows.groupBy("account_id", "month").agg(F.max("run").alias("run"))
    return rows.join(latest, ["account_id", "month", "run"], "left_semi").select(*ingest.LEDGER_COLUMNS)
