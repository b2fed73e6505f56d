"""Streaming analyses over a folder of landed tables.

Each function streams ``statement_lines`` of the folder through a query that
consumes everything landed so far (``availableNow``) and stops, then returns
the resulting table. Progress and output go to a new folder in the session's
shared working folder unless ``out`` is given; calling again with the same
``out`` resumes from the saved progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from passbook.operators.enrich import load_rules
from passbook.sources.tables import load_tables, scratch_folder
from passbook.streaming import deliveries
from passbook.streaming import ingest as stream


def _consumed(spark: SparkSession, root: str, name: str, out: str | None, max_files: int | None,
              process: Callable[[str, str], stream.BatchFn]) -> str:
    """Runs the lines landed so far through ``process(files path, out)``, then
    the waiting ones whose export is known by now; returns ``out``."""
    out, root = out or scratch_folder(spark, name), root.rstrip("/")
    files = f"{root}/statement_files.parquet"
    step = process(files, out)
    # a pattern that only the table's own name matches: so the stream source
    # takes one parquet file as well as a folder that new files land in
    lines = stream.line_stream(spark, f"{root}/statement_lines[.]parquet", max_files_per_trigger=max_files)
    stream.run_stream(lines, stream.labelled(step), f"{out}/_progress").awaitTermination()
    stream.take_in_waiting(spark, files, out, step)
    return out


def streaming_ingest(spark: SparkSession, root: str, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed lines into the tidy ledger table; returns the table."""
    return stream.read_ledger(spark, _consumed(
        spark, root, "streaming_ingest", out, max_files_per_trigger, stream.ingest_process))


def streaming_monthly_spend(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed lines and keep monthly category spend current."""
    rules = load_rules(load_tables(spark, root).rules)
    return stream.read_monthly_spend(spark, _consumed(
        spark, root, "streaming_monthly_spend", out, max_files_per_trigger,
        lambda files, folder: stream.monthly_spend_process(files, rules, folder)))


def streaming_outlier_alerts(spark: SparkSession, root: str, out: str | None = None,
                             z_thresh: float = 2.0,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed lines and alert on outlier spend as it arrives."""
    rules = load_rules(load_tables(spark, root).rules)
    return stream.read_alerts(spark, _consumed(
        spark, root, "streaming_outlier_alerts", out, max_files_per_trigger,
        lambda files, folder: stream.outlier_alert_process(files, rules, folder, z_thresh)))


def delivery_sessions(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed lines and keep each account's deliveries current."""
    out = out or scratch_folder(spark, "delivery_sessions")
    lines = stream.line_stream(spark, f"{root.rstrip('/')}/statement_lines[.]parquet", max_files_per_trigger=max_files_per_trigger)
    stream.run_stream(lines, deliveries.delivery_process(out), f"{out}/_progress").awaitTermination()
    return deliveries.read_deliveries(spark, out)
