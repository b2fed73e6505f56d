"""Continuous ingest of statement lines with Structured Streaming.

Landed lines arrive as parquet files in a landing folder. A file stream reads
them in arrival order; every micro-batch runs the batch ingest operators and
appends to tables under an output folder:

    <out>/ledger/       tidy rows (``statement_ingest`` columns), by month
    <out>/quarantine/   lines of exports whose header fails validation
    <out>/waiting/      lines that came before their export's row
    <out>/settled/      exports whose waiting lines have been taken in since

Exactly-once without a transactional sink: before appending, a micro-batch
drops rows whose ``(file_id, line_no)`` is already in the target table. A
batch replayed after a crash therefore adds only what its first attempt did
not, and a line delivered twice is written once. Progress lives in the
checkpoint folder, so a restarted query resumes after the last committed
batch. No watermark is used: a line is accepted however late it arrives.

The export table is read afresh for every micro-batch. Lines of an export that
is not in it yet wait, whole, and go through ingest with the first batch after
its row has landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passbook.operators import aggregates as agg
from passbook.operators import dedup, enrich, ingest
from passbook.sources.tables import gathered_by, new_run_id, read_if_written, shared_copy

BatchFn = Callable[[DataFrame, int], None]


def append_new(df: DataFrame, path: str, key: tuple[str, ...] = ("file_id", "line_no"),
               partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``;
    returns the rows that were new (lazily, as read back is not needed).

    The existence check reads only stored keys of the exports in ``df`` and,
    when the table is partitioned, only the partitions ``df`` writes to (a
    repeat of a line has the same partition values), so it does not grow
    with the whole table."""
    spark = df.sparkSession
    existing = read_if_written(spark, path)
    new = df
    if existing is not None:
        for column in partition_by:  # as literals, so that the scan skips all other partitions
            existing = existing.where(F.col(column).isin([r[0] for r in df.select(column).distinct().collect()]))
        scope = ["file_id", *partition_by]
        touched = df.select(*scope).distinct()
        seen = existing.select(*key, *partition_by).join(touched, scope, "left_semi")
        new = df.join(seen.select(*key), list(key), "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = gathered_by(new, partition_by[0]).write.mode("append").partitionBy(*partition_by)
    writer.parquet(path)
    return new


def line_stream(spark: SparkSession, source: str, schema=None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed statement lines as a stream, oldest files first. A file counts
    however old it is when it lands: exports can be delivered years late."""
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _waiting_lines(files: DataFrame, out: str) -> DataFrame | None:
    """Waiting lines whose export is known by now."""
    spark = files.sparkSession
    waiting = read_if_written(spark, f"{out}/waiting")
    if waiting is None:
        return None
    settled = read_if_written(spark, f"{out}/settled")
    due = waiting.join(files.select("file_id"), "file_id", "left_semi")
    return due if settled is None else due.join(settled, "file_id", "left_anti")


def _unknown_lines(batch: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of exports that are not in the file table. There are few such
    exports, so they are found first and the lines need no shuffle."""
    exports = batch.select("file_id").distinct().join(files.select("file_id"), "file_id", "left_anti")
    return batch.join(shared_copy(exports, "unknown_exports"), "file_id", "left_semi")


def ingest_batch(batch: DataFrame, files: DataFrame, out: str, touched: bool = False) -> DataFrame | None:
    """One micro-batch of lines into the ledger and quarantine tables, with the
    waiting lines whose export has become known. With ``touched``, returns the
    account months that they have rows of, new or already stored.

    The batch is parsed once and kept for the writes (a micro-batch is
    bounded by the trigger), then released."""
    lines = batch.select("file_id", "line_no", "account_id", *ingest.RAW_FIELDS)
    due = _waiting_lines(files, out)
    append_new(ingest.distinct_lines(_unknown_lines(lines, files)), f"{out}/waiting")
    known = F.col("reason").isNull() | (F.col("reason") != ingest.UNKNOWN_FILE)
    classified = ingest.classify(lines if due is None else lines.unionByName(due), files).where(known).persist()
    try:
        append_new(ingest.quarantined(classified), f"{out}/quarantine")
        # by month, so recomputing the months a batch touched reads only those
        rows = ingest.accepted_dated(classified).select(*ingest.LEDGER_COLUMNS)
        append_new(rows, f"{out}/ledger", partition_by=("month",))
        months = shared_copy(rows.select("account_id", "month").distinct(), "touched_months") if touched else None
    finally:
        classified.unpersist()
    if due is not None:
        due.select("file_id").distinct().write.mode("append").parquet(f"{out}/settled")
    return months


def take_in_waiting(spark: SparkSession, files_path: str, out: str, process: BatchFn | None = None) -> None:
    """Takes in the waiting lines of exports known by now, also when no new
    lines arrive: ``process`` (by default, ingest) gets a batch without lines."""
    due = _waiting_lines(spark.read.parquet(files_path), out)
    if due is not None and not due.isEmpty():
        last = read_if_written(spark, f"{out}/stats", _STATS)
        last = None if last is None else last.agg(F.max("batch_id")).first()[0]
        (process or ingest_process(files_path, out))(due.limit(0), (last or 0) + 1)


def run_stream(stream: DataFrame, process: BatchFn, checkpoint: str,
               available_now: bool = True, processing_time: str | None = None):
    """Start ``process`` over ``stream`` with progress saved in ``checkpoint``.
    With ``available_now`` the query consumes what has landed and stops."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_process(files_path: str, out: str) -> BatchFn:
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ingest_batch(batch, spark.read.parquet(files_path), out)
    return process


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger table, empty if no line has reached it yet."""
    rows = read_if_written(spark, f"{out}/ledger")
    return spark.createDataFrame([], ingest.ledger_schema()) if rows is None else rows.select(*ingest.LEDGER_COLUMNS)


# --------------------------------------------------------------------------- monthly spend

def monthly_spend_process(files_path: str, rules, out: str) -> BatchFn:
    """Keeps per-account monthly category spend current.

    After a batch's rows land in ``<out>/ledger``, every (account, month) it
    touched is recomputed from all rows of that account and month (the
    cross-export de-duplication needs them all) and appended to
    ``<out>/monthly`` under a new, rising label. Readers take, per account and
    month, the rows of the latest label.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = ingest_batch(batch, spark.read.parquet(files_path), out, touched=True)
        stored = read_ledger(spark, out).join(touched, ["account_id", "month"], "left_semi")
        spend = enrich.spend_only(enrich.add_categories(dedup.ledger_dedup(stored), rules))
        (agg.monthly_category_spend_long(spend).withColumn("written", F.lit(new_run_id()))
         .write.mode("append").parquet(f"{out}/monthly"))
    return process


def read_monthly_spend(spark: SparkSession, out: str) -> DataFrame:
    res = read_if_written(spark, f"{out}/monthly")
    if res is None:
        return spark.createDataFrame(
            [], "account_id bigint, month string, category string, spend decimal(38,2), rows bigint")
    latest = res.groupBy("account_id", "month").agg(F.max("written").alias("written"))
    return (res.join(latest, ["account_id", "month", "written"])
            .select("account_id", "month", "category", "spend", "rows"))


# --------------------------------------------------------------------------- outlier alerts

#: Batches are labelled with so much room between them, for waiting lines.
_BATCH_STEP = 1 << 20

_STATS = "account_id bigint, category string, arrived date, n bigint, s decimal(38,2), ss decimal(38,4), batch_id bigint"


def _first_arrivals(batch: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Tidy rows of the batch that bring a new transaction, with ``arrived``,
    the day they were received. Of exports that overlap, the one received first
    brings it."""
    lines = (ingest.classify(batch, files, received=True).where("reason IS NULL AND date IS NOT NULL")
             .select(*ingest.LEDGER_COLUMNS, F.col("received_at").alias("_received")))
    derived = {c: make() for c, make in dedup.DERIVED.items()}
    rows, same = dedup.by_transaction(lines.drop(*derived))
    first = F.min(F.struct("_received", "file_id")).over(Window.partitionBy(*same))
    rows = (rows.withColumn("_first", first).where("file_id = _first.file_id").withColumns(derived)
            .select(*ingest.LEDGER_COLUMNS, "_received").alias("r"))
    stored = read_if_written(batch.sparkSession, f"{out}/ledger")
    if stored is not None:
        months = [r.month for r in lines.select("month").distinct().collect()]
        stored = stored.where(F.col("month").isin(months)).alias("s")
        again = dedup._same(rows, stored, ingest.IDENTITY) & (
            (F.col("r.file_id") != F.col("s.file_id")) | (F.col("r.line_no") == F.col("s.line_no")))
        rows = rows.join(stored, again, "left_anti")
    return rows.withColumn("arrived", F.coalesce(F.to_date("_received"), F.lit("1970-01-01").cast("date"))).drop("_received")


def outlier_alert_process(files_path: str, rules, out: str, z_thresh: float = 2.0) -> BatchFn:
    """Alerts on spend that is unusual for its account and category, judged by
    what was known when it arrived: all spend received on earlier days.

    So the alerts are the same however the lines, in the order received, are
    cut into batches. A transaction alerts once, also when exports overlap.

    ``<out>/stats`` keeps count, sum and sum of squares (exact decimals) per
    account, category and day of arrival; a batch reads these, not the lines
    behind them. The batch's rows land in the ledger last: a batch replayed
    before that repeats the same alerts and figures, which readers drop, and
    one replayed after it finds nothing new.

    Lines of exports that are not known yet wait in ``<out>/waiting`` and are
    judged, by their own day of arrival, once their export's row has landed.
    Alerts given in between stand.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = spark.read.parquet(files_path)
        due = _waiting_lines(files, out)
        append_new(_unknown_lines(batch, files), f"{out}/waiting")
        rows = _first_arrivals(batch if due is None else batch.unionByName(due), files, out).persist()
        try:
            spend = enrich.spend_only(enrich.add_categories(rows, rules))
            sp, key = F.col("spend"), ["account_id", "category", "arrived"]
            now = spend.groupBy(*key).agg(
                F.count(F.lit(1)).alias("n"), F.sum(sp).cast("decimal(38,2)").alias("s"),
                F.sum(sp * sp).cast("decimal(38,4)").alias("ss")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            stats = read_if_written(spark, f"{out}/stats", _STATS)
            known = now if stats is None else now.unionByName(
                stats.where(F.col("batch_id") < batch_id).dropDuplicates([*key, "batch_id"]))
            # one row per day of arrival: a window of days, not of lines
            earlier = Window.partitionBy("account_id", "category").orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
            n, s, ss = (F.sum(c).over(earlier) for c in ("n", "s", "ss"))
            spread = (ss.cast("double") - s.cast("double") * s.cast("double") / n) / (n - 1)
            so_far = (known.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("n", "s", "ss")])
                      .select(*key, (s.cast("double") / n).alias("cat_mean"),
                              F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)))).alias("cat_std")))
            z = F.when(F.col("cat_std") != 0, (sp.cast("double") - F.col("cat_mean")) / F.col("cat_std"))
            alerts = (
                spend.join(so_far, key).withColumn("z_score", z)
                .where(F.abs(F.col("z_score")) > z_thresh)
                .select("account_id", "file_id", "line_no", "date", "category", "merchant",
                        "spend", "cat_mean", "cat_std", "z_score",
                        F.lit(batch_id).cast("bigint").alias("batch_id"))
            )
            alerts.write.mode("append").parquet(f"{out}/alerts")
            now.write.mode("append").parquet(f"{out}/stats")
            append_new(rows.select(*ingest.LEDGER_COLUMNS), f"{out}/ledger", partition_by=("month",))
            if due is not None:
                due.select("file_id").distinct().write.mode("append").parquet(f"{out}/settled")
        finally:
            rows.unpersist()
    return judge


def labelled(judge: BatchFn) -> BatchFn:
    """``judge`` over a stream's batches, with room between their labels."""
    return lambda batch, batch_id: judge(batch, batch_id * _BATCH_STEP)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    res = read_if_written(spark, f"{out}/alerts")
    if res is None:
        return spark.createDataFrame(
            [], "account_id bigint, file_id bigint, line_no int, date date, category string, "
                "merchant string, spend decimal(19,2), cat_mean double, cat_std double, "
                "z_score double, batch_id bigint")
    return res.dropDuplicates(["file_id", "line_no"])
