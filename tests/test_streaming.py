"""Streaming ingest resumes from saved progress without losing or repeating
lines, accepts late lines, and equals the batch result."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from passbook.operators import aggregates, enrich, ingest
from passbook.plans.workspace import Workspace
from passbook.streaming import deliveries
from passbook.streaming import ingest as stream
from passbook.streaming import jobs as streaming_jobs

from helpers import FILE_SCHEMA, T0, export, line, write_tables


def _landing(spark, odd_dir, folder, parts):
    """Splits the odd-rows lines into ``parts`` arrival slices by received_at
    and returns a writer that lands slice ``i`` as its own file."""
    lines = spark.read.parquet(f"{odd_dir}/statement_lines.parquet")
    ranked = lines.withColumn("slice", F.ntile(parts).over(
        Window.orderBy("received_at", "file_id", "line_no")))

    def land(i):
        (ranked.where(F.col("slice") == i + 1).drop("slice").coalesce(1)
         .write.parquet(f"{folder}/slice={i:03d}"))
    return lines, land


def test_resume_after_stop_gives_the_batch_table(spark, odd_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines, land = _landing(spark, odd_dir, landing, 4)
    files_path = f"{odd_dir}/statement_files.parquet"
    schema = lines.schema

    def run():
        q = stream.run_stream(stream.line_stream(spark, landing, schema=schema, max_files_per_trigger=1),
                              stream.ingest_process(files_path, out), f"{out}/_progress")
        q.awaitTermination()

    land(0)
    land(1)
    run()                       # stops after the first two slices
    first = stream.read_ledger(spark, out).count()
    land(2)
    land(3)
    # a re-delivery of some early lines arrives late, in its own file
    lines.limit(50).coalesce(1).write.parquet(f"{landing}/slice=999")
    run()                       # resumes: only the new files are read
    got = Counter(tuple(r) for r in stream.read_ledger(spark, out).collect())
    want = Counter(tuple(r) for r in ingest.statement_ingest(
        lines, spark.read.parquet(files_path)).collect())
    assert 0 < first < sum(want.values())
    assert got == want


def test_replayed_batch_adds_nothing(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    lines = spark.read.parquet(f"{odd_dir}/statement_lines.parquet")
    process = stream.ingest_process(f"{odd_dir}/statement_files.parquet", out)
    process(lines, 0)
    once = stream.read_ledger(spark, out).count()
    process(lines, 0)           # the same batch again, as after a crash
    assert stream.read_ledger(spark, out).count() == once


def test_monthly_spend_stream_equals_batch(spark, odd_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines, land = _landing(spark, odd_dir, landing, 3)
    for i in range(3):
        land(i)
    ws = Workspace(spark, odd_dir)
    q = stream.run_stream(
        stream.line_stream(spark, landing, schema=lines.schema, max_files_per_trigger=1),
        stream.monthly_spend_process(f"{odd_dir}/statement_files.parquet", ws.rules, out),
        f"{out}/_progress")
    q.awaitTermination()
    got = Counter(tuple(r) for r in stream.read_monthly_spend(spark, out).collect())
    want = Counter(tuple(r) for r in aggregates.monthly_category_spend_long(
        enrich.spend_rows(ws.ledger, ws.rules)).collect())
    assert got == want


def test_lines_that_beat_their_export_row_reach_the_ledger(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    lines, files = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("statement_lines", "statement_files"))
    files.where("file_id % 3 > 0").write.parquet(str(tmp_path / "early"))
    stream.ingest_process(str(tmp_path / "early"), out)(lines, 0)
    want = Counter(tuple(r) for r in ingest.statement_ingest(lines, files).collect())
    assert stream.read_ledger(spark, out).count() < sum(want.values())
    for _ in range(2):
        stream.take_in_waiting(spark, f"{odd_dir}/statement_files.parquet", out)
        assert Counter(tuple(r) for r in stream.read_ledger(spark, out).collect()) == want


def test_alerts_do_not_depend_on_the_batches(spark, odd_dir, tmp_path):
    ws = Workspace(spark, odd_dir)
    files_path = f"{odd_dir}/statement_files.parquet"
    lines = spark.read.parquet(f"{odd_dir}/statement_lines.parquet")
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = F.coalesce(F.col("received_at") <= F.lit(cut), F.lit(True))

    def alerts(name, batches):
        out = str(tmp_path / name)
        for batch_id, batch in batches:
            stream.outlier_alert_process(files_path, ws.rules, out)(batch, batch_id)
        rows = stream.read_alerts(spark, out).collect()
        return {(r.file_id, r.line_no): round(r.z_score, 6) for r in rows}

    halves = [(0, lines.where(early)), (1, lines.where(~early))]
    whole = alerts("whole", [(0, lines)])
    assert whole and whole == alerts("halves", halves)
    assert whole == alerts("replayed", [halves[0], *halves, halves[1]])


def test_an_alert_judges_by_what_was_known(spark, tmp_path):
    """Spend of 10 and 12 arrived before; 500 is unusual, and so is a second
    500 the same day. A copy in a later export doesn't alert again."""
    days = [T0 + dt.timedelta(days=k) for k in range(4)]
    lines = [line(1, k, 7, f"0{k}/01/2024", "CORNER CAFE", wd=str(10 + k % 2 * 2), received=days[0]) for k in range(1, 7)]
    lines += [line(2, k, 7, "09/01/2024", "CORNER CAFE", wd="500", received=days[1]) for k in (1, 2)]
    lines += [line(3, 1, 7, "09/01/2024", "CORNER CAFE", wd="500", received=days[2])]
    root = write_tables(spark, str(tmp_path / "landed"), lines, [export(k, 7) for k in (1, 2, 3)])
    found = streaming_jobs.streaming_outlier_alerts(spark, root, str(tmp_path / "out")).collect()
    assert {(r.file_id, r.line_no, r.cat_mean) for r in found} == {(2, 1, 11.0), (2, 2, 11.0)}


def test_late_files_with_old_timestamps_are_read(spark, tmp_path):
    """A file that lands after a stop counts, however old its timestamp."""
    source = tmp_path / "lines.parquet"
    spark.range(3).coalesce(1).write.parquet(str(source))

    def run() -> int:
        rows = []
        query = stream.run_stream(stream.line_stream(spark, str(source), spark.range(1).schema),
                                  lambda batch, _: rows.extend(batch.collect()), str(tmp_path / "progress"))
        query.awaitTermination()
        return len(rows)

    assert run() == 3
    spark.range(4).coalesce(1).write.mode("append").parquet(str(source))
    newest = max(source.glob("part-*"), key=lambda p: p.stat().st_mtime_ns)
    long_ago = newest.stat().st_mtime - 400 * 86_400
    os.utime(newest, (long_ago, long_ago))
    assert run() == 4


@pytest.mark.parametrize("name", ["streaming_ingest", "streaming_monthly_spend", "streaming_outlier_alerts"])
def test_lines_before_their_export_row_count_after_a_resume(spark, tmp_path, name):
    """First no export is known, then all are and no new lines follow."""
    job = getattr(streaming_jobs, name)
    days = [T0 + dt.timedelta(days=k) for k in range(3)]
    lines = [line(1, k, 7, f"0{k}/01/2024", "CORNER CAFE", wd=str(10 + k % 2 * 2), received=days[0]) for k in range(1, 7)]
    lines += [line(2, 1, 7, "09/01/2024", "CORNER CAFE", wd="500", received=days[1])]
    root, out = write_tables(spark, str(tmp_path / "landed"), lines, []), str(tmp_path / "out")
    assert job(spark, root, out).count() == 0
    spark.createDataFrame([export(1, 7), export(2, 7)], FILE_SCHEMA).write.mode("append").parquet(f"{root}/statement_files.parquet")
    resumed = sorted(map(str, job(spark, root, out).drop("batch_id").collect()))
    assert resumed and resumed == sorted(map(str, job(spark, root).drop("batch_id").collect()))


def test_deliveries_equal_a_plain_walk(spark, odd_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines, land = _landing(spark, odd_dir, landing, 3)
    process = deliveries.delivery_process(out)
    for i in (0, 1, 2):
        land(i)
        stream.run_stream(stream.line_stream(spark, landing, schema=lines.schema, max_files_per_trigger=1),
                          process, f"{out}/_progress").awaitTermination()
    process(spark.read.parquet(f"{landing}/slice=002"), 2)  # replayed, as after a crash
    expected = []
    for account, at, file_id in sorted((r.account_id, r.received_at, r.file_id) for r in lines.collect()):
        if not expected or expected[-1][0] != account or at - expected[-1][2] > dt.timedelta(days=7):
            expected.append([account, at, at, set(), 0])
        expected[-1][2] = at
        expected[-1][3].add(file_id)
        expected[-1][4] += 1
    found = deliveries.read_deliveries(spark, out).collect()
    assert sorted(map(tuple, found)) == [(a, s, e, len(f), n) for a, s, e, f, n in expected]


def test_alerts_find_first_arrivals_with_one_shuffle_of_the_distinct_lines(spark, odd_dir, tmp_path):
    lines, files = (spark.read.parquet(f"{odd_dir}/statement_{name}.parquet") for name in ("lines", "files"))
    plan = stream._first_arrivals(lines, files, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # to remove repeated deliveries, and to compare exports
