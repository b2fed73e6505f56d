"""Saved tables: saving again replaces what readers see, and deletes nothing."""

import os
import re
import time

from passbook.plans import jobs
from passbook.sources.tables import SHUFFLE_CLEANUP, save_table, shared_copy


def test_saving_again_replaces_what_readers_see(spark):
    first = save_table(spark.range(3).withColumnRenamed("id", "x"), "numbers")
    before = first.inputFiles()
    rows = spark.range(5).selectExpr("id AS x", "concat('2024-0', id % 2 + 1) AS part")
    assert save_table(rows, "numbers", partition_by=("part",)).dtypes == rows.dtypes
    assert sorted(map(tuple, spark.table("numbers").collect())) == sorted(map(tuple, rows.collect()))
    assert first.count() == 3 and all(os.path.exists(f.removeprefix("file:")) for f in before)
    assert save_table(rows.where("false"), "numbers", partition_by=("part",)).count() == 0


def test_a_second_run_leaves_each_row_once(spark, odd_dir):
    for job, table in ((jobs.statement_ingest, "passbook_ingested"), (jobs.enriched_ledger_write, "passbook_enriched_ledger"),
                       (jobs.account_statement_export, "passbook_statement_export")):
        rows = job(spark, odd_dir).count()
        assert job(spark, odd_dir).count() == rows == spark.table(table).count()


def test_a_partitioned_table_is_computed_once(spark, monkeypatch):
    """Whether it has rows is read from what was written."""
    asked = []
    df = spark.range(3).selectExpr("id", "'a' AS part")
    is_empty = type(df).isEmpty
    monkeypatch.setattr(type(df), "isEmpty", lambda self: asked.append(self.inputFiles()) or is_empty(self))
    assert save_table(df, "t_once", ("part",)).count() == 3
    assert all(asked)


def test_a_copy_leaves_no_shuffled_data_behind(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return set(re.findall(r"shuffle_\d+_\d+_\d+", files.mkString(" ")))

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP, None)
    copy = shared_copy(spark.range(1000).repartition(3, "id"), "numbers_copy")
    until = time.monotonic() + 10
    while not shuffled() <= before and time.monotonic() < until:  # removed in the background
        time.sleep(0.1)
    assert shuffled() <= before
    assert copy.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
