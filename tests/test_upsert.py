"""Merging exports into the persisted ledger: any order, repeats, and a run
that died before recording its merge."""

from collections import Counter

from pyspark.sql import functions as F

from passbook.operators import upsert
from passbook.plans.workspace import Workspace


def _ledger_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_any_order_and_repeats_give_the_full_ledger(spark, odd_dir, tmp_path):
    ws = Workspace(spark, odd_dir)
    lines, files = ws.tables.lines, ws.tables.files
    cut = files.agg(F.percentile_approx("uploaded_at", 0.5)).first()[0]
    early = files.where(F.col("uploaded_at") <= F.lit(cut)).select("file_id")
    late = files.where(F.col("uploaded_at") > F.lit(cut)).select("file_id")
    want = _ledger_rows(ws.ledger)

    a = str(tmp_path / "a")
    for batch in (early, late):
        upsert.merge_files(spark, a, lines, files, batch)
    b = str(tmp_path / "b")
    for batch in (late, early, late, files.select("file_id")):
        upsert.merge_files(spark, b, lines, files, batch)
    assert _ledger_rows(upsert.current_ledger(spark, a)) == want
    assert _ledger_rows(upsert.current_ledger(spark, b)) == want


def test_a_run_without_its_merge_record_adds_nothing(spark, odd_dir, tmp_path):
    ws = Workspace(spark, odd_dir)
    lines, files = ws.tables.lines, ws.tables.files
    state = str(tmp_path / "state")
    upsert.merge_files(spark, state, lines, files, files.select("file_id").limit(5))
    before = _ledger_rows(upsert.current_ledger(spark, state))
    # rows of a run that died after writing its rows but before its record
    ws.ingested.write.partitionBy("month").parquet(f"{state}/ingested/run=99999999T000000000000-dead0000")
    assert _ledger_rows(upsert.current_ledger(spark, state)) == before
    # the restarted merge picks the remaining exports up
    upsert.merge_files(spark, state, lines, files, files.select("file_id"))
    assert _ledger_rows(upsert.current_ledger(spark, state)) == _ledger_rows(ws.ledger)
