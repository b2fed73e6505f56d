"""A saved report that takes in later exports equals one made of all exports.

All lines are made up for the tests.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from passbook.plans import jobs
from passbook.sources.tables import save_partitions
from helpers import export, line, write_tables


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns or df.columns).collect())


def same_as_all(spark, root, prefix):
    ledger = jobs.add_categories(spark, root)
    assert rows_of(spark.table(f"{prefix}_ledger"), *ledger.columns) == rows_of(ledger)
    spend = jobs.monthly_category_spend_long(spark, root)
    assert rows_of(spark.table(f"{prefix}_spend"), *spend.columns) == rows_of(spend)


def test_refreshed_tables_equal_all_exports(spark, odd_dir):
    changed = jobs.report_refresh(spark, odd_dir, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "t_odd")
    assert changed.count() > 0
    same_as_all(spark, odd_dir, "t_odd")
    assert jobs.refresh_report(spark, odd_dir, prefix="t_odd").count() == 0  # nothing has landed since
    same_as_all(spark, odd_dir, "t_odd")


def test_changed_figures_by_hand(spark, tmp_path):
    lines = [
        line(1, 1, 7, "05/01/2024", "UPI-MEALDASH-a@b", wd="100.00"), line(1, 2, 7, "06/02/2024", "POS 1 SHOPNEST CITY", wd="40.00"),
        # the same January purchase again, with a second one beside it, and a new month
        line(2, 1, 7, "05/01/2024", "UPI-MEALDASH-a@b", wd="100.00"), line(2, 2, 7, "05/01/2024", "UPI-MEALDASH-a@b", wd="100.00"),
        line(2, 3, 7, "09/03/2024", "POS 1 PETROL CITY", wd="30.00"), line(2, 4, 7, "11/02/2024", "SALARY", dep="900.00"),
        line(3, 1, 8, "05/01/2024", "POS 1 PETROL CITY", wd="5.00"), line(3, 2, 8, "no date", "POS 1 PETROL CITY", wd="5.00"),
        line(4, 1, 8, "05/01/2024", "POS 1 PETROL CITY", wd="9.00")]
    files = [export(1, 7), export(2, 7), export(3, 8), export(4, 8, header=["Date"])]
    root = write_tables(spark, str(tmp_path), lines, files)
    first = spark.createDataFrame([(1,)], "file_id bigint")
    assert jobs.refresh_report(spark, root, first, "t_hand").count() == 2
    january = spark.table("t_hand_ledger").where("month = '2024-01'")
    assert [r.file_id for r in january.collect()] == [1]
    changed = jobs.refresh_report(spark, root, prefix="t_hand")
    assert rows_of(changed) == Counter([
        (7, "2024-01", "Food Delivery", Decimal("100.00"), Decimal("200.00"), 1, 2, True),
        (7, "2024-03", "Fuel", Decimal(0), Decimal("30.00"), 0, 1, False),
        (8, "2024-01", "Fuel", Decimal(0), Decimal("5.00"), 0, 1, False)])
    same_as_all(spark, root, "t_hand")


def test_a_run_that_died_before_its_record_is_made_good(spark, tmp_path):
    lines = [line(1, 1, 7, "05/01/2024", "UPI-MEALDASH-a@b", wd="100.00"), line(2, 1, 7, "05/01/2024", "UPI-MEALDASH-a@b", wd="100.00"),
             line(2, 2, 7, "05/01/2024", "UPI-MEALDASH-a@b", wd="100.00")]
    root = write_tables(spark, str(tmp_path), lines, [export(1, 7), export(2, 7)])
    jobs.refresh_report(spark, root, prefix="t_died")
    spark.sql("CREATE OR REPLACE VIEW t_died_exports AS SELECT 1L AS file_id")  # as if export 2 had not been recorded
    jobs.refresh_report(spark, root, prefix="t_died")
    same_as_all(spark, root, "t_died")


def test_no_exports_give_empty_tables(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), [], [])
    assert jobs.report_refresh(spark, root, prefix="t_none").count() == 0
    assert spark.table("t_none_ledger").count() == spark.table("t_none_spend").count() == 0


def test_other_partitions_stay_as_they_are(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    save_partitions(first, "t_parts", "part")
    files = set(spark.table("t_parts").where("part = 'a'").inputFiles())
    found = save_partitions(spark.createDataFrame([(3, "b"), (4, "c")], "n int, part string"), "t_parts", "part")
    assert rows_of(found) == Counter([(1, "a"), (3, "b"), (4, "c")])
    assert set(found.where("part = 'a'").inputFiles()) == files
