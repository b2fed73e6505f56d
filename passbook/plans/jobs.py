"""Ready-to-run analyses over a folder of landed statement tables.

Each function takes a ``SparkSession`` and the folder holding the landed
tables (see :mod:`passbook.sources.tables`), or a
:class:`~passbook.plans.workspace.Workspace`, which several analyses can share
and which can start from a saved ledger. It returns a DataFrame. The ones whose
job is to save tables (ingest, de-duplication, quarantine, enriched ledger, ...)
save them when called, in place of what an earlier run saved under the same
name, and return the saved table. Parameters have the defaults the reports use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.functions import category, merchant, parse_day_first_date, parse_money
from passbook.functions import UNCATEGORIZED, clean_text, null_if_na
from passbook.operators import aggregates as agg
from passbook.operators import (
    approx, cash_flow, dedup, drill_down, enrich, entities, export_quality, habits, ingest, labels, merchant_names, outliers, refresh, refunds, reports,
    rule_review, sequence, series, upsert,
)
from passbook.operators.enrich import ENRICHED_COLUMNS, INCOME_LIKE, SPEND_COLUMNS, load_rules
from passbook.plans.workspace import Workspace
from passbook.sources.csv import CSV_OPTIONS, bank_layout, statement_fields
from passbook.sources.tables import gathered_by, save_partitions, save_table, scratch_folder, shared_copy

#: A folder of landed tables, or a workspace over one.
Source = str | Workspace


# --------------------------------------------------------------------------- landing

def read_statement_text(spark: SparkSession, root: Source) -> DataFrame:
    """Raw statement fields of every distinct landed line, missing-value
    tokens read as null."""
    ws = Workspace.at(spark, root)
    return ingest.read_statement_text(ingest.distinct_lines(ws.tables.lines))


def parse_dates(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    lines = ingest.distinct_lines(ws.tables.lines)
    return lines.select(
        "file_id", "line_no",
        parse_day_first_date(null_if_na(F.col("txn_date"))).alias("date"),
        parse_day_first_date(null_if_na(F.col("value_dt"))).alias("value_date"),
    )


def parse_amounts(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    lines = ingest.distinct_lines(ws.tables.lines)
    return lines.select(
        "file_id", "line_no",
        parse_money(null_if_na(F.col("withdrawal_amt"))).alias("withdrawal"),
        parse_money(null_if_na(F.col("deposit_amt"))).alias("deposit"),
        parse_money(null_if_na(F.col("closing_balance"))).alias("closing_balance"),
    )


def normalize_text(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    lines = ingest.distinct_lines(ws.tables.lines)
    return lines.select(
        "file_id", "line_no",
        clean_text(null_if_na(F.col("narration"))).alias("narration"),
        clean_text(null_if_na(F.col("ref_no"))).alias("ref_no"),
    )


def header_validation(spark: SparkSession, root: Source) -> DataFrame:
    return ingest.header_validation(Workspace.at(spark, root).tables.files)


def export_quality_report(spark: SparkSession, root: Source) -> DataFrame:
    """Per export, what cannot be read in it or does not add up."""
    tables = Workspace.at(spark, root).tables
    return export_quality.export_quality_report(shared_copy(export_quality.checked_lines(tables.lines), "checked_lines"), tables.files)


def file_quarantine(spark: SparkSession, root: Source, table: str = "passbook_quarantine") -> DataFrame:
    """Lines of rejected or unknown exports, with the reason, saved as their
    own table."""
    return save_table(ingest.quarantined(Workspace.at(spark, root).classified), table)


def load_audit(spark: SparkSession, root: Source) -> DataFrame:
    return ingest.drop_audit(Workspace.at(spark, root).classified)


def drop_invalid_dates(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).dated.select("file_id", "line_no", "date")


def statement_ingest(spark: SparkSession, root: Source, prefix: str = "passbook") -> DataFrame:
    """The full ingest run: validates export headers and saves the lines of
    rejected exports as ``<prefix>_quarantine``, the per-export count of lines
    dropped for a bad date as ``<prefix>_load_audit`` and the tidy rows as
    ``<prefix>_ingested``, which it returns."""
    classified = shared_copy(Workspace.at(spark, root).classified, "classified")  # three tables from one parse
    save_table(ingest.quarantined(classified), f"{prefix}_quarantine")
    save_table(ingest.drop_audit(classified), f"{prefix}_load_audit")
    return save_table(ingest.accepted_dated(classified).select(*ingest.LEDGER_COLUMNS), f"{prefix}_ingested")


def duplicate_lines(spark: SparkSession, root: Source) -> DataFrame:
    return dedup.duplicate_lines(Workspace.at(spark, root).dated)


# --------------------------------------------------------------------------- ledger

def ledger_dedup(spark: SparkSession, root: Source, table: str = "passbook_ledger") -> DataFrame:
    """The de-duplicated ledger, saved as a table."""
    ws = Workspace.at(spark, root)
    return save_table((ws.new_ledger() if ws.saved is None else ws.saved).select(*ingest.LEDGER_COLUMNS), table)


def tidy_projection(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).ledger.select(*ingest.LEDGER_COLUMNS)


def signed_amount(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).ledger.select("file_id", "line_no", "amount")


def transaction_direction(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).ledger.select("file_id", "line_no", "direction")


def month_key(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).ledger.select("file_id", "line_no", "month")


def chronological(spark: SparkSession, root: Source, n: int = 5) -> DataFrame:
    return sequence.chronological(Workspace.at(spark, root).ledger, n)


def running_balance(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    return sequence.running_balance(ws.ledger, ws.tables.accounts)


def balance_reconciliation(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    return sequence.balance_reconciliation(ws.ledger_rows, ws.tables.accounts)


# --------------------------------------------------------------------------- enrichment

def categorize(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    return ws.ledger.select("file_id", "line_no", category("narration", ws.rules).alias("category"))


def extract_merchant(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).ledger.select(
        "file_id", "line_no", merchant("narration").alias("merchant"))


def add_categories(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).enriched


def spend_only(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).spend.select(*SPEND_COLUMNS)


def uncategorized_rows(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    return sequence.uncategorized_rows(Workspace.at(spark, root).enriched, n)


def uncategorized_share(spark: SparkSession, root: Source) -> DataFrame:
    return agg.uncategorized_share(Workspace.at(spark, root).enriched)


def category_counts(spark: SparkSession, root: Source) -> DataFrame:
    return agg.category_counts(Workspace.at(spark, root).enriched)


def payment_type_mix(spark: SparkSession, root: Source) -> DataFrame:
    return agg.payment_type_mix(Workspace.at(spark, root).ledger)


def value_date_lag(spark: SparkSession, root: Source) -> DataFrame:
    return agg.value_date_lag(Workspace.at(spark, root).ledger)


# --------------------------------------------------------------------------- money

def summary_stats(spark: SparkSession, root: Source) -> DataFrame:
    return agg.summary_stats(Workspace.at(spark, root).ledger)


def account_summary(spark: SparkSession, root: Source) -> DataFrame:
    return agg.summary_stats(Workspace.at(spark, root).ledger, by=("account_id",))


def account_month_panel(spark: SparkSession, root: Source) -> DataFrame:
    return agg.account_month_panel(Workspace.at(spark, root).ledger)


def cumulative_savings(spark: SparkSession, root: Source) -> DataFrame:
    return agg.cumulative_savings(Workspace.at(spark, root).ledger)


def statement_gaps(spark: SparkSession, root: Source) -> DataFrame:
    return agg.statement_gaps(Workspace.at(spark, root).ledger)


def monthly_income(spark: SparkSession, root: Source) -> DataFrame:
    return agg.monthly_income(Workspace.at(spark, root).ledger)


def monthly_spend(spark: SparkSession, root: Source) -> DataFrame:
    return agg.monthly_spend(Workspace.at(spark, root).spend)


def monthly_category_spend_long(spark: SparkSession, root: Source) -> DataFrame:
    return agg.monthly_category_spend_long(Workspace.at(spark, root).spend)


def monthly_category_spend(spark: SparkSession, root: Source) -> DataFrame:
    """Month by category matrix per account: one column per spend category
    (the rule categories other than income, in rule order, then
    ``Uncategorized``), 0 where an account month has none; months with spend
    only."""
    ws = Workspace.at(spark, root)
    names = [c for c, _ in ws.rules if c not in INCOME_LIKE] + [UNCATEGORIZED]
    categories = list(dict.fromkeys(names))
    return agg.monthly_category_spend(ws.spend, categories, by=("account_id",))


def monthly_net_savings(spark: SparkSession, root: Source) -> DataFrame:
    return agg.monthly_net_savings(Workspace.at(spark, root).enriched)


def savings_split(spark: SparkSession, root: Source) -> DataFrame:
    return agg.savings_split(Workspace.at(spark, root).enriched)


def category_share_by_month(spark: SparkSession, root: Source) -> DataFrame:
    return agg.category_share_by_month(Workspace.at(spark, root).spend)


def month_report(spark: SparkSession, root: Source, month: str | None = None) -> DataFrame:
    """Category spend of one month. Without ``month``, the latest month with
    spend in the data is used."""
    ws = Workspace.at(spark, root)
    chosen = F.lit(month) if month is not None else ws.spend.select(F.max("month")).scalar()
    return agg.month_report(ws.spend, chosen)


def recent_months(spark: SparkSession, root: Source, n: int = 5) -> DataFrame:
    return agg.recent_months(Workspace.at(spark, root).spend, n)


def category_totals(spark: SparkSession, root: Source) -> DataFrame:
    return agg.category_totals(Workspace.at(spark, root).spend)


def top_merchants(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    return agg.top_merchants(Workspace.at(spark, root).spend, n)


def top_merchants_overall(spark: SparkSession, root: Source, n: int = 10) -> DataFrame:
    return agg.top_merchants_overall(Workspace.at(spark, root).spend, n)


# --------------------------------------------------------------------------- outliers

def category_stats(spark: SparkSession, root: Source) -> DataFrame:
    return outliers.category_stats(Workspace.at(spark, root).spend)


def spend_zscores(spark: SparkSession, root: Source) -> DataFrame:
    return Workspace.at(spark, root).scored


def detect_outliers(spark: SparkSession, root: Source, z_thresh: float = 2.0) -> DataFrame:
    return outliers.detect_outliers(Workspace.at(spark, root).scored, z_thresh)


def outlier_count(spark: SparkSession, root: Source, z_thresh: float = 2.0) -> DataFrame:
    return outliers.outlier_count(Workspace.at(spark, root).scored, z_thresh)


def spend_distribution(spark: SparkSession, root: Source, z_thresh: float = 2.0) -> DataFrame:
    return outliers.spend_distribution(Workspace.at(spark, root).scored, z_thresh)


def top_outliers(spark: SparkSession, root: Source, k: int = 10) -> DataFrame:
    return outliers.top_outliers(Workspace.at(spark, root).scored, k)


def top_outliers_formatted(spark: SparkSession, root: Source, k: int = 20) -> DataFrame:
    return outliers.format_outliers(outliers.top_outliers(Workspace.at(spark, root).scored, k))


# --------------------------------------------------------------------------- labels

def label_resolution(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    return labels.label_resolution(ws.tables.labels, ws.tables.rules)


def rule_accuracy(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    resolved = labels.label_resolution(ws.tables.labels, ws.tables.rules)
    return labels.rule_accuracy(resolved, ws.dated, ws.rules)


def narration_category_model(spark: SparkSession, root: Source, out: str | None = None) -> DataFrame:
    """Predicted category of every ledger row from a model trained on
    people's labels. The model and the held-out accuracy of model and rules
    are written under ``out`` (a new folder in the shared working folder by
    default); the accuracy table is ``<out>/accuracy``."""
    ws = Workspace.at(spark, root)
    out = out or scratch_folder(spark, "narration_category_model")
    resolved = labels.label_resolution(ws.tables.labels, ws.tables.rules)
    labelled = labels.labelled_lines(ws.parsed, resolved)
    labelled = shared_copy(labelled, "labelled_lines")
    predictions, accuracy = labels.narration_category_model(
        ws.ledger, labelled, ws.rules, model_path=f"{out}/model")
    accuracy.write.parquet(f"{out}/accuracy")
    return predictions


def category_rule_hits(spark: SparkSession, root: Source) -> DataFrame:
    """Per rule keyword, the ledger rows it matches, decides and is needed for."""
    ws = Workspace.at(spark, root)
    return rule_review.category_rule_hits(ws.ledger, ws.tables.rules)


def keyword_suggestions(spark: SparkSession, root: Source) -> DataFrame:
    """Words that would improve the rules, learned from people's labels."""
    ws = Workspace.at(spark, root)
    resolved = labels.label_resolution(ws.tables.labels, ws.tables.rules)
    return rule_review.keyword_suggestions(resolved, ws.parsed, ws.rules)


def rule_change_impact(spark: SparkSession, root: Source, edited: DataFrame | None = None) -> DataFrame:
    """Rows and money that would change category under ``edited`` rules (a table
    like ``category_rules``). By default, the rules with the best of
    :func:`keyword_suggestions` put first."""
    ws = Workspace.at(spark, root)
    changed = load_rules(edited) if edited is not None else rule_review.with_first_suggestion(keyword_suggestions(spark, ws), ws.rules)
    return rule_review.rule_change_impact(ws.ledger, ws.rules, changed)


def corrected_ledger(spark: SparkSession, root: Source, table: str = "passbook_corrected_ledger") -> DataFrame:
    """The saved categorized ledger with people's corrections, saved as its own
    table. Without a saved ledger in the workspace, one is saved first."""
    ws = Workspace.at(spark, root)
    resolved = labels.label_resolution(ws.tables.labels, ws.tables.rules)
    lines = ws.parsed
    saved = ws.enriched if ws.categorized else enriched_ledger_write(spark, ws)
    return save_table(rule_review.corrected_ledger(saved, lines, resolved), table)


# --------------------------------------------------------------------------- habits

def recurring_payments(spark: SparkSession, root: Source) -> DataFrame:
    return habits.recurring_payments(Workspace.at(spark, root).spend)


def monthly_average_balance(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    return habits.monthly_average_balance(ws.ledger, ws.tables.accounts)


def spend_change_points(spark: SparkSession, root: Source) -> DataFrame:
    """Months in which an account's spend in a category moved to a new level."""
    ws = Workspace.at(spark, root)
    return series.spend_change_points(series.monthly_series(ws.ledger, ws.spend))


def spend_forecast(spark: SparkSession, root: Source) -> DataFrame:
    """Each account's spend per category in the next three months, with the
    error on the last three."""
    ws = Workspace.at(spark, root)
    return series.spend_forecast(series.monthly_series(ws.ledger, ws.spend))


def balance_at_upload(spark: SparkSession, root: Source) -> DataFrame:
    """Each account's balance when each of its exports landed."""
    ws = Workspace.at(spark, root)
    return cash_flow.balance_at_upload(ws.ledger, ws.tables.files, ws.tables.accounts)


def quick_cash_outs(spark: SparkSession, root: Source, min_in: int = 10_000) -> DataFrame:
    """Money that leaves an account within three days of coming in."""
    return cash_flow.quick_cash_outs(Workspace.at(spark, root).ledger, min_in)


# --------------------------------------------------------------------------- drill-down

def spend_cube(spark: SparkSession, root: Source) -> DataFrame:
    """Spend by every mix of account, quarter, category and payment type."""
    return drill_down.spend_cube(Workspace.at(spark, root).spend)


def spend_sketches(spark: SparkSession, root: Source, from_date: dt.date = dt.date(2023, 4, 1), to_date: dt.date = dt.date(2024, 3, 31),
                   table: str = "passbook_spend_summaries") -> DataFrame:
    """Spend quantiles and distinct merchants per category for a range of days.
    The daily summaries are saved as a table; :func:`drill_down.spend_between`
    answers for any other range from it."""
    saved = save_table(drill_down.daily_summaries(Workspace.at(spark, root).spend), table)
    return drill_down.spend_between(saved, from_date, to_date)


# --------------------------------------------------------------------------- approximate

def approx_spend_quantiles(spark: SparkSession, root: Source) -> DataFrame:
    return approx.approx_spend_quantiles(Workspace.at(spark, root).spend)


def approx_distinct_merchants(spark: SparkSession, root: Source) -> DataFrame:
    return approx.approx_distinct_merchants(Workspace.at(spark, root).spend)


def approx_top_merchants(spark: SparkSession, root: Source, n: int = 20) -> DataFrame:
    return approx.approx_top_merchants(Workspace.at(spark, root).spend, n)


def merchant_entity_resolution(spark: SparkSession, root: Source) -> DataFrame:
    ws = Workspace.at(spark, root)
    return entities.resolve_entities(shared_copy(entities.merchant_nodes(ws.spend), "merchants"))


def misspelt_merchants(spark: SparkSession, root: Source) -> DataFrame:
    """Merchant names that are probably misspellings of a commoner one."""
    counts = merchant_names.merchant_counts(Workspace.at(spark, root).spend)
    return merchant_names.misspelt_names(shared_copy(counts, "merchants"))


# --------------------------------------------------------------------------- reports and tables

def console_analysis(spark: SparkSession, root: Source, top_n: int = 10) -> DataFrame:
    """The command-line run for every account as one long table."""
    ws = Workspace.at(spark, root)
    return reports.stack_sections(reports.console_sections(ws.enriched_rows, top_n))


def report_tables(spark: SparkSession, root: Source, out: str | None = None) -> DataFrame:
    """The report's data. The enriched ledger is written once and every
    section reads that copy; each section is also written as its own table
    under ``out`` (``<out>/<section>``)."""
    ws = Workspace.at(spark, root)
    out = out or scratch_folder(spark, "report_tables")
    sections = reports.report_sections(ws.enriched_rows)
    for name, df in sections.items():
        df.write.parquet(f"{out}/{name}")
    return reports.stack_sections({n: spark.read.parquet(f"{out}/{n}") for n in sections})


def enriched_ledger_write(spark: SparkSession, root: Source, table: str = "passbook_enriched_ledger") -> DataFrame:
    """The categorized ledger, saved as a table partitioned by month. Analyses
    can start from it: ``Workspace(spark, root, ledger=spark.table(table))``."""
    ws = Workspace.at(spark, root)
    rows = enrich.add_categories(ws.new_ledger(by_month=True), ws.rules) if ws.saved is None else gathered_by(ws.enriched, "month")
    return save_table(rows.select(*ENRICHED_COLUMNS), table, partition_by=("month",)).select(*ENRICHED_COLUMNS)


def refresh_report(spark: SparkSession, root: Source, exports: DataFrame | None = None, prefix: str = "passbook_report") -> DataFrame:
    """Takes exports that have landed since the last run (all, or those among
    ``exports``) into the saved ledger and monthly spend, and returns the spend
    figures that changed.

    The tables are ``<prefix>_ledger`` and ``<prefix>_spend``, both partitioned by
    month, and ``<prefix>_exports``, the exports they hold. Only months that the new
    exports have rows of are read and replaced. The exports are recorded last, so a
    run that dies half-way is made good by the next. Saved rows keep the category
    that the rules gave them then."""
    ws = Workspace.at(spark, root)
    ledger_name, spend_name, exports_name = (f"{prefix}_{part}" for part in ("ledger", "spend", "exports"))
    files = ws.tables.files if exports is None else ws.tables.files.join(exports, "file_id", "left_semi")
    taken = spark.table(exports_name) if spark.catalog.tableExists(exports_name) else spark.createDataFrame([], "file_id bigint")
    new = shared_copy(files.join(taken, "file_id", "left_anti"), "new_exports")
    rows = ingest.statement_ingest(ws.tables.lines.join(new, "file_id", "left_semi"), new)
    arrived = shared_copy(enrich.add_categories(rows, ws.rules).select(*ENRICHED_COLUMNS), "new_rows")
    months = F.col("month").isin([r.month for r in arrived.select("month").distinct().collect()])  # one value per calendar month

    if not spark.catalog.tableExists(ledger_name):
        save_partitions(arrived.limit(0), ledger_name, "month")
    if not spark.catalog.tableExists(spend_name):
        save_partitions(agg.monthly_category_spend_long(enrich.spend_only(arrived.limit(0))), spend_name, "month")
    saved = spark.table(ledger_name).where(months)
    reported = shared_copy(saved.select("account_id", "month").distinct(), "reported_months")
    before = shared_copy(spark.table(spend_name).where(months), "reported_spend")

    ledger = save_partitions(refresh.merged_months(saved, arrived), ledger_name, "month", gathered=True).where(months)
    spend = save_partitions(agg.monthly_category_spend_long(enrich.spend_only(ledger)), spend_name, "month").where(months)
    changed = save_table(refresh.changed_figures(before, spend, reported), f"{prefix}_changes")
    save_table(taken.select("file_id").union(new.select("file_id")), exports_name)
    return changed


def report_refresh(spark: SparkSession, root: Source, cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
                   prefix: str = "passbook_refreshed") -> DataFrame:
    """Saves the report as it stood at ``cutoff``, takes in the exports uploaded
    since, and returns the figures that these changed. Starts anew each time;
    :func:`refresh_report` goes on from what is saved."""
    ws = Workspace.at(spark, root)
    for part in ("ledger", "spend"):
        spark.sql(f"DROP TABLE IF EXISTS {prefix}_{part}")  # the name only: its files stay
    spark.sql(f"DROP VIEW IF EXISTS {prefix}_exports")
    refresh_report(spark, ws, ws.tables.files.where(F.col("uploaded_at") < F.lit(cutoff)), prefix)
    return refresh_report(spark, ws, prefix=prefix)


def refund_matching(spark: SparkSession, root: Source) -> DataFrame:
    """Each merchant refund with the purchase it reverses."""
    return refunds.refund_matching(Workspace.at(spark, root).ledger)


def account_statement_export(spark: SparkSession, root: Source, table: str = "passbook_statement_export") -> DataFrame:
    """Every account's ledger as CSV statements in the bank's layout, saved as
    the table's files (``spark.table(table).inputFiles()``); returns the rows
    as written."""
    ledger = Workspace.at(spark, root).ledger
    save_table(bank_layout(ledger), table, ("account_id",), "csv", **CSV_OPTIONS)
    return statement_fields(sequence.positions(ledger), "position").select(
        "account_id", "position", "file_id", "line_no", *ingest.RAW_FIELDS)


def ledger_upsert(spark: SparkSession, root: Source, state: str | None = None) -> DataFrame:
    """Merge all exports into a persisted ledger one upload year at a time,
    newest year first, then merge the newest year once more, and return the
    persisted ledger. The result equals the ledger of all exports whatever
    the order of the batches and however often one is repeated.

    The years are read on the driver: one value per calendar year."""
    ws = Workspace.at(spark, root)
    state = state or scratch_folder(spark, "ledger_upsert")
    files = ws.tables.files.withColumn("_year", F.year("uploaded_at"))
    years = [r[0] for r in files.select("_year").distinct().orderBy(F.desc("_year")).collect()]
    for y in [*years, *years[:1]]:
        batch = files.where(F.col("_year") == F.lit(y)).select("file_id")
        upsert.merge_files(spark, state, ws.tables.lines, ws.tables.files, batch)
    return upsert.current_ledger(spark, state)
