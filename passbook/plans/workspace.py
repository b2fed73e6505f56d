"""The chain of lazy DataFrames every analysis starts from.

``Workspace(spark, root)`` reads the landed tables under ``root`` and exposes
the stages as lazy DataFrames::

    lines, files ─► dated rows ─► ledger ─► enriched ─► spend ─► scored

Each property is built once per workspace, so analyses that share a workspace
share its work. Landed lines are parsed once: the ledger is written to the shared
working folder and read back from there. Such copies are removed when the
application ends.

Given a saved ledger, a workspace starts from that and parses nothing::

    ws = Workspace(spark, root, ledger=spark.table("passbook_enriched_ledger"))
    jobs.top_merchants(spark, ws)
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import dedup, enrich, ingest, outliers
from passbook.sources.tables import load_tables, shared_copy


class Workspace:
    """``ledger`` is a saved ledger: the rows of :attr:`ledger`, with or without
    ``category`` and ``merchant``. Where it has them, analyses take these, so
    people's corrections count."""

    def __init__(self, spark: SparkSession, root: str, ledger: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.tables = load_tables(spark, root)
        self.saved = ledger

    @classmethod
    def at(cls, spark: SparkSession, root: str | Workspace) -> Workspace:
        """The workspace over a folder of landed tables; a workspace is itself."""
        return root if isinstance(root, cls) else cls(spark, root)

    @cached_property
    def rules(self) -> list[tuple[str, list[str]]]:
        return enrich.load_rules(self.tables.rules)

    @cached_property
    def classified(self) -> DataFrame:
        """Every distinct landed line, parsed, with the reason it is set aside
        (null when kept). The ledger, the quarantine and the drop audit are all
        filters and aggregates of it."""
        return ingest.classify(self.tables.lines, self.tables.files)

    @cached_property
    def dated(self) -> DataFrame:
        """Tidy rows of accepted exports with a valid date (before removing
        cross-export repeats), with the ``balance_printed`` flag. Lazy: for
        analyses that read them once."""
        return ingest.accepted_dated(self.classified)

    @cached_property
    def ingested(self) -> DataFrame:
        return self.dated.select(*ingest.LEDGER_COLUMNS)

    @cached_property
    def parsed(self) -> DataFrame:
        """The same rows, written once: for analyses that read them beside the
        ledger. One that does should ask for them first, so that the ledger
        comes from them too."""
        return shared_copy(self.dated, "parsed_lines")

    def new_ledger(self, by_month: bool = False) -> DataFrame:
        """The ledger with the ``balance_printed`` flag, from the landed lines.
        Lazy: for jobs that read it once, such as those that save it."""
        return dedup.ledger_dedup(self.__dict__.get("parsed", self.dated), by_month)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        """The same rows, written once."""
        if self.saved is None and "enriched_rows" in self.__dict__:
            return self.enriched_rows.drop("category", "merchant")
        return shared_copy(self.new_ledger(), "ledger")

    @cached_property
    def ledger(self) -> DataFrame:
        return (self.ledger_rows if self.saved is None else self.saved).select(*ingest.LEDGER_COLUMNS)

    @cached_property
    def categorized(self) -> bool:
        """Whether the saved ledger brings its own categories and merchants."""
        return self.saved is not None and {"category", "merchant"} <= set(self.saved.columns)

    @cached_property
    def enriched_rows(self) -> DataFrame:
        """The enriched ledger, written once: for analyses that read it several
        times. Unless there is a ledger already, this is its only copy."""
        held = self.saved is not None or "ledger_rows" in self.__dict__
        return shared_copy(self.enriched if held else enrich.add_categories(self.new_ledger(), self.rules), "enriched_ledger")

    @cached_property
    def enriched(self) -> DataFrame:
        if self.categorized:
            return self.saved.select(*enrich.ENRICHED_COLUMNS)
        if "enriched_rows" in self.__dict__:
            return self.enriched_rows.select(*enrich.ENRICHED_COLUMNS)
        return enrich.add_categories(self.ledger, self.rules)

    @cached_property
    def spend(self) -> DataFrame:
        if self.categorized or "enriched_rows" in self.__dict__:
            return enrich.spend_only(self.enriched)
        return enrich.spend_rows(self.ledger, self.rules)

    @cached_property
    def scored(self) -> DataFrame:
        """Spend rows with z-scores. Each row is joined to its category's
        statistics, so the spend rows are read twice, from a written copy."""
        return outliers.spend_zscores(enrich.spend_only(self.enriched_rows) if self.saved is None else shared_copy(self.spend, "spend"))
