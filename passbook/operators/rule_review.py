"""Reviewing the keyword rules: which keywords do the work, which words are
missing, and a ledger that carries people's corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.functions import category
from passbook.operators.dedup import _same
from passbook.operators.ingest import IDENTITY


def category_rule_hits(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Ledger rows per rule keyword: in how many it occurs (``matched``), how
    many its rule decides (``decided``), and how many of those the rule would
    lose without it (``needed``). Keywords that never occur have zeros.

    The rules, a small table that people write, become one expression, so each
    narration is upper-cased once; counts are combined before the shuffle.
    """
    known = rules.groupBy("rule_no", "keyword").agg(F.min("category").alias("category"))
    text = F.upper("narration")
    hits = [F.when(F.contains(text, F.lit(r.keyword)), F.struct(F.lit(r.rule_no).alias("rule_no"), F.lit(r.keyword).alias("keyword")))
            for r in known.where("keyword IS NOT NULL").collect()]
    found = (
        ledger.where(F.col("narration") != "")
        .select(F.array_compact(F.array(*hits)).cast("array<struct<rule_no:int,keyword:string>>").alias("_hits"))
        .where(F.size("_hits") > 0)
        .withColumn("_first", F.array_min(F.transform("_hits", lambda r: r["rule_no"])))
        .withColumn("_alone", F.size(F.filter("_hits", lambda r: r["rule_no"] == F.col("_first"))) == 1)
        .select("_first", "_alone", F.inline("_hits"))
    )
    decides = F.col("rule_no") == F.col("_first")
    counts = found.groupBy("rule_no", "keyword").agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(decides).alias("decided"),
        F.count_if(decides & F.col("_alone")).alias("needed"))
    return known.join(counts, ["rule_no", "keyword"], "left").select(
        "rule_no", "category", "keyword", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matched", "decided", "needed")])


def keyword_suggestions(resolved: DataFrame, lines: DataFrame,
                        rules: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Words that would correct more labelled lines than they would spoil, if a
    rule gave their most frequent label to every line that has them.

    ``gained``: lines with that label which the rules miss now; ``lost``: lines
    with another label which the rules get right now.
    """
    words = F.array_distinct(F.regexp_extract_all(F.upper("narration"), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)))
    counts = (
        resolved.join(lines.select("file_id", "line_no", "narration"), ["file_id", "line_no"])
        .select("category", (category("narration", rules) == F.col("category")).alias("_right"),
                F.explode(words).alias("word"))
        .groupBy("word", "category").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_right").alias("_right"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("_order"), "category", "_n", "_right"))
    return (
        counts.groupBy("word").agg(best.alias("_best"), F.sum("_n").alias("lines"), F.sum("_right").alias("_all_right"))
        .select("word", "_best.category", "lines", (F.col("_best._n") - F.col("_best._right")).alias("gained"),
                (F.col("_all_right") - F.col("_best._right")).alias("lost"))
        .where("gained > lost")
    )


def with_first_suggestion(suggestions: DataFrame, rules: Sequence[tuple[str, Sequence[str]]]) -> list[tuple[str, Sequence[str]]]:
    """The rules with the most useful suggested word put before all others;
    unchanged if there is none."""
    best = suggestions.orderBy(F.desc(F.col("gained") - F.col("lost")), "word").select("category", "word").first()
    return [(best.category, [best.word]), *rules] if best else list(rules)


def rule_change_impact(ledger: DataFrame, rules: Sequence[tuple[str, Sequence[str]]],
                       edited: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Ledger rows and money that would change category under edited rules, per
    pair of categories. Rows are compared where they are read; only what moves
    is counted."""
    both = ledger.select("account_id", "amount", category("narration", rules).alias("from_category"), category("narration", edited).alias("to_category"))
    money = F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(0)), -F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(0))
    return both.where("from_category <> to_category").groupBy("from_category", "to_category").agg(
        F.count("*").alias("rows"), F.count_distinct("account_id").alias("accounts"),
        *[m.cast("decimal(38,2)").alias(name) for m, name in zip(money, ("money_in", "money_out"))])


def corrected_ledger(enriched: DataFrame, lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """The categorized ledger with people's corrections applied.

    A correction counts for its transaction, so one made on the copy in an
    overlapping export reaches the ledger's row. Of several, the latest wins.
    ``rule_category`` keeps what the rules said. No row is added or lost.
    """
    latest = F.max_by(F.struct("category", "label_id"), F.struct("labelled_at", "label_id"))
    # texts stay out of the shuffles: within one account's day, a hash tells transactions apart
    same = ("account_id", "date", "_transaction")
    transaction = F.xxhash64(*IDENTITY).alias("_transaction")
    labels = (lines.select("file_id", "line_no", "account_id", "date", transaction).join(resolved, ["file_id", "line_no"])
              .groupBy(*same).agg(latest.alias("_label"))).alias("l")
    rows = enriched.select("account_id", "file_id", "line_no", "date", "month", "narration", "merchant", "amount", "category", transaction).alias("r")
    return rows.join(labels, _same(rows, labels, same), "left").select(
        *[f"r.{c}" for c in ("account_id", "file_id", "line_no", "date", "month", "narration", "merchant", "amount")],
        F.col("r.category").alias("rule_category"), F.coalesce("_label.category", "r.category").alias("category"),
        F.col("_label.label_id").alias("label_id"))
