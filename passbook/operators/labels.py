"""Categories chosen by people, and how the keyword rules compare with them.

People relabel statement lines in the app; labels arrive in varying case,
with stray spaces, sometimes twice for one line. ``label_resolution`` turns
them into one current, canonical label per line. ``rule_accuracy`` measures
the keyword rules against those labels, and ``narration_category_model``
learns a classifier from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.functions import UNCATEGORIZED, category, merchant, strip_ws
from passbook.operators.ingest import IDENTITY


def canonical_categories(rules: DataFrame) -> DataFrame:
    """The category spellings the rules use, plus ``Uncategorized``, keyed by
    their lower-case form. The rule table is small and fixed in size."""
    names = rules.select("category").union(
        rules.sparkSession.range(1).select(F.lit(UNCATEGORIZED).alias("category")))
    return (
        names.distinct()
        .groupBy(F.lower("category").alias("_key")).agg(F.min("category").alias("canonical"))
    )


def label_resolution(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """One current label per statement line.

    A label is usable when its category, stripped, equals a rule category or
    ``Uncategorized`` ignoring case; it takes the canonical spelling. Per
    ``(file_id, line_no)`` the usable label with the latest ``labelled_at``
    wins, ties to the larger ``label_id``. Unusable labels are ignored even
    when they are later.
    """
    usable = (
        labels.withColumn("_key", F.lower(strip_ws("category")))
        .join(F.broadcast(canonical_categories(rules)), "_key")
    )
    latest = F.max_by(
        F.struct("canonical", "labelled_at", "label_id"),
        F.struct("labelled_at", "label_id"),
    )
    return (
        usable.groupBy("file_id", "line_no").agg(latest.alias("_l"))
        .select("file_id", "line_no", F.col("_l.canonical").alias("category"),
                F.col("_l.labelled_at").alias("labelled_at"), F.col("_l.label_id").alias("label_id"))
    )


def rule_accuracy(resolved: DataFrame, ledger_lines: DataFrame,
                  rules: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Per label category: labelled lines, lines where the keyword rules give
    the same category, and their ratio. Only lines present in
    ``ledger_lines`` (``file_id, line_no, narration``) count."""
    joined = resolved.join(ledger_lines.select("file_id", "line_no", "narration"),
                           ["file_id", "line_no"])
    agree = category("narration", rules) == F.col("category")
    return (
        joined.groupBy("category").agg(
            F.count(F.lit(1)).alias("labelled"),
            F.count_if(agree).alias("agreed"),
        )
        .withColumn("accuracy", F.col("agreed") / F.col("labelled"))
    )


# --------------------------------------------------------------------------- model
#
# The classifier is a back-off majority vote learned from labelled lines:
#
#   1. (rule category, merchant) -> the label people chose most often for
#      that merchant when the rules said that category;
#   2. rule category -> the label people chose most often for it;
#   3. otherwise the rule category itself.
#
# At both levels the rule category starts with a few votes of its own, so a
# single label that is wrong does not overrule it, while any number of labels
# counts. Training and prediction are grouped aggregates and joins.

#: Votes that the rule category starts with.
RULE_VOTES = 2


def labelled_lines(lines: DataFrame, resolved: DataFrame, fraction: float = 0.2, seed: int = 17) -> DataFrame:
    """Resolved labels joined to their lines' narrations (``lines``: tidy
    statement rows), and ``holdout``, which marks a random ``fraction``.

    The choice is a hash of the transaction and ``seed``, so the copies of a
    transaction in overlapping exports are all held out or all learned from.
    Small (people label a few percent of lines).
    """
    drawn = F.pmod(F.xxhash64(*IDENTITY, F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    marked = lines.select("file_id", "line_no", "narration", drawn.alias("holdout"))
    return resolved.join(marked, ["file_id", "line_no"])


def _features(df: DataFrame, rules) -> DataFrame:
    return df.withColumns({
        "_rule": category("narration", rules),
        "_merchant": F.lower(merchant("narration")),
    })


def _majority(train: DataFrame, keys: list[str], rule_votes: int) -> DataFrame:
    """Per key (``_rule`` among them), the label of most votes; a tie goes to the
    rule category, then to the later name."""
    counts = train.groupBy(*keys, "category").agg(F.count(F.lit(1)).alias("n"))
    is_rule = F.col("category") == F.col("_rule")
    votes = F.col("n") + F.when(is_rule, rule_votes).otherwise(0)
    best = counts.groupBy(*keys).agg(F.max(F.struct(votes.alias("votes"), is_rule.alias("is_rule"), "category")).alias("best"))
    return best.select(*keys, F.when(F.col("best.votes") > rule_votes, F.col("best.category")).otherwise(F.col("_rule")).alias("label"))


def train_category_model(labelled: DataFrame, rules, rule_votes: int = RULE_VOTES):
    """Fit the back-off model on the non-held-out lines. Returns the two
    lookup tables ``(by_merchant, by_rule)``."""
    train = _features(labelled.where(~F.col("holdout")), rules)
    return (_majority(train, ["_rule", "_merchant"], rule_votes),
            _majority(train, ["_rule"], rule_votes))


def predict_category(df: DataFrame, model, rules) -> DataFrame:
    by_merchant, by_rule = model
    scored = (
        _features(df, rules)
        .join(by_merchant.withColumnRenamed("label", "_l1"), ["_rule", "_merchant"], "left")
        .join(F.broadcast(by_rule.withColumnRenamed("label", "_l2")), ["_rule"], "left")
    )
    return scored.withColumn("predicted", F.coalesce("_l1", "_l2", "_rule"))


def narration_category_model(ledger: DataFrame, labelled: DataFrame, rules,
                             model_path: str | None = None, rule_votes: int = RULE_VOTES):
    """Learn a category classifier from people's labels and predict every row.

    ``labelled`` comes from :func:`labelled_lines`. Returns
    ``(predictions, accuracy)``: ``predictions`` has one row per ledger row
    (``file_id, line_no, predicted, holdout``); ``accuracy`` is one row with
    the model's and the rules' share of correct answers on the held-out fifth
    of labelled lines, which training never sees. The two lookup tables of
    the trained model are written under ``model_path`` when given.
    """
    model = train_category_model(labelled, rules, rule_votes)
    if model_path:
        model[0].write.parquet(f"{model_path}/by_merchant")
        model[1].write.parquet(f"{model_path}/by_rule")
        spark = ledger.sparkSession
        model = (spark.read.parquet(f"{model_path}/by_merchant"),
                 spark.read.parquet(f"{model_path}/by_rule"))
    held = labelled.where("holdout").select("file_id", "line_no", "category", "narration")
    predictions = (
        predict_category(ledger, model, rules)
        .join(held.select("file_id", "line_no", F.lit(True).alias("holdout")),
              ["file_id", "line_no"], "left")
        .select("file_id", "line_no", "predicted",
                F.coalesce("holdout", F.lit(False)).alias("holdout"))
    )
    check = predict_category(held, model, rules).select(
        (F.col("predicted") == F.col("category")).alias("model_ok"),
        (F.col("_rule") == F.col("category")).alias("rules_ok"),
    )
    accuracy = check.agg(
        F.avg(F.col("model_ok").cast("double")).alias("model_accuracy"),
        F.avg(F.col("rules_ok").cast("double")).alias("rules_accuracy"),
        F.count(F.lit(1)).alias("held_out"),
    )
    return predictions, accuracy
