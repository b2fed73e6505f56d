"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all that the
stage before it kept. Results are written as Parquet between stages. All but the
last return the columns they got, whatever their names. Null texts are judged like
empty ones; an empty table gives an empty one.
"""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import jobs, packing, passages, quality, simhash, toxicity
from passbook.sources.tables import shared_copy


def _accepted(docs: DataFrame, scores: Callable[..., DataFrame], model: object, accept: Column) -> DataFrame:
    """The documents with an accepted ``score``. One of their own columns may have that name."""
    scored = scores(docs.withColumnsRenamed({"score": "_own_score"}), model)
    return scored.where(accept).drop("score").withColumnsRenamed({"_own_score": "score"}).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = jobs.quality_network(docs, jobs.table(spark, sf_dir, "labels"))
    return _accepted(docs, quality.quality_scores, network, F.col("score") >= jobs.GOOD_FROM)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    lexicon = jobs.toxicity_lexicon(docs, jobs.table(spark, sf_dir, "labels"))
    return _accepted(docs, toxicity.toxicity_scores, lexicon, F.col("score") < jobs.TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one of smallest id; of rows with the same
    id, the one of longest text. Rows without an id stay."""
    found = (simhash.near_duplicates(docs).where("id IS NOT NULL").groupBy(F.col("id").alias("doc_id"))
             .agg(F.min("component_id").alias("lowest"), F.count("*").alias("n")))
    marked = shared_copy(found.where("doc_id > lowest OR n > 1"), "repeated_documents")
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.char_length("text"), "text"))
    several = docs.join(marked.where("doc_id = lowest"), "doc_id", "left_semi").groupBy("doc_id").agg(longest.alias("kept"))
    return docs.join(marked, "doc_id", "left_anti").select(docs.columns).unionByName(several.select("kept.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that one of smaller id has too."""
    cut = passages.without_repeats(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all tokens in sequences of at most 2,048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("SimHash near-dedup", keep_one_of_each),
    ("substring dedup", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = shared_copy(stage(spark, docs, sf_dir), "corpus_stage")
    return STAGES[-1][1](spark, docs, sf_dir)
