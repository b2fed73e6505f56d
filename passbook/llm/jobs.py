"""Ready-to-run corpus jobs over a folder of tables, one function per job.

Each takes a ``SparkSession`` and the folder that holds the tables
(``documents``, ``labels``, ``embeddings``, ``pages``; parquet) and returns a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passbook.llm import (
    alignment, byte_pairs, neighbours, packing, passages, phrases, quality, sharding, simhash, topk, toxicity, warc,
)
from passbook.llm.labelled import held_out, labelled_sample
from passbook.sources.tables import drop_at_exit, scratch_folder, shared_copy


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Labelled documents that a classifier is fitted on.
TRAINING_ROWS = 4_000
#: Scores from which a document counts as good, and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def quality_network(docs: DataFrame, labels: DataFrame) -> quality.ByteNetwork:
    return quality.train(*labelled_sample(docs, labels, "quality", TRAINING_ROWS))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    return toxicity.learn(*labelled_sample(docs, labels, "toxic", TRAINING_ROWS))


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return _judged(quality.quality_scores(docs, quality_network(docs, table(spark, root, "labels"))), GOOD_FROM)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return _judged(toxicity.toxicity_scores(docs, toxicity_lexicon(docs, table(spark, root, "labels"))), TOXIC_FROM)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate group of every
    document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places every document's tokens in sequences of at most 2,048."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(table(spark, root, "documents"), path).withColumnRenamed("id", "doc_id")


def sharded_documents(spark: SparkSession, root: str, n_shards: int = 40) -> DataFrame:
    """Deals all documents into shards of equal row counts, each with the
    corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(shared_copy(rows, "document_sizes"), n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def byte_pair_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document by the 50k byte-level vocabulary and decodes the
    ids again; returns digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = byte_pairs.decoded(byte_pairs.encoded(table(spark, root, "documents"), path), path)
    return rows.select(
        F.col("id").alias("doc_id"), F.expr("octet_length(ids) DIV 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k nearest vectors, by cosine, of every vector whose id is divisible
    by 50."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to seekable WARC bundles in the shared working folder
    and reads the records back."""
    folder = scratch_folder(spark, "archives")
    drop_at_exit(spark, folder)
    index = warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(index, folder, payloads=False).drop("payload")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that a document shares with one of smaller id, in words."""
    found = passages.repeated_passages(table(spark, root, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "other": "other_doc_id"})


def largest_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k largest inner products of every vector whose id is divisible by 20
    with the others, in whole 64ths of each component."""
    return topk.largest_products(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k, scale=64)


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in every
    document, and how common these overlaps are in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.aligned(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = shared_copy(found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links"),
                       "aligned_tokens")
    return alignment.link_strength(rows).drop("links")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that stand together
    most above chance."""
    return phrases.collocations(table(spark, root, "documents")).withColumnRenamed("grp", "lang")
