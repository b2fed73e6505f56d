"""Labelled documents for fitting small classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of all ids, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[list[bytes], list[int]]:
    """Texts and 0/1 labels of about ``rows`` labelled documents outside the
    held-out fifth, in the order of a hash. With fewer, all of them. Null
    labels and texts are left out."""
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropDuplicates(["id"])
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
             .where("text IS NOT NULL").join(F.broadcast(drawn), "id")  # about as many narrow rows as asked for
             .orderBy(F.xxhash64("id", "text")).select("text", "label").toPandas())
    return [bytes(t) for t in found["text"]], found["label"].tolist()
