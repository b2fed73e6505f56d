"""Refunds and the purchases they reverse."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passbook.functions import merchant, payment_type

#: Days from a purchase to its refund.
SOONEST, LATEST = 2, 6

PAIRED = pa.schema({
    "account_id": pa.int64(), "file_id": pa.int64(), "line_no": pa.int32(), "date": pa.date32(), "merchant": pa.string(),
    "refund": pa.decimal128(19, 2), "purchase_file_id": pa.int64(), "purchase_line_no": pa.int32(),
    "purchase_date": pa.date32(), "purchase_spend": pa.decimal128(19, 2)})


class OpenPurchases:
    """Purchases of one account and merchant that a refund can still reverse,
    cheapest first. Holds no more than the days a refund looks back on."""

    def __init__(self) -> None:
        self.by_day: deque[dict] = deque()  # in order of date; the last ones may be too recent
        self.by_spend: list[tuple] = []
        self.listed = 0

    @staticmethod
    def _key(row: dict) -> tuple:
        return -row["amount"], -row["day"], -row["file_id"], -row["line_no"]

    def move_to(self, day: int) -> None:
        """Lists what a refund of that day can reverse."""
        while self.listed < len(self.by_day) and self.by_day[self.listed]["day"] <= day - SOONEST:
            insort(self.by_spend, self._key(self.by_day[self.listed]))
            self.listed += 1
        while self.listed and self.by_day[0]["day"] < day - LATEST:
            key = self._key(self.by_day.popleft())
            self.listed -= 1
            at = bisect_left(self.by_spend, key)
            if self.by_spend[at:at + 1] == [key]:  # not taken
                del self.by_spend[at]

    def take(self, refund) -> tuple | None:
        """The cheapest purchase of at least the refund, the latest of equals."""
        at = bisect_left(self.by_spend, (refund,))
        return self.by_spend.pop(at) if at < len(self.by_spend) else None


def refund_matching(ledger: DataFrame) -> DataFrame:
    """Pairs each refund with the purchase it reverses.

    A refund can reverse a purchase from the same merchant, two to six days
    earlier, of at least its amount (refunds may be partial). An account's
    refunds choose in order of date, export and line; each takes the cheapest
    purchase still free, the latest of equals. No purchase is taken twice. One
    row per refund; the purchase columns are null where none was left.

    Only purchases within reach of some refund are shuffled. Refunds more than
    four days apart cannot want the same purchase, so a busy account's refunds
    are split there. Each stretch is read in order of date and needs only the
    last days' purchases in memory.
    """
    rows = ledger.select("account_id", "file_id", "line_no", "date", "amount", merchant("narration").alias("merchant"),
                         F.unix_date("date").alias("day"), payment_type("narration").alias("_type"))
    refunds = rows.where("amount > 0 AND _type = 'REFUND'").drop("_type")
    keys = ["account_id", "merchant"]
    order = Window.partitionBy(*keys).orderBy("day")
    apart = F.coalesce(F.col("day") - F.lag("day").over(order) > LATEST - SOONEST, F.lit(True))
    days = (refunds.select(*keys, "day").distinct()  # one row a day at most
            .withColumn("_starts", F.when(apart, F.col("day")))
            .withColumn("stretch", F.max("_starts").over(order)).drop("_starts"))
    within_reach = (days.where("merchant <> 'Other'")
                    .withColumn("day", F.explode(F.sequence(F.col("day") - LATEST, F.col("day") - SOONEST))).distinct())
    purchases = rows.where("amount < 0 AND merchant <> 'Other'").drop("_type").join(within_reach, [*keys, "day"])
    # days has a row for every refund; an account is never null
    both = refunds.join(days, [*keys, "day"]).unionByName(purchases)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, purchases = None, OpenPurchases()
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if group != (group := (row["account_id"], row["merchant"], row["stretch"])):
                    purchases = OpenPurchases()
                if row["amount"] < 0:
                    purchases.by_day.append(row)
                    continue
                purchases.move_to(row["day"])
                spend, day, file_id, line_no = purchases.take(row["amount"]) or (None,) * 4
                found.append({**row, "refund": row["amount"], "purchase_spend": spend, "purchase_date": None if day is None else -day,
                              "purchase_file_id": file_id and -file_id, "purchase_line_no": line_no and -line_no})
            yield pa.RecordBatch.from_pylist(found, schema=PAIRED)

    return (both.repartition(*keys, "stretch").sortWithinPartitions(*keys, "stretch", "day", "file_id", "line_no")
            .mapInArrow(pair, "account_id long, file_id long, line_no int, date date, merchant string, refund decimal(19,2), "
                              "purchase_file_id long, purchase_line_no int, purchase_date date, purchase_spend decimal(19,2)"))
