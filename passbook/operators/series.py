"""Monthly spend as series: where its level moves, and where it is heading."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a level lasts at least.
LEAST_MONTHS = 3


def monthly_series(ledger: DataFrame, spend: DataFrame) -> DataFrame:
    """Per account and category with spend, its spend in each month from the
    account's first to its last with a ledger row, 0 where none: ``first_month``
    (a date) and ``spend`` (an array, as long as the calendar at most)."""
    month = F.expr("year(date) * 12 + month(date) - 1")
    span = ledger.groupBy("account_id").agg(F.min(month).alias("_first"), F.max(month).alias("_last"))
    sums = spend.groupBy("account_id", "category", month.alias("_month")).agg(F.sum("spend").cast("decimal(38,2)").alias("_sum"))
    known = sums.groupBy("account_id", "category").agg(F.map_from_entries(F.collect_list(F.struct("_month", "_sum"))).alias("_known"))
    return known.join(span, "account_id").select(
        "account_id", "category", F.expr("make_date(_first DIV 12, _first % 12 + 1, 1)").alias("first_month"),
        F.expr("transform(sequence(_first, _last), m -> coalesce(try_element_at(_known, m), 0BD))").cast("array<decimal(38,2)>").alias("spend"))


def _median(values: str) -> F.Column:
    """Median of an array, null if it is empty."""
    return F.expr(f"(get(array_sort({values}), int((size({values}) - 1) DIV 2)) + get(array_sort({values}), int(size({values}) DIV 2))) / 2")


def spend_forecast(series: DataFrame, months: int = 3, look_back: int = 12) -> DataFrame:
    """Spend expected in each of the ``months`` after a series, and the error
    that the same rule made on its last ``months``.

    The forecast is the median of the last ``look_back`` months: spend is mostly
    steady with single large months, which a mean or a trend carries on and a
    median does not. Held-back months (``held_back``) are forecast only from
    those before them. ``mean_error`` is their mean absolute error, null where a
    series is too short to hold any back.
    """
    known = series.select("account_id", "category", "first_month", "spend", F.col("spend").cast("array<double>").alias("_all")).withColumn(
        "_before", F.expr(f"slice(_all, 1, greatest(size(_all) - {months}, 0))"))
    for name in ("_all", "_before"):
        recent = F.expr(f"slice({name}, greatest(size({name}) - {look_back}, 0) + 1, {look_back})")
        known = known.withColumn(f"{name}_recent", recent).withColumn(f"{name}_forecast", _median(f"{name}_recent"))
    held = f"transform(slice(spend, greatest(size(spend) - {months}, 0) + 1, {months}), x -> abs(double(x) - _before_forecast))"
    known = known.withColumn("mean_error", F.expr(f"aggregate({held}, 0D, (a, x) -> a + x) / {months}"))
    rows = known.withColumn("_after", F.explode(F.expr(f"sequence(if(_before_forecast IS NULL, 0, {-months}), {months - 1})")))
    held_back = F.col("_after") < 0
    return rows.select(
        "account_id", "category", F.date_format(F.add_months("first_month", F.size("spend") + F.col("_after")), "yyyy-MM").alias("month"),
        held_back.alias("held_back"),
        F.when(held_back, F.expr("get(spend, size(spend) + _after)")).cast("decimal(38,2)").alias("actual"),
        F.when(held_back, F.col("_before_forecast")).otherwise(F.col("_all_forecast")).alias("forecast"), "mean_error")


def level_starts(values: np.ndarray, least: int = LEAST_MONTHS) -> list[list[int]]:
    """For series of equal length (rows), where each one's new levels start.

    The cut levels have the least squared deviations from their means plus a
    penalty per cut of ``3 * ln(n)`` times half the mean squared step between
    months. Costs within 1e-9 of the sum of squares are equal; then fewer cuts
    win, then earlier ones. Works from the end: the best cutting of each tail
    is known before the months before it are added.
    """
    count, n = values.shape
    rows = np.arange(count)
    penalty = 3 * np.log(n) * np.square(np.diff(values, axis=1)).mean(axis=1) / 2 if n > 1 else np.zeros(count)
    near = 1e-9 * np.square(values).sum(axis=1)
    centred = values - values.mean(axis=1, keepdims=True)  # keeps sums of squares small
    total, squares = (np.concatenate([np.zeros((count, 1)), np.cumsum(x, axis=1)], axis=1) for x in (centred, centred ** 2))
    cost, cuts, following = np.full((n + 1, count), np.inf), np.zeros((n + 1, count), int), np.full((n + 1, count), n)
    for start in range(n - least, -1, -1):
        for end in [n, *range(start + least, n - least + 1)]:
            one = squares[:, end] - squares[:, start] - (total[:, end] - total[:, start]) ** 2 / (end - start)
            whole, more = (one, np.zeros(count, int)) if end == n else (one + penalty + cost[end], cuts[end] + 1)
            if end == n:
                better = np.ones(count, bool)
            else:
                same = np.abs(whole - cost[start]) <= near
                better = np.where(same, more < cuts[start], whole < cost[start])
                better |= same & (more == cuts[start]) & (end < following[start]) & (following[start] < n)
            cost[start], cuts[start] = np.where(better, whole, cost[start]), np.where(better, more, cuts[start])
            following[start] = np.where(better, end, following[start])
    found: list[list[int]] = [[] for _ in range(count)]
    at = following[0] if n >= least else np.full(count, n)
    while (open_ := at < n).any():
        for k in rows[open_]:
            found[k].append(int(at[k]))
        at = np.where(open_, following[np.minimum(at, n), rows], n)
    return found


def spend_change_points(series: DataFrame, least: int = LEAST_MONTHS) -> DataFrame:
    """Months in which spend moved to a new lasting level, with the mean monthly
    spend of the levels before and after. See :func:`level_starts`. Series of
    one length are worked out together."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spends, found = batch.column(2), ([], [], [], [])
            sizes = np.diff(spends.offsets.to_numpy())
            for size in np.unique(sizes):
                place = np.flatnonzero(sizes == size)
                values = np.asarray(spends.take(pa.array(place)).flatten()).reshape(len(place), size)
                for k, starts, months in zip(place, level_starts(values, least), values):
                    for before, start, end in zip([0, *starts], starts, [*starts[1:], size]):
                        for column, value in zip(found, (k, start, months[before:start].mean(), months[start:end].mean())):
                            column.append(value)
            row = pa.array(found[0], pa.int64())
            yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row), batch.column(3).take(row), pa.array(found[1], pa.int32()),
                                   pa.array(found[2], pa.float64()), pa.array(found[3], pa.float64())],
                                  names=["account_id", "category", "first_month", "at", "level_before", "level_after"])

    rows = series.select("account_id", "category", F.col("spend").cast("array<double>"), "first_month").mapInArrow(
        cut, "account_id long, category string, first_month date, at int, level_before double, level_after double")
    return rows.select("account_id", "category", F.date_format(F.add_months("first_month", F.col("at")), "yyyy-MM").alias("month"),
                       "level_before", "level_after")
