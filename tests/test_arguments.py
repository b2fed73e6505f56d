"""Argument checks: a negative count is an error, not "all but the last n"."""

import pytest

from passbook.operators import aggregates, approx, outliers, sequence


@pytest.fixture(scope="module")
def tiny(spark):
    # one made-up spend row is enough to build the plans
    return spark.createDataFrame(
        [(1, 10, 1, None, "2024-01", "x", "Rent", "A", 5)],
        "account_id bigint, file_id bigint, line_no int, date date, month string, "
        "narration string, category string, merchant string, spend int")


@pytest.mark.parametrize("call", [
    lambda df: aggregates.top_merchants(df, -1),
    lambda df: aggregates.top_merchants_overall(df, -1),
    lambda df: aggregates.recent_months(df, -1),
    lambda df: approx.approx_top_merchants(df, -1),
    lambda df: sequence.chronological(df.withColumn("amount", df.spend), -1),
    lambda df: outliers.top_outliers(df.withColumn("z_score", df.spend), -1),
    lambda df: sequence.running_balance(df.withColumn("amount", df.spend), chunk_rows=0),
])
def test_rejected(tiny, call):
    with pytest.raises(ValueError):
        call(tiny)
