"""Every query that has reference SQL gives the same rows in Spark and in
DuckDB over the same landed tables."""

import pytest

from passbook.plans import jobs
from passbook.plans.oracle import oracle_queries
from passbook.streaming import jobs as streaming_jobs

from oracle_compare import compare, duck

QUERIES = oracle_queries()


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, odd_dir, odd_duck, name):
    fn = getattr(jobs, name, None) or getattr(streaming_jobs, name)
    assert compare(fn(spark, odd_dir), odd_duck, QUERIES[name]) == ""
