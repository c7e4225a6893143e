"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerspark import jobs
from ledgerspark.plans import reference_sql

from .compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same comparison on the small tables with nulls, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, SQL[name], odd)
