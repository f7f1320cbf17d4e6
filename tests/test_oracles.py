"""Each job with reference SQL returns the same rows as DuckDB on the test tables."""

from __future__ import annotations

import pytest

from earmark.plans import jobs
from earmark.plans.reference_sql import available, reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["snapshot_listening_habits", "daily_run"])
def test_job_matches_reference_sql_on_small_tables(spark, sf0001, name):
    if name in available():
        assert_same(getattr(jobs, name)(spark, sf0001), sf0001, reference_sql(name))


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
