"""Tests that each job with an equivalent SQL statement returns the same rows as that statement."""

import pytest

from starcast.cli import jobs
from starcast.plans import sql
from tests.comparison import assert_same_rows, run_sql

JOBS = jobs()
SQL_STATEMENTS = sql.load_statements()

pytestmark = pytest.mark.parametrize(
    "name", [name for name in JOBS if name in SQL_STATEMENTS]
)


def assert_job_matches_sql(spark, job_name: str, data_dir: str) -> None:
    assert_same_rows(
        JOBS[job_name](spark, data_dir), run_sql(SQL_STATEMENTS[job_name], data_dir)
    )


def test_matches_sql_on_sample_data(spark, name, small_dir):
    assert_job_matches_sql(spark, name, small_dir)


def test_matches_sql_on_edge_cases_with_shuffle_joins(
    spark, name, awkward_dir, no_broadcast
):
    assert_job_matches_sql(spark, name, awkward_dir)


def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)
