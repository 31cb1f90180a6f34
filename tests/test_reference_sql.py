"""Every job that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from loadwright.plans.reference_sql import all_reference_sql, job_function

from .compare import diff, duckdb_rows

SQL = all_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf_dir, name):
    df = job_function(name)(spark, sf_dir)
    names, expected = duckdb_rows(sf_dir, SQL[name])
    assert df.columns == names
    problem = diff(df.collect(), expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = job_function(name)(spark, odd_dir)
    _, expected = duckdb_rows(odd_dir, SQL[name])
    problem = diff(df.collect(), expected)
    assert problem is None, problem
