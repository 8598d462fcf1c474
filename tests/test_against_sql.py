"""Every query that has a SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from orderscope import jobs
from orderscope.plans import check_sql, check_sql_names

import compare


@pytest.mark.parametrize("name", check_sql_names())
def test_query_matches_sql(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    problem = compare.diff(df, sf_dir, check_sql(name))
    assert problem is None, problem


@pytest.mark.parametrize("name", check_sql_names())
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    df = getattr(jobs, name)(spark, odd)
    problem = compare.diff(df, odd, check_sql(name))
    assert problem is None, problem
