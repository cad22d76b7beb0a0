"""Every job that has cross-check SQL returns the same rows as that SQL on DuckDB."""

import pytest

from signal_lake import jobs
from signal_lake.oracles import check_sql, check_sql_files
from tests.oracle import assert_same_rows

NAMES = sorted(n for n in check_sql_files() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_check_sql(spark, sf_mid, name):
    df = getattr(jobs, name)(spark, sf_mid)
    assert_same_rows(df, sf_mid, check_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_check_sql_on_odd_rows(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert_same_rows(df, odd_root, check_sql(name))
