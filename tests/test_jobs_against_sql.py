"""Check that every job with a reference SQL query returns the same rows as that query in DuckDB."""

import importlib
import importlib.util

import pytest

from creditloom.cli import jobs
from creditloom.plans import features_sql, ingest_sql
from tests.comparing import assert_same_rows, run_sql


def _find_reference_sql(name, job):
    sql_module = f"{job.__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), name.upper(), None
    )


SQL_BY_JOB = {
    name: sql for name, job in jobs().items() if (sql := _find_reference_sql(name, job))
} | {
    "refresh_account_features": ingest_sql.MERGED_ACCOUNT_FEATURES,
    "stream_ledger_ingest": ingest_sql.LATEST_LINES,
    "stream_account_features": features_sql.ACCOUNT_FEATURES,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, bank_dir, name):
    assert_same_rows(jobs()[name](spark, bank_dir), run_sql(SQL_BY_JOB[name], bank_dir))


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql_on_supplied_dataset(spark, data_dir, name):
    assert_same_rows(
        jobs()[name](spark, f"{data_dir}/sf0.01"),
        run_sql(SQL_BY_JOB[name], f"{data_dir}/sf0.01"),
    )
