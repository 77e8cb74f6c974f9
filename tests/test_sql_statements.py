"""Check that jobs that do not decode payloads match their SQL statements run in DuckDB."""

from pathlib import Path

import pytest

import tiletotals
from tests.support.compare import assert_rows
from tiletotals.jobs import JOBS
from tiletotals.sql import load_job_sql

JOBS_BY_NAME = {job.__name__: job for job in JOBS}
SQL_DIRS = [
    Path(tiletotals.__file__).parent / name / "sql" for name in ("plans", "streaming")
]
SQL_STATEMENT_NAMES = sorted(
    path.stem for sql_dir in SQL_DIRS for path in sql_dir.glob("*.sql")
)


@pytest.mark.parametrize("name", SQL_STATEMENT_NAMES)
def test_job_matches_sql_statement(spark, tables, name):
    job = JOBS_BY_NAME[name]
    expected = tables.sql(load_job_sql(job))
    result_df = job(spark, tables.folder)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, [tuple(row.values()) for row in expected.to_pylist()])
