"""Verify that every job expressible in SQL matches its reference query in DuckDB."""

import inspect
from pathlib import Path

import pytest

from feira.cli import JOBS
from feira.privacy.pseudonyms import customers_keyed_pseudonyms
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_reference_sql,
    run_duckdb_query,
)

JOBS_BY_NAME = {
    job.__name__: job
    for job in (*(job for job, _ in JOBS.values()), customers_keyed_pseudonyms)
}
SQL_FOLDERS = {
    Path(inspect.getfile(job)).with_name("sql") for job in JOBS_BY_NAME.values()
}
JOBS_WITH_SQL = sorted(
    path.stem for folder in SQL_FOLDERS for path in folder.glob("*.sql")
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = JOBS_BY_NAME[name]
    assert_same_rows(
        collect_dicts(job(spark, data_dir)),
        run_duckdb_query(data_dir, read_reference_sql(job)),
    )
