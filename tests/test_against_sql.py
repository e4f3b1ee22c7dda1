"""Every job that reads the tables directly, compared with its SQL statement run in DuckDB."""

import inspect

import pytest

from fxseries import jobs
from fxseries.sql import statements
from support import duckdb_rows, rows_of, sorted_rows

# SQL statement name -> job, where the two names differ.
RENAMED = {"analysis_run": "analysis_run_report"}
JOBS = {name: getattr(jobs, RENAMED.get(name, name)) for name in statements()
        if hasattr(jobs, RENAMED.get(name, name)) and inspect.isfunction(getattr(jobs, RENAMED.get(name, name)))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, statements()[name])
    assert df.columns == cols
    if name == "nightly_runs":  # the night that last computed a week is not stated
        df, expected = df.drop("run_timestamp"), [row[:-1] for row in expected]
    assert rows_of(df) == sorted_rows(expected)
