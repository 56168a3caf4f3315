"""Check each corpus job that has a SQL equivalent against its reference query."""

from __future__ import annotations

import duckdb
import pytest

from flowprofile.llm import jobs, jobs_sql
from tests.compare import assert_same_rows, collect_rows
from tests.tables import load

SQL_BY_JOB = {
    jobs.backoff_scores: jobs_sql.BACKOFF_SCORES,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, small, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.from_arrow(load(small, name)).create(name)
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    result_df = job(spark, small)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), collect_rows(expected))
