"""Compare jobs that produce exact results with their reference SQL queries in DuckDB."""

import duckdb
import pytest

from fleetmart.llm import jobs, sql
from tests.support.compare import assert_same_rows

SQL_BY_JOB = {
    jobs.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    jobs.pages_without_boilerplate: sql.PAGES_WITHOUT_BOILERPLATE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.sql(SQL_BY_JOB[job])
    actual_df = job(spark, sample_dir)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
