"""Each job with a SQL file returns the same rows as DuckDB running that SQL."""

import duckdb
import pytest

from faceoff import jobs
from faceoff.query_sql import query_sql, query_sql_files

from .compare import assert_same_rows, duckdb_result

NAMES = sorted(n for n in query_sql_files() if hasattr(jobs, n))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["tables_sf001", "tables_odd"])
def test_job_matches_its_sql(spark, request, name, dataset):
    tables_dir = request.getfixturevalue(dataset)
    try:
        expected = duckdb_result(tables_dir, query_sql(name))
    except (duckdb.ConversionException, duckdb.InvalidInputException):
        # The SQL fails on a malformed kept input row; so must the job.
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, tables_dir).toPandas()
        return
    actual = getattr(jobs, name)(spark, tables_dir).toPandas()
    assert_same_rows(actual, expected)
