"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from incidentlens import jobs
from incidentlens.plans import reference_sql

from .helpers import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, sf01, name):
    expected = duckdb_result(sf01, reference_sql.query_sql(name))
    got = getattr(jobs, name)(spark, sf01)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    expected = duckdb_result(odd, reference_sql.query_sql(name))
    got = getattr(jobs, name)(spark, odd)
    assert_same_rows(got, expected)
