"""Test catalog queries against their reference SQL on sample and edge-case data, and on empty tables."""

import numpy as np
import pytest

from hitparade import MissingInput
from hitparade.queries import get_query_catalog, get_reference_sql
from tests.helpers import connect_duckdb

QUERIES_WITH_SQL = [name for name in get_query_catalog() if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [
    name for name in get_query_catalog() if name not in QUERIES_WITH_SQL
]
QUERIES_REQUIRING_FILE = ["hourly_report", "daily_report"]


def assert_matches_sql(spark, name, data_dir):
    db = connect_duckdb(data_dir)
    db.register("actual", get_query_catalog()[name](spark, data_dir).toArrow())
    db.execute(f"CREATE TABLE expected AS {get_reference_sql(name)}")
    expected_schema = [row[:2] for row in db.sql("DESCRIBE expected").fetchall()]
    assert [row[:2] for row in db.sql("DESCRIBE actual").fetchall()] == expected_schema

    exact_columns = ", ".join(
        f'"{column}"' for column, dtype in expected_schema if dtype != "DOUBLE"
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right}"
        assert db.sql(diff_sql).fetchall() == [], f"only in {left}"
    for column in (column for column, dtype in expected_schema if dtype == "DOUBLE"):
        actual, expected = (
            db.sql(f"SELECT {column} FROM {table} ORDER BY {exact_columns}").df()[
                column
            ]
            for table in ("actual", "expected")
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-9)
    return db.sql("SELECT count(*) FROM actual").fetchall()[0][0]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert assert_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert assert_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize(
    "name", [name for name in get_query_catalog() if name not in QUERIES_REQUIRING_FILE]
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    expected = [(0, 0, 0, 0, 0)] if name == "cleaning_audit" else []
    assert get_query_catalog()[name](spark, empty_dir).collect() == expected


@pytest.mark.parametrize("name", QUERIES_REQUIRING_FILE)
def test_single_period_report_raises_missing_input_on_empty_tables(
    spark, empty_dir, name
):
    with pytest.raises(MissingInput):
        get_query_catalog()[name](spark, empty_dir)
