"""Predefined queries over a warehouse directory. Each takes ``(spark, data_dir)``.

Queries that write output use a new scratch directory and return the written data. ``sql/``
contains the DuckDB reference implementations that the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from hitparade.queries import audits, estimates, lake, rankings, reports, scans, streams

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (scans, rankings, reports, lake, audits, estimates, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL over the warehouse tables, or None if it has none."""
    sql_dir = files(__name__) / "sql"
    sql_file = sql_dir / f"{name}.sql"
    if not sql_file.is_file():
        return None
    shared_inputs_sql = (sql_dir / "shared_inputs.sql").read_text("utf-8")
    return f"{shared_inputs_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
