"""Helpers for building small test inputs and inspecting outputs."""

import csv
import gzip
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from hitparade import layout, schemas

START = datetime(2020, 3, 7)

TABLE_SCHEMAS = {
    "view_counts": schemas.DELIVERED_COUNTS_SCHEMA,
    "dump_lines": schemas.FILE_LINES_SCHEMA,
    "blocklist": schemas.BLOCKLIST_SCHEMA,
    "blocklist_lines": schemas.LINES_SCHEMA,
    "report_objects": schemas.OBJECT_LISTING_SCHEMA,
    "run_requests": schemas.RUN_REQUESTS_SCHEMA,
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<INT>": pa.list_(pa.int32()),
}


def hour_at(hours):
    """Return ``START`` plus ``hours``. Hour 26 falls in the session time zone's DST gap."""
    return START + timedelta(hours=hours)


def create_arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(fields)
        }
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, list(rows)), schema)


def counts(spark, rows):
    """Create a view counts DataFrame from ``(hour, domain, title, views[, arrival_hour])`` rows."""
    full_rows = [
        (
            domain,
            title,
            views,
            0,
            hour_at(hour),
            hour_at(arrival[0] if arrival else hour + 1),
        )
        for hour, domain, title, views, *arrival in rows
    ]
    return create_df(spark, schemas.DELIVERED_COUNTS_SCHEMA, full_rows)


def create_blocklist_df(spark, *page_keys):
    return create_df(spark, schemas.BLOCKLIST_SCHEMA, page_keys)


def as_multiset(rows):
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def write_hourly_file(source_root, hour, *lines):
    path = Path(source_root, layout.source_name(hour_at(hour)))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def read_csv(path):
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "rt", encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def get_file_mtimes(root):
    """Map each file under ``root`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each warehouse table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@contextmanager
def configured(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Stop(Exception):
    """Simulates the application being killed."""


def stop(*args, **kwargs):
    raise Stop
