"""Streaming state stored in a table partitioned by date and batch ID."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.sinks.tables import PartitionedTable


class BatchLog:
    """Stores each batch's rows by ``view_date``. A retried batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        schema = f"view_date DATE, {columns}, batch_id BIGINT"
        self._table = PartitionedTable(spark, path, schema, ["view_date", "batch_id"])

    def record(self, df: DataFrame, batch_id: int, in_ranges: bool = False) -> None:
        self._table.replace(
            df.withColumn("batch_id", F.lit(batch_id)), in_ranges=in_ranges
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the rows for ``days`` (default: all), including their ``batch_id``."""
        return (
            self._table.read()
            if days is None
            else self._table.read((day,) for day in days)
        )
