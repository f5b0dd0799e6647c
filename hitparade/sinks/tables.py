"""Partitioned Parquet tables with partition-level overwrites and upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hitparade.storage import StorageDirectory, parallel_map


class PartitionedTable:
    """A Parquet table with a fixed schema, partitioned by the columns in ``levels``.

    A *partition* is a tuple of values for the leading partition columns, such as ``(day,)`` or
    ``(day, hour)``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, levels: Sequence[str]
    ):
        self._spark = spark
        self._folder = StorageDirectory(spark, path)
        self._empty = spark.createDataFrame([], schema).limit(0)
        self._levels = levels

    def read(self, partitions: Iterable[tuple] = ((),)) -> DataFrame:
        """Read the whole table, or list and read only ``partitions``. Missing paths are skipped."""
        partition_dirs = sorted({self._name(partition) for partition in partitions})
        exists_flags = parallel_map(self._folder.exists, partition_dirs)
        paths = [
            self._folder.path(name)
            for name, exists in zip(partition_dirs, exists_flags)
            if exists
        ]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._folder.root
        )
        return reader.parquet(*paths).select(self._empty.columns)

    def append(self, df: DataFrame) -> None:
        """Append rows. A retry may write them twice, so readers must tolerate duplicates."""
        self._writer(df).parquet(self._folder.root, mode="append")

    def replace(
        self, df: DataFrame, partitions: Iterable[tuple] = (), in_ranges: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Leaf partitions listed in ``partitions`` are overwritten even if they receive no rows.
        Set ``in_ranges`` to skip the shuffle if ``df`` is already range-partitioned to match.
        """
        partition_dirs = [self._name(partition) for partition in partitions]
        files_before = parallel_map(self._data_files, partition_dirs)
        writer = self._writer(df, in_ranges).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._folder.root, mode="overwrite")
        for name, old_files, current_files in zip(
            partition_dirs, files_before, parallel_map(self._data_files, partition_dirs)
        ):
            # File names are unique per write, so a remaining old file means no rows were written.
            if old_files & current_files:
                empty_df = self._empty.drop(*self._levels)
                empty_df.write.parquet(self._folder.path(name), mode="overwrite")

    def _writer(self, df: DataFrame, in_ranges: bool = False) -> DataFrameWriter:
        """Build a partitioned writer, rebalancing the input unless ``in_ranges`` is set.

        Rebalancing colocates each partition's rows in one task and splits skewed partitions.
        """
        df = df.select(self._empty.columns)
        balanced_df = df if in_ranges else df.hint("rebalance", *self._levels)
        return balanced_df.write.partitionBy(*self._levels)

    def _name(self, partition: tuple) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self._levels, partition)
        )

    def _data_files(self, partition_dir: str) -> set[str]:
        return set(self._folder.files(f"{partition_dir}/part-*"))


class UpsertTable:
    """A table partitioned by ``view_date``, with exactly-once upserts per batch ID.

    Merged partitions are written to ``staging`` and then copied to ``days``. This avoids
    overwriting the only copy of a partition while reading it, and lets an interrupted batch resume
    from staging without being merged again. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        in_ranges: bool = False,
    ):
        """``merge_fn`` reduces existing and new rows, all matching ``schema``, to one row per key.

        Set ``in_ranges`` if its output is range-partitioned by day, so the copy needs no shuffle.
        """
        self._spark = spark
        self._schema = schema
        self._merge = merge_fn
        self._in_ranges = in_ranges
        self._folder = StorageDirectory(spark, root)
        self._days = PartitionedTable(
            spark, self._folder.path("days"), schema, ["view_date"]
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return (
            self._days.read()
            if days is None
            else self._days.read((day,) for day in days)
        )

    def upsert(
        self, updates_df: DataFrame, days: Iterable[date], batch_id: int
    ) -> None:
        """Merge ``updates_df`` unless the batch is already applied. Rows must fall on ``days``."""
        self._finish_staged_batch()
        if self._folder.exists(f"applied/{batch_id}"):
            return
        merged_df = self._merge(self.read(days).unionByName(updates_df))
        merged_df.write.parquet(self._folder.path("staging"), mode="overwrite")
        self._folder.write_text(f"staging/_BATCH_{batch_id}")
        self._finish_staged_batch()

    def _finish_staged_batch(self) -> None:
        for staging_marker in self._folder.files("staging/_BATCH_*"):
            commit_marker = "applied/" + staging_marker.removeprefix("staging/_BATCH_")
            if not self._folder.exists(commit_marker):
                staged_df = self._spark.read.schema(self._schema).parquet(
                    self._folder.path("staging")
                )
                self._days.replace(staged_df, in_ranges=self._in_ranges)
                self._folder.write_text(commit_marker)
