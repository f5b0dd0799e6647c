"""Read hourly count files (headerless, space-delimited, gzipped text) from a landing directory."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import layout, schemas
from hitparade.functions import lines, paths
from hitparade.layout import Grain
from hitparade.storage import StorageDirectory

SPREAD_ABOVE_BYTES = 2 << 20

_SCHEME_AND_HOST_PATTERN = "^[^/]*:(//[^/]*)?"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class MissingInput(FileNotFoundError):
    """Raised when one or more requested hours have no count file."""

    def __init__(self, hours: Iterable[datetime]):
        self.hours = sorted(hours)
        super().__init__(f"no count file for {layout.format_hour_ranges(self.hours)}")


class Landing:
    """Reader for the hourly files under a source root. Other files are ignored.

    With ``literal_quotes``, double quotes are treated as ordinary characters, so a title with an
    unclosed quote retains the quote and its view count is still parsed.
    """

    def __init__(self, spark: SparkSession, root: str, literal_quotes: bool = False):
        self.spark = spark
        self.literal_quotes = literal_quotes
        self._folder = StorageDirectory(spark, root)

    def hours(
        self, candidate_hours: Iterable[datetime] | None = None
    ) -> list[datetime]:
        """Return the sorted hours that have a file, optionally limited to ``candidate_hours``."""
        return sorted(self._file_sizes(candidate_hours))

    def read_period(self, timestamp: datetime, grain: Grain = Grain.HOUR) -> DataFrame:
        """Read the counts for the hour or day containing ``timestamp``."""
        return self.read(grain.hours_of(grain.start_of(timestamp)))

    def read(self, hours: Iterable[datetime] | None = None) -> DataFrame:
        """Read the counts for ``hours`` (default: all), keeping duplicates and malformed lines.

        Raises ``MissingInput`` if a requested hour has no file.

        Gzip is not splittable, so each file is decompressed by a single task. Files larger than
        both ``SPREAD_ABOVE_BYTES`` and the average input size per core are repartitioned so that
        parsing and aggregation run on all cores.
        """
        requested_hours = None if hours is None else set(hours)
        sizes = self._file_sizes(requested_hours)
        if requested_hours is not None and requested_hours != sizes.keys():
            raise MissingInput(requested_hours - sizes.keys())
        bytes_per_core = (
            sum(sizes.values()) / self.spark.sparkContext.defaultParallelism
        )
        size_threshold = max(SPREAD_ABOVE_BYTES, bytes_per_core)
        lines_df = self._text(
            [hour for hour, size in sizes.items() if size <= size_threshold]
        )
        if oversized_hours := [
            hour for hour, size in sizes.items() if size > size_threshold
        ]:
            lines_df = lines_df.unionByName(
                repartition_by_position(self._text(oversized_hours))
            )
        return parse_counts(lines_df, self.literal_quotes)

    def arrived_at(self, hour: datetime) -> datetime:
        """Return the modification time of the hour's file, in UTC."""
        return self._folder.modified_at(layout.source_name(hour))

    def read_all_files(self) -> DataFrame:
        """Read ``file_path`` and ``line_text`` from every file under the root, hourly or not."""
        reader = self.spark.read.schema(schemas.LINES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        file_path = self._relative_path("_metadata.file_path").alias("file_path")
        return reader.text(self._folder.root).select(file_path, "line_text")

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream the ``hour_ts`` of newly discovered count files of any age, without opening them."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
            .load(self._folder.path(layout.SOURCE_GLOB))
            .select(
                paths.source_hour(self._relative_path("_metadata.file_path")).alias(
                    "hour_ts"
                )
            )
            .dropna()
        )

    def _relative_path(self, uri_col: str) -> Column:
        decoded_uri = F.url_decode(F.replace(F.col(uri_col), F.lit("+"), F.lit("%2B")))
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", self._folder.root)
        return F.substr(
            F.regexp_replace(decoded_uri, _SCHEME_AND_HOST_PATTERN, ""),
            F.lit(len(root) + 2),
        )

    def _file_sizes(self, hours: Iterable[datetime] | None) -> dict[datetime, int]:
        """Return file sizes by hour, listing each requested month rather than the full history."""
        requested_hours = None if hours is None else set(hours)
        if requested_hours is None:
            patterns = {layout.SOURCE_GLOB}
        else:
            patterns = {
                layout.source_name(hour).rsplit("/", 1)[0] + "/*.gz"
                for hour in requested_hours
            }
        return {
            hour: size
            for pattern in patterns
            for name, size in self._folder.files(pattern).items()
            if (hour := layout.source_hour(name))
            and (requested_hours is None or hour in requested_hours)
        }

    def _text(self, hours: list[datetime]) -> DataFrame:
        files = [self._folder.path(layout.source_name(hour)) for hour in hours]
        lines_df = self.spark.read.schema(schemas.LINES_SCHEMA).text(files)
        return lines_df.select(paths.file_hour("_metadata.file_name"), "line_text")


def repartition_by_position(lines_df: DataFrame) -> DataFrame:
    """Repartition lines across all cores by row position, which is stable across task retries.

    A plain ``repartition`` would first sort the lines in the task that is already the bottleneck.
    """
    num_partitions = lines_df.sparkSession.sparkContext.defaultParallelism
    partition_id = (F.monotonically_increasing_id() % num_partitions).cast("int")
    return (
        lines_df.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .drop("task")
    )


def select_hourly_files(file_lines_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``hour_ts`` for the hourly files in the input, one row per hour."""
    files_df = file_lines_df.select("file_path").distinct()
    # Use explode because a filter would be pushed below the distinct and evaluated for every line.
    hour = F.explode(F.array_compact(F.array(paths.source_hour("file_path"))))
    return files_df.withColumn("hour_ts", hour)


def select_hourly_lines(file_lines_df: DataFrame) -> DataFrame:
    """Return ``hour_ts`` and ``line_text`` for lines whose ``file_path`` is an hourly file."""
    hourly_files_df = F.broadcast(select_hourly_files(file_lines_df))
    return file_lines_df.join(hourly_files_df, "file_path").select(
        "hour_ts", "line_text"
    )


def parse_counts(hourly_lines_df: DataFrame, literal_quotes: bool = False) -> DataFrame:
    """Parse each non-blank line into a typed row. Unparseable fields become null."""
    line = F.col("line_text")
    return (
        hourly_lines_df.filter(~lines.is_blank(line))
        .select("hour_ts", lines.split_fields(line, literal_quotes).alias("fields"))
        .select("hour_ts", *lines.count_columns("fields"))
    )
