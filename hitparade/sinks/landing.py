"""Restore text files from line-level archive tables and object listings."""

from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.clock import to_epoch_hour, view_date
from hitparade.layout import source_name
from hitparade.sources.landing import select_hourly_lines
from hitparade.storage import StorageDirectory, parallel_map, new_scratch_path


def restore_landing(file_lines_df: DataFrame) -> str:
    """Restore archived hourly files as gzip files under a new source root and return its path."""
    spark = file_lines_df.sparkSession
    scratch_dir = StorageDirectory(spark, new_scratch_path(spark, "landing"))
    (
        select_hourly_lines(file_lines_df)
        .repartitionById(spark.sparkContext.defaultParallelism, to_epoch_hour())
        .select(view_date(), F.hour("hour_ts").alias("hour"), "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("view_date", "hour")
        .text(scratch_dir.path("parts"), compression="gzip")
    )

    def move_part_file(part_file: str) -> None:
        hour = datetime.strptime(
            part_file.rsplit("/", 1)[0], "parts/view_date=%Y-%m-%d/hour=%H"
        )
        scratch_dir.move_in(scratch_dir.path(part_file), f"files/{source_name(hour)}")

    parallel_map(move_part_file, scratch_dir.files("parts/view_date=*/hour=*/part-*"))
    return scratch_dir.path("files")


def restore_listing(listing_df: DataFrame) -> str:
    """Create an empty file for each listed object under a new output root and return its path.

    The listing is safe to collect: it grows with the number of periods, not with traffic.
    """
    output_dir = StorageDirectory(
        listing_df.sparkSession, new_scratch_path(listing_df.sparkSession, "reports")
    )
    # File system paths must be unique and cannot contain colons or empty, "." or ".." segments.
    valid_df = listing_df.filter(~F.col("object_path").rlike(r":|(^|/)\.{0,2}(/|$)"))
    paths = {PurePosixPath(row.object_path) for row in valid_df.collect()}
    parallel_map(
        output_dir.write_text,
        map(str, paths.difference(*(path.parents for path in paths))),
    )
    return output_dir.root


def restore_text(lines_df: DataFrame) -> str:
    """Write ``line_text`` as plain text files to a new directory and return its path."""
    path = new_scratch_path(lines_df.sparkSession, "text")
    lines_df.select("line_text").write.text(path)
    return path
