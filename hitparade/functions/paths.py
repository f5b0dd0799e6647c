"""Column expressions that build and parse the paths defined in ``hitparade.layout``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitparade.functions.clock import timestamp_at_hour
from hitparade.layout import SUCCESS_MARKER, SOURCE_PATTERN, Grain


def partition_values(hour_col: Column | str) -> dict[str, Column]:
    """Return the zero-padded year, month, day and hour of a timestamp."""
    return {
        "year": F.lpad(F.year(hour_col), 4, "0"),
        "month": F.lpad(F.month(hour_col), 2, "0"),
        "day": F.lpad(F.day(hour_col), 2, "0"),
        "hour": F.lpad(F.hour(hour_col), 2, "0"),
    }


def source_path(hour_col: Column | str) -> Column:
    """Return the path of an hourly count file, relative to the source root."""
    template = "%1$s/%1$s-%2$s/pageviews-%1$s%2$s%3$s-%4$s0000.gz"
    return F.format_string(template, *partition_values(hour_col).values())


def source_hour(path_col: Column | str) -> Column:
    """Parse the hour from a relative path. Return null if it is not a valid hourly file path."""
    return _parse_hour_stamp(F.regexp_extract(path_col, rf"\A{SOURCE_PATTERN}\z", 3))


def file_hour(path_col: str) -> Column:
    """Extract ``hour_ts`` from an hourly file path. Skips validation to be cheap enough per row."""
    date_key = F.substring(path_col, -len("YYYYMMDD-HH0000.gz"), 8).cast("int")
    hour_of_day = F.substring(path_col, -len("HH0000.gz"), 2).cast("int")
    date = F.make_date(
        F.floor(date_key / 10_000), F.floor(date_key / 100) % 100, date_key % 100
    )
    return timestamp_at_hour(date, hour_of_day).alias("hour_ts")


def report_folder(grain: Grain, period_col: Column | str = "period_start") -> Column:
    """Return a period's report directory, relative to the output root."""
    values = partition_values(period_col)
    template = "/".join([grain.root, *(f"{key}=%s" for key in grain.folder_levels)])
    return F.format_string(template, *(values[key] for key in grain.folder_levels))


def parse_marker_period(grain: Grain, path_col: str = "object_path") -> Column:
    """Parse the period from a success marker's relative path. Return null unless it matches exactly."""
    day_pattern = "year=(?!0000)([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})"
    hour_pattern, replacement = (
        ("/hour=([0-9]{2})", "$1$2$3-$4") if grain is Grain.HOUR else ("", "$1$2$3-00")
    )
    pattern = rf"\A{grain.root}/{day_pattern}{hour_pattern}/{SUCCESS_MARKER}\z"
    return F.when(
        F.col(path_col).rlike(pattern),
        _parse_hour_stamp(F.regexp_replace(path_col, pattern, replacement)),
    )


def _parse_hour_stamp(hour_text: Column) -> Column:
    """Parse a ``YYYYMMDD-HH`` string as a timestamp. Return null if it is invalid."""
    spans = ((1, 4), (5, 2), (7, 2), (10, 2))
    parts = [
        F.substring(hour_text, start, length).try_cast("int") for start, length in spans
    ]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
