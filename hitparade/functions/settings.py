"""Parse run settings from table columns. Nulls use the default and invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitparade import settings
from hitparade.functions.clock import timestamp_at_hour
from hitparade.functions.lines import parse_long


def parse_boolean(column: str, default: bool) -> Column:
    normalized = F.lower(column)
    return (
        F.when(normalized.isNull(), default)
        .when(normalized.isin(*settings.TRUE_VALUES), True)
        .when(normalized.isin(*settings.FALSE_VALUES), False)
    )


def top_rank(column: str) -> Column:
    return parse_long(F.coalesce(column, F.lit(str(settings.DEFAULT_TOP_RANK))))


def parse_requested_hour(column: str) -> Column:
    """Parse a timestamp to the hour. Minutes, seconds and the UTC offset are validated but ignored."""
    text = F.coalesce(column, F.lit(settings.DEFAULT_TIME))
    pattern = rf"\A{settings.TIME_PATTERN}\z"
    date = F.regexp_extract(text, pattern, 1).try_cast("date")
    return timestamp_at_hour(
        date, F.zeroifnull(F.regexp_extract(text, pattern, 2).try_cast("int"))
    )
