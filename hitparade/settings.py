"""Defaults, parsing and validation for run settings.

``hitparade.functions.settings`` parses the same formats from DataFrame columns.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from hitparade.layout import Grain

# Defaults for run requests that omit the rank cutoff or the target time.
DEFAULT_TOP_RANK = 25
DEFAULT_TIME = "2020-01-21T11:00:00"

# A run with no explicit target time publishes the period at its start time minus this lag.
SCHEDULED_RUN_LAG = timedelta(hours=24)

# Accepted boolean flag values (case-insensitive).
TRUE_VALUES = ("y", "yes", "t", "true", "on", "1")
FALSE_VALUES = ("n", "no", "f", "false", "off", "0")

# Matches a date (group 1), optional hour, minute and second (groups 2 to 4) and an ignored offset.
_HOUR, _SIXTY = "[01][0-9]|2[0-3]", "[0-5][0-9]"
TIME_PATTERN = (
    "(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})"
    f"(?:[T ]({_HOUR})(?::({_SIXTY})(?::({_SIXTY}))?)?(?:[+-](?:{_HOUR}):{_SIXTY})?)?"
)


class InvalidSetting(ValueError):
    """Raised for an invalid setting, before any input is read or any output is modified."""


class Cut(NamedTuple):
    """The maximum rank to include in a report and the tie rule to apply."""

    top_rank: int = DEFAULT_TOP_RANK
    ties: str = "keep"


def get_scheduled_target_time(now: str | date | None = None) -> datetime:
    """Return the target time for a scheduled run. ``now`` defaults to the current UTC time."""
    return (
        parse_time(datetime.now(timezone.utc) if now is None else now)
        - SCHEDULED_RUN_LAG
    )


def parse_time(value: str | date) -> datetime:
    """Parse ``value`` as a naive datetime. Any UTC offset is dropped without conversion."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    match = re.fullmatch(TIME_PATTERN, str(value))
    if not match:
        raise InvalidSetting(f"not a time such as {DEFAULT_TIME}: {value!r}")
    date_part, *time_parts = match.groups("00")
    try:
        return datetime.fromisoformat(f"{date_part}T{':'.join(time_parts)}")
    except ValueError as error:
        raise InvalidSetting(f"not a real date: {value!r}") from error


def parse_flag(value: str | bool) -> bool:
    normalized = str(value).lower()
    if normalized not in TRUE_VALUES + FALSE_VALUES:
        raise InvalidSetting(f"not a flag such as true or false: {value!r}")
    return normalized in TRUE_VALUES


def parse_top_rank(value: str | int) -> int:
    """Parse the rank cutoff. Zero and negative values are allowed and produce empty reports."""
    if (
        not re.fullmatch("[+-]?[0-9]+", str(value))
        or not -(2**63) <= int(value) < 2**63
    ):
        raise InvalidSetting(f"not a 64-bit whole number: {value!r}")
    return int(value)


def parse_grain(value: str | Grain) -> Grain:
    try:
        return Grain(value)
    except ValueError as error:
        raise InvalidSetting(f"not a grain, hour or day: {value!r}") from error
