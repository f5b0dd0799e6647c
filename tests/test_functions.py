"""Test path, setting, domain and title column expressions against plain Python equivalents."""

import unicodedata
from datetime import datetime
from urllib.parse import unquote_to_bytes

import pytest
from hypothesis import settings

from hitparade import Grain, InvalidSetting, layout
from hitparade import settings as run_settings
from hitparade.functions import clock, domains, paths
from hitparade.functions import settings as setting_columns
from tests.helpers import hour_at, create_df

HOURS = [
    hour_at(26),
    datetime(2019, 12, 30),
    datetime(2020, 2, 29, 23),
    datetime(1969, 12, 31, 23),
]


def evaluate_columns(spark, dtype, values, *columns):
    rows = (
        create_df(spark, f"value {dtype}", [(value,) for value in values])
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def test_builds_source_and_report_paths_for_period():
    hour = datetime(2019, 12, 30, 4)
    assert layout.source_name(hour) == "2019/2019-12/pageviews-20191230-040000.gz"
    assert (
        Grain.HOUR.report_folder(hour)
        == "hourly/format=csv/year=2019/month=12/day=30/hour=04"
    )
    assert Grain.DAY.report_folder(hour) == "daily/format=csv/year=2019/month=12/day=30"


def test_period_range_includes_start_and_excludes_end():
    assert Grain.HOUR.periods(hour_at(1.5), hour_at(3)) == [hour_at(1), hour_at(2)]
    assert Grain.DAY.periods(hour_at(5), hour_at(25)) == [hour_at(0), hour_at(24)]
    assert (
        Grain.HOUR.periods(hour_at(1.5), hour_at(1.5))
        == Grain.HOUR.periods(hour_at(3), hour_at(1))
        == []
    )


def test_hours_round_trip_through_source_path_and_epoch_hour(spark):
    path = paths.source_path("value")
    round_trip = clock.from_epoch_hour(clock.to_epoch_hour("value"))
    result = evaluate_columns(
        spark, "TIMESTAMP_NTZ", HOURS, path, paths.source_hour(path), round_trip
    )
    assert result == [(layout.source_name(hour), hour, hour) for hour in HOURS]
    assert [layout.source_hour(path) for path, _, _ in result] == HOURS


@pytest.mark.parametrize("grain", Grain)
def test_parse_marker_period_requires_exact_path_match(spark, grain):
    periods = [grain.start_of(hour) for hour in HOURS]
    folders = evaluate_columns(
        spark, "TIMESTAMP_NTZ", periods, paths.report_folder(grain, "value")
    )
    assert folders == [grain.report_folder(period) for period in periods]
    markers = [f"{folder}/_SUCCESS" for folder in folders]
    invalid = [
        f"x/{markers[0]}",
        f"{markers[0]}\n",
        markers[0].replace("=03", "=3"),
        folders[0],
    ]
    parsed = evaluate_columns(
        spark, "STRING", markers + invalid, paths.parse_marker_period(grain, "value")
    )
    assert parsed == periods + [None] * len(invalid)


def parse_or_none(parse, text):
    try:
        return parse(text)
    except InvalidSetting:
        return None


def test_time_parsing_matches_in_python_and_spark(spark):
    valid = ["2020-03-08T02", "2020-03-08 02:59", "2020-03-08T02:00:59-11:30"]
    invalid = ["", " 2020-03-08", "2021-02-29", "2020-03-08T24", "2020-03-08T02:00:60"]
    invalid += [
        "2020-03-08+01:00",
        "2020-03-08T02Z",
        "2020-03-08t02",
        "20200308",
        "0000-01-01",
    ]
    cases = {
        "2020-03-08": hour_at(24),
        **dict.fromkeys(valid, hour_at(26)),
        **dict.fromkeys(invalid),
    }
    python_results = [parse_or_none(run_settings.parse_time, text) for text in cases]
    assert [time and Grain.HOUR.start_of(time) for time in python_results] == list(
        cases.values()
    )
    spark_results = evaluate_columns(
        spark, "STRING", [*cases, None], setting_columns.parse_requested_hour("value")
    )
    assert spark_results == [*cases.values(), datetime(2020, 1, 21, 11)]


def test_flag_parsing_matches_in_python_and_spark(spark):
    cases = {
        "Y": True,
        "tRuE": True,
        "1": True,
        "OFF": False,
        "0": False,
        "": None,
        "on ": None,
    }
    assert [parse_or_none(run_settings.parse_flag, text) for text in cases] == [
        *cases.values()
    ]
    spark_results = evaluate_columns(
        spark, "STRING", [*cases, None], setting_columns.parse_boolean("value", True)
    )
    assert spark_results == [*cases.values(), True]


def test_top_rank_parsing_matches_in_python_and_spark(spark):
    cases = {"+3": 3, "-1": -1, "2.5": None, " 3": None, "1_0": None, str(2**63): None}
    assert [parse_or_none(run_settings.parse_top_rank, text) for text in cases] == [
        *cases.values()
    ]
    spark_results = evaluate_columns(
        spark, "STRING", [*cases, None], setting_columns.top_rank("value")
    )
    assert spark_results == [*cases.values(), 25]


def test_parses_domain_code_into_language_platform_and_site(spark):
    cases = {
        "aa": ("aa", "desktop", "main"),
        "aa.m": ("aa", "mobile", "main"),
        "aa.map": ("aa", "desktop", "map"),
        "aa.m.x.m": ("aa", "mobile", "x.m"),
        "m": ("m", "desktop", "main"),
    }
    columns = [
        parse("value")
        for parse in (domains.language_code, domains.platform, domains.site)
    ]
    assert evaluate_columns(spark, "STRING", cases, *columns) == list(cases.values())


def reference_normalize_title(title):
    try:
        title = unquote_to_bytes(title).decode()
    except UnicodeDecodeError:
        pass
    casefolded = unicodedata.normalize("NFD", title).casefold()
    return unicodedata.normalize("NFC", casefolded).replace(" ", "_").strip("_")


FUZZ_FRAGMENTS = [
    "%",
    "%2",
    "%25",
    "%20",
    "%C3",
    "%a9",
    "%89",
    "%EF%BF%BD",
    "%ED%A0%80",
    "%F0%9F%8C",
]
FUZZ_FRAGMENTS += [
    "%BF",
    "%CC%81",
    "+",
    "%2B",
    " ",
    "_",
    "E",
    "41",
    "Ж",
    "Σ",
    "ς",
    "İ",
    "ß",
]
FUZZ_FRAGMENTS += ["\u0301", "\ufffd", "\U0001f33f"]
