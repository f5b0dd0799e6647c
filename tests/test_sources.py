"""Tests for reading pageview count files and blocklists. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import PythonException

from hitparade import (
    Grain,
    InvalidSetting,
    Landing,
    MissingInput,
    layout,
    read_blocklist,
)
from hitparade.schemas import COUNT_FIELDS
from hitparade.sources import web
from hitparade.sources.blocklist import parse_blocklist
from tests.helpers import hour_at, as_multiset, write_hourly_file

# Each case is an input line without its domain, the expected (title, views, size),
# and the expected values with literal_quotes=True (None if they are the same).
LINE_PARSING_CASES = [
    ("Plain 3 0", ("Plain", 3, 0), None),
    ("Café,x +17 -1", ("Café,x", 17, -1), None),
    ("null 007 0", ("null", 7, 0), None),
    ("Short", ("Short", None, None), None),
    ("Bad x 1.5", ("Bad", None, None), None),
    ("Extra 8 0 9", ("Extra", 8, 0), None),
    ("Two words 10 0", ("Two", None, 10), None),
    (" 9 0", (None, 9, 0), None),
    ("Tab\t1\t0", ("Tab\t1\t0", None, None), None),
    ("Edge 9223372036854775807 9223372036854775808", ("Edge", 2**63 - 1, None), None),
    ("Back\\slash 2 0", ("Back\\slash", 2, 0), None),
    ('"A"_b 1 0', ('"A"_b', 1, 0), None),
    ('A_"b" 1 0', ('A_"b"', 1, 0), None),
    ('"Quoted" 4 0', ("Quoted", 4, 0), ('"Quoted"', 4, 0)),
    ('"Two words" "4" 0', ("Two words", 4, 0), ('"Two', None, None)),
    ('"" 5 0', (None, 5, 0), ('""', 5, 0)),
    ('"Open 6 0', ("Open 6 0", None, None), ('"Open', 6, 0)),
]


@pytest.fixture
def source(tmp_path):
    write_hourly_file(
        tmp_path, 26, "", " \t ", *(f"aa {line}" for line, _, _ in LINE_PARSING_CASES)
    )
    return str(tmp_path)


def test_parses_lines_into_fields(spark, source):
    expected = [(hour_at(26), "aa", *fields) for _, fields, _ in LINE_PARSING_CASES]
    assert as_multiset(Landing(spark, source).read()) == as_multiset(expected)


def test_literal_quotes_disables_quote_parsing(spark, source):
    expected = [
        (hour_at(26), "aa", *(literal_fields or fields))
        for _, fields, literal_fields in LINE_PARSING_CASES
    ]
    assert as_multiset(
        Landing(spark, source, literal_quotes=True).read()
    ) == as_multiset(expected)


def test_parsing_matches_space_delimited_csv_reader(spark, source):
    parsed_df = Landing(spark, source).read().select(*COUNT_FIELDS)
    file = f"{source}/{layout.source_name(hour_at(26))}"
    assert as_multiset(parsed_df) == as_multiset(
        spark.read.csv(file, schema=parsed_df.schema, sep=" ")
    )


def test_numeric_fields_accept_only_sign_and_ascii_digits(spark, tmp_path):
    lines = ("aa A \u0663 1\t", "aa B \t1 +", "aa C 1e3 1\u2028", "aa D \x7f1 1\x7f")
    write_hourly_file(tmp_path, 0, *lines)
    numeric_df = (
        Landing(spark, tmp_path).read().select("count_views", "total_response_size")
    )
    assert as_multiset(numeric_df) == as_multiset([(None, None)] * 4)


def test_reads_hour_day_or_selected_files_into_one_dataframe(spark, tmp_path):
    for hour in range(25):
        write_hourly_file(tmp_path, hour, "aa Same 1 0", "aa Same 1 0")
    landing = Landing(spark, tmp_path)
    assert as_multiset(
        landing.read_period(hour_at(5.75)).select("hour_ts")
    ) == as_multiset([(hour_at(5),)] * 2)
    assert landing.read_period(hour_at(5), Grain.DAY).count() == 48
    assert landing.read([hour_at(1), hour_at(24)]).count() == 4
    with pytest.raises(MissingInput, match="2020-03-08T01 to 2020-03-08T23"):
        landing.read_period(hour_at(24), Grain.DAY)


def test_read_ignores_files_not_matching_hourly_layout(spark, tmp_path):
    root = tmp_path / "odd name+100%"
    write_hourly_file(root, 0, "aa Real 1 0")
    ignored_files = [
        "pageviews-20200307-010000.gz.tmp",
        "pageviews-20200407-000000.gz",
        "sums.txt",
    ]
    for name in ignored_files:
        content = b"aa Stray 1 0\n"
        (root / "2020/2020-03" / name).write_bytes(
            gzip.compress(content) if name[-1] == "z" else content
        )
    landing = Landing(spark, root)
    assert as_multiset(landing.read()) == as_multiset(
        [(hour_at(0), "aa", "Real", 1, 0)]
    )
    file_paths = {row.file_path for row in landing.read_all_files().collect()}
    assert file_paths == {
        layout.source_name(hour_at(0)),
        *(f"2020/2020-03/{name}" for name in ignored_files),
    }


def test_oversized_file_is_repartitioned_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    write_hourly_file(tmp_path, 0, *(f"aa Page_{n} 1 0" for n in range(5000)))
    write_hourly_file(tmp_path, 1, "aa Small 1 0")
    landing = Landing(spark, tmp_path)
    baseline_df = landing.read()
    monkeypatch.setattr("hitparade.sources.landing.SPREAD_ABOVE_BYTES", 0)
    repartitioned_df = landing.read()
    num_partitions = (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
    )
    assert num_partitions >= spark.sparkContext.defaultParallelism
    assert as_multiset(repartitioned_df) == as_multiset(baseline_df)


def test_reads_blocklist_from_file_and_url(spark, tmp_path):
    file = tmp_path / "blocked.txt"
    file.write_text('aa A\naa A\n\naa "B c" surplus\naa\n T\naa\tU\n')
    expected = [
        ("aa", "A"),
        ("aa", "A"),
        ("aa", "B c"),
        ("aa", None),
        (None, "T"),
        ("aa\tU", None),
    ]
    assert as_multiset(read_blocklist(spark, str(file))) == as_multiset(expected)
    assert as_multiset(
        parse_blocklist(web.download_lines(spark, "", [file.as_uri()]))
    ) == as_multiset(expected)


def test_url_source_matches_directory_source(spark, source, tmp_path):
    web_landing = web.WebLanding(spark, tmp_path.as_uri())
    assert web_landing.hours([hour_at(25), hour_at(26), hour_at(27)]) == [hour_at(26)]
    assert as_multiset(web_landing.read([hour_at(26)])) == as_multiset(
        Landing(spark, source).read()
    )


def test_truncated_download_fails(spark, source, tmp_path):
    file = tmp_path / layout.source_name(hour_at(26))
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(PythonException, match="EOFError"):
        web.WebLanding(spark, tmp_path.as_uri()).read([hour_at(26)]).collect()


def test_url_source_does_not_support_listing(spark):
    with pytest.raises(InvalidSetting):
        web.open_landing(spark, "https://counts.invalid/hourly").hours()
