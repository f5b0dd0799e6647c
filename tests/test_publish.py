"""Tests for report publishing: layout, sorting, skipping, overwrites, missing input and recovery."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrameWriter

from hitparade import Grain, InvalidSetting, MissingInput, Publisher, schemas
from hitparade.plans import publish, refresh
from hitparade.plans.pending import find_pending_periods
from hitparade.plans.refresh import refresh_reports
from hitparade.plans.requests import process_requests
from hitparade.settings import Cut
from hitparade.sinks.exports import export_single_file, export_sorted_files
from hitparade.sources.reports import list_completed_periods
from hitparade.storage import StorageDirectory
from tests.helpers import (
    Stop,
    hour_at,
    as_multiset,
    create_blocklist_df,
    configured,
    counts,
    create_df,
    read_csv,
    get_file_mtimes,
    stop,
    write_hourly_file,
)

HEADER = ["domain_code", "count_views", "page_title", "domain_rank"]
EDGE_CASE_TITLES = [None, "", "null", " ", " a ", "#", "a,b"]
EDGE_CASE_TITLES += ['a"b', '"', "a\\", '\\"', "a\nb", "a\r\nb"]


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def publisher(spark, tmp_path, out):
    blocklist_path = tmp_path / "blocked.txt"
    blocklist_path.write_text("aa Spam\n")
    return lambda **settings: Publisher(
        spark, str(blocklist_path), str(out), **settings
    )


def get_report_dir(out, hour, grain=Grain.HOUR):
    return out / grain.report_folder(hour_at(hour))


def report(out, hour, grain=Grain.HOUR):
    """Check the header of a period's single report file and return its data rows."""
    (file,) = get_report_dir(out, hour, grain).glob("part-*.csv.gz")
    header, *rows = read_csv(file)
    assert header == HEADER
    return [",".join(row) for row in rows]


def make_full_day_rows(first_hour, *pages):
    return [
        (hour, *page) for hour in range(first_hour, first_hour + 24) for page in pages
    ]


def test_report_is_single_sorted_gzip_file_with_success_marker(publisher, source, out):
    lines = [
        "bb B 1 0",
        " N 5 0",
        "aa Low 9 0",
        "aa None",
        "aa High 10 0",
        "aa Spam 99 0",
    ]
    write_hourly_file(source, 26, *lines)
    assert publisher(k="3").report(source, "2020-03-08T02:45:10+09:00").written == [
        hour_at(26)
    ]
    assert report(out, 26) == [
        "aa,10,High,1",
        "aa,9,Low,2",
        "aa,,None,3",
        "bb,1,B,1",
        ",5,N,1",
    ]
    assert json.loads((get_report_dir(out, 26) / "_SUCCESS").read_text()) == {
        "top_rank": 3,
        "ties": "keep",
    }


def test_report_hour_defaults_to_24_hours_ago(publisher, source):
    write_hourly_file(source, 2, "aa A 1 0")
    assert publisher().report(source, now=hour_at(26.5)).written == [hour_at(2)]
    with pytest.raises(MissingInput) as exc_info:
        publisher().report(source)
    age = datetime.now(timezone.utc).replace(tzinfo=None) - exc_info.value.hours[0]
    assert timedelta(hours=24) <= age < timedelta(hours=25, minutes=5)


@pytest.mark.parametrize("hours, in_place", [(1, False), (2, True)])
def test_object_store_report_is_written_directly_to_final_directory(
    publisher, source, out, monkeypatch, hours, in_place
):
    saved_paths = set()
    original_save = DataFrameWriter.save

    def recording_save(writer, path, **options):
        original_save(writer, path, **options)
        saved_paths.add(path)
        assert not list(out.rglob("_SUCCESS"))

    write_hourly_file(source, 0, "aa B 1 0", "aa A 2 0")
    write_hourly_file(source, 1)
    monkeypatch.setattr(DataFrameWriter, "save", recording_save)
    publisher(in_place=in_place).backfill(source, hour_at(0), hour_at(hours))
    assert saved_paths == {str(get_report_dir(out, hour)) for hour in range(hours)}
    assert [report(out, hour) for hour in range(hours)] == [
        ["aa,2,A,1", "aa,1,B,2"],
        [],
    ][:hours]
    assert len(list(out.rglob("_SUCCESS"))) == hours


def test_completed_period_is_skipped_without_reading_input(
    spark, publisher, source, out
):
    write_hourly_file(source, 0, "aa A 1 0")
    publisher().report(source, hour_at(0))
    mtimes_before = get_file_mtimes(out)
    summary = Publisher(spark, "/no/blocklist", str(out), k=1).report(
        "/no/source", hour_at(0)
    )
    assert (summary.written, summary.skipped) == ([], [hour_at(0)])
    assert get_file_mtimes(out) == mtimes_before


def test_force_overwrites_only_requested_range_even_with_empty_result(
    publisher, source, out
):
    for hour in range(3):
        write_hourly_file(source, hour, "aa A 2 0", "aa B 1 0")
    publisher().backfill(source, hour_at(0), hour_at(3))
    unaffected_mtimes = get_file_mtimes(get_report_dir(out, 0)) | get_file_mtimes(
        get_report_dir(out, 2)
    )
    publisher(k=0, force="yes").backfill(source, hour_at(1), hour_at(2))
    assert report(out, 1) == []
    assert (
        get_file_mtimes(get_report_dir(out, 0))
        | get_file_mtimes(get_report_dir(out, 2))
        == unaffected_mtimes
    )


def test_missing_hour_does_not_block_others_and_is_backfilled_later(
    spark, publisher, source, out
):
    write_hourly_file(source, 0, "aa A 1 0")
    write_hourly_file(source, 2, "", " ")
    first_run = publisher().backfill(source, hour_at(0), hour_at(3))
    assert (first_run.written, first_run.missing_hours) == (
        [hour_at(0), hour_at(2)],
        [hour_at(1)],
    )
    assert report(out, 2) == []
    assert list_completed_periods(spark, out, Grain.HOUR) == [hour_at(0), hour_at(2)]

    write_hourly_file(source, 1)
    mtimes_before = get_file_mtimes(out)
    assert publisher().backfill(source, hour_at(0), hour_at(3)).written == [hour_at(1)]
    assert mtimes_before.items() <= get_file_mtimes(out).items()


def test_empty_range_writes_nothing(publisher, source, out):
    write_hourly_file(source, 0, "aa A 1 0")
    assert publisher().backfill(source, hour_at(0), hour_at(0)).written == []
    assert not out.exists()


@pytest.mark.parametrize(
    "setting", [{"k": "ten"}, {"force": "maybe"}, {"grain": "week"}, {"ties": "random"}]
)
def test_invalid_settings_are_rejected(publisher, setting):
    with pytest.raises(InvalidSetting):
        publisher(**setting)


def test_daily_report_requires_all_hours_and_preserves_hourly_reports(
    publisher, source, out
):
    for hour in range(23):
        write_hourly_file(source, hour, "aa Steady 2 0", f"aa Once_{hour} 3 0")
    publisher().report(source, hour_at(4))
    hourly_mtimes = get_file_mtimes(out)
    with pytest.raises(MissingInput) as exc_info:
        publisher(grain="day").report(source, hour_at(4))
    assert exc_info.value.hours == [hour_at(23)]
    assert get_file_mtimes(out) == hourly_mtimes

    publisher(grain="day", k=1, allow_incomplete=True).report(source, hour_at(4))
    assert report(out, 0, Grain.DAY) == ["aa,46,Steady,1"]
    assert publisher(grain="day").read().isEmpty()

    write_hourly_file(source, 23, "aa Steady 2 0")
    publisher(grain="day", k=1).report(source, hour_at(4))
    assert report(out, 0, Grain.DAY) == ["aa,48,Steady,1"]
    assert get_file_mtimes(out / "hourly") == hourly_mtimes


def test_interrupted_run_is_retried_and_partial_output_is_removed(
    publisher, source, out, monkeypatch
):
    write_hourly_file(source, 0, "aa A 1 0")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(publish, "mark_finished", stop)
        publisher().catch_up(source)
    # Simulate partial output left by an interrupted upload.
    (get_report_dir(out, 0) / "_temporary/0").mkdir(parents=True)
    (get_report_dir(out, 0) / "part-00007-half.csv.gz").write_bytes(b"\x1f")
    assert publisher().catch_up(source).written == [hour_at(0)]
    assert report(out, 0) == ["aa,1,A,1"]
    assert not (get_report_dir(out, 0) / "_temporary").exists()


def test_long_range_preserves_batches_completed_before_failure(
    spark, publisher, source, out, monkeypatch
):
    for hour in range(3):
        write_hourly_file(source, hour, *[f"aa A {2**62} 0"] * (2 if hour == 2 else 1))
    monkeypatch.setattr(publish, "HOURS_PER_JOB", 2)
    with pytest.raises(Exception, match="overflow"):
        publisher().catch_up(source)
    assert list_completed_periods(spark, out, Grain.HOUR) == [hour_at(0), hour_at(1)]


def test_second_archive_backfill_retries_only_incomplete_days(spark, publisher):
    rows = make_full_day_rows(0, ("aa", "Spam", 1)) + make_full_day_rows(
        24, ("aa", "A", 1)
    )
    first_run = publisher(grain="day").backfill_archive(counts(spark, rows[:-1]))
    assert (first_run.written, first_run.held_back) == ([hour_at(0)], [hour_at(24)])
    assert publisher(grain="day").backfill_archive(counts(spark, rows)).written == [
        hour_at(24)
    ]


@pytest.mark.parametrize("compression, suffix", [("gzip", ".gz"), ("none", ".csv")])
def test_edge_case_titles_round_trip(spark, publisher, out, compression, suffix):
    rows = [(0, title, title, 1) for title in EDGE_CASE_TITLES]
    publisher(compression=compression).backfill_archive(counts(spark, rows))
    assert as_multiset(publisher().read()) == as_multiset(
        (hour_at(0), title, 1, title, 1) for title in EDGE_CASE_TITLES
    )
    (file,) = get_report_dir(out, 0).glob(f"part-*{suffix}")
    assert sorted(row[2] for row in read_csv(file)[1:]) == sorted(
        t or "" for t in EDGE_CASE_TITLES
    )


def test_forced_planning_includes_completed_periods(spark):
    marker_path = f"{Grain.HOUR.report_folder(hour_at(0))}/_SUCCESS"
    listing_df = create_df(
        spark, schemas.OBJECT_LISTING_SCHEMA, [(marker_path, 0, hour_at(2))]
    )
    counts_df = counts(spark, [(0, "aa", "A", 1), (2, "aa", "A", 1)])
    pending = [
        ("hour", hour_at(1), False),
        ("hour", hour_at(2), True),
        ("day", hour_at(0), False),
    ]
    for force, expected in (
        (False, pending),
        (True, [*pending, ("hour", hour_at(0), True)]),
    ):
        pending_df = find_pending_periods(counts_df, listing_df, force).select(
            "grain", "period_start", "is_ready"
        )
        assert as_multiset(pending_df) == as_multiset(expected)


def test_refresh_rewrites_only_changed_days(spark, publisher, out):
    pages = [("aa", "Spam", 9), ("aa", "A", 2), ("aa", "B", 1)]
    rows = (
        make_full_day_rows(0, *pages)
        + make_full_day_rows(24, ("aa", "C", 1))
        + make_full_day_rows(48, *pages)
    )
    publisher(grain="day").backfill_archive(counts(spark, rows))
    unaffected_mtimes = get_file_mtimes(
        get_report_dir(out, 24, Grain.DAY)
    ) | get_file_mtimes(get_report_dir(out, 48, Grain.DAY))

    truncated_counts_df = counts(spark, rows[:-9])
    new_blocklist_df = create_blocklist_df(spark, ("aa", "B"))
    changes_df = refresh_reports(truncated_counts_df, new_blocklist_df, str(out))
    expected_changes = [("Spam", "entered"), ("A", "moved"), ("B", "left")]
    assert as_multiset(changes_df.select("page_title", "change_kind")) == as_multiset(
        expected_changes
    )
    assert report(out, 0, Grain.DAY) == ["aa,216,Spam,1", "aa,48,A,2"]
    assert unaffected_mtimes.items() <= get_file_mtimes(out).items()
    assert list_completed_periods(spark, out, Grain.DAY) == [
        hour_at(0),
        hour_at(24),
        hour_at(48),
    ]
    assert refresh_reports(truncated_counts_df, new_blocklist_df, str(out)).isEmpty()


def test_refresh_preserves_rank_cutoff_of_each_report(
    spark, publisher, out, monkeypatch
):
    pages = [("aa", f"P{n:02}", 50 - n // 4) for n in range(40)]
    rows = (
        make_full_day_rows(0, *pages)
        + make_full_day_rows(24, *pages)
        + make_full_day_rows(48, *pages)
    )
    rows = counts(spark, rows + [(72, *page) for page in pages])
    for day, (k, ties) in enumerate(
        [(30, "keep"), (3, "break"), (1, "keep"), (2, "dense")]
    ):
        daily_publisher = publisher(grain="day", k=k, ties=ties, allow_incomplete=True)
        daily_publisher.backfill_archive(
            rows, (hour_at(24 * day), hour_at(24 * day + 1))
        )
    mtimes_before = get_file_mtimes(out)
    assert refresh_reports(rows, create_blocklist_df(spark), str(out)).isEmpty()
    assert get_file_mtimes(out) == mtimes_before

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(refresh, "mark_finished", stop)
        refresh_reports(rows, create_blocklist_df(spark, ("aa", "P00")), str(out))
    assert refresh_reports(
        rows, create_blocklist_df(spark, ("aa", "P00")), str(out)
    ).isEmpty()
    assert [len(report(out, 24 * day, Grain.DAY)) for day in range(4)] == [31, 3, 3, 7]
    assert list_completed_periods(spark, out, Grain.DAY) == [
        hour_at(0),
        hour_at(24),
        hour_at(48),
    ]


def test_refresh_skips_report_with_unknown_cutoff_unless_one_is_given(
    spark, publisher, out
):
    counts_df = counts(spark, [(0, "aa", "A", 2), (0, "aa", "B", 1)])
    new_blocklist_df = create_blocklist_df(spark, ("aa", "A"))
    publisher().backfill_archive(counts_df)
    StorageDirectory(spark, get_report_dir(out, 0)).write_text("_SUCCESS")
    assert refresh_reports(counts_df, new_blocklist_df, str(out), Grain.HOUR).isEmpty()
    refresh_reports(
        counts_df, new_blocklist_df, str(out), Grain.HOUR, assumed_cut=Cut(1)
    )
    assert report(out, 0) == ["aa,1,B,1"]


def test_requests_store_latest_report_and_run_log(spark, out):
    counts_df = counts(
        spark, [(0, "aa", "A", 2, 1), (0, "aa", "B", 1, 1), (0, "aa", "B", 5, 9)]
    )

    def run_requests(*requests):
        request_rows = [
            (request_id, hour_at(request_hour), "2020-03-07", None, k, force)
            for request_id, request_hour, k, force in requests
        ]
        log_df = process_requests(
            create_df(spark, schemas.RUN_REQUESTS_SCHEMA, request_rows),
            counts_df,
            create_blocklist_df(spark),
            out,
        )
        return [tuple(row)[3:] for row in log_df.orderBy("request_id").collect()]

    assert run_requests(
        (1, 0.5, None, None),
        (2, 1, None, None),
        (3, 0.5, None, None),
        (4, 9, "1", "yes"),
        (5, 9, "x", "yes"),
        (6, 0.5, None, "yes"),
    ) == [
        ("failed", None, None),
        ("written", 2, 3),
        ("skipped", None, None),
        ("written", 1, 6),
        ("invalid", None, None),
        ("failed", None, None),
    ]
    assert run_requests((7, 20, None, None)) == [("skipped", None, None)]
    assert report(out, 0) == ["aa,6,B,1"]
    assert spark.read.parquet(str(out / "run_log")).count() == 7


def test_single_file_export_overwrites_previous_export(spark, out):
    export_single_file(
        create_df(spark, schemas.REPORT_SCHEMA, [("zz", 1, "Old", 1)]), str(out)
    )
    export_single_file(
        create_df(spark, schemas.REPORT_SCHEMA, [("b", 1, "B", 1), ("a", 2, "A", 1)]),
        str(out),
    )
    (file,) = out.glob("part-*")
    assert file.read_text().splitlines() == [",".join(HEADER), "a,2,A,1", "b,1,B,1"]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            export_single_file(create_df(spark, schemas.REPORT_SCHEMA, []), str(path))
    assert notes_path.read_text() == "keep me"


def test_sorted_export_is_globally_ordered_across_part_files(spark, out):
    rows = [("aa", 1, title) for title in [*map(str, range(2000)), *EDGE_CASE_TITLES]]
    totals_df = create_df(
        spark, "domain_code STRING, count_views BIGINT, page_title STRING", rows
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = export_sorted_files(totals_df, str(out))
    files = sorted(out.glob("part-*.csv.gz"))
    line_numbers = [int(row[0]) for file in files for row in read_csv(file)[1:]]
    assert len(files) > 1
    assert line_numbers == list(range(1, len(rows) + 1))
    rows.sort(key=lambda row: (row[2] is None, row[2]))
    assert as_multiset(exported_df) == as_multiset(
        (line_number, *row) for line_number, row in enumerate(rows, 1)
    )
