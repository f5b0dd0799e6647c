"""Tests for streaming jobs: late data, side outputs, restarts and idempotent batch replay."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from hitparade import Grain, Landing, Publisher, schemas
from hitparade.analytics.trends import busy_hours
from hitparade.sources.reports import list_completed_periods
from hitparade.streaming import monitors
from hitparade.streaming.ingest import DropReplays
from hitparade.streaming.job import read_delivery_stream
from hitparade.streaming.monitors import ArrivalLag, DomainTraffic, SpikeAlerts
from hitparade.streaming.reports import DailyLeaderboard, DayClose, HourlyReportJob
from tests.helpers import (
    Stop,
    hour_at,
    as_multiset,
    create_blocklist_df,
    counts,
    read_csv,
    get_file_mtimes,
    write_hourly_file,
)

DAY = date(2020, 3, 7)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "job"


def run_with_restart_before_commit(job, stream_df):
    """Fail the job between processing and committing a micro-batch, then restart to replay it."""

    def process_then_fail(batch_df, batch_id):
        type(job).process(job, batch_df, batch_id)
        raise Stop

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="helpers.Stop"):
        job.catch_up(stream_df)
    del job.process
    job.catch_up(stream_df)


@pytest.fixture
def deliver(spark, tmp_path):
    input_dir = tmp_path / "inbox"

    def write_input_and_run(job, rows):
        counts(spark, rows).coalesce(2).write.parquet(
            str(input_dir / str(len(list(input_dir.glob("*")))))
        )
        run_with_restart_before_commit(job, read_delivery_stream(spark, str(input_dir)))
        return as_multiset(job.result())

    return write_input_and_run


def test_late_file_is_published_without_rewriting_completed_hours(
    spark, tmp_path, root
):
    source_dir = tmp_path / "landing zone"
    write_hourly_file(source_dir, 26, "aa A 1 0", "aa Spam 9 0")
    write_hourly_file(source_dir, 27, "")
    write_hourly_file(source_dir, 28)
    landing = Landing(spark, source_dir)
    job = HourlyReportJob(
        Publisher(spark, create_blocklist_df(spark, ("aa", "Spam")), str(root)), landing
    )
    run_with_restart_before_commit(job, landing.stream(files_per_batch=1))
    mtimes_before = get_file_mtimes(root / "hourly")

    write_hourly_file(source_dir, -2000, "aa Late 2 0")
    job.catch_up(landing.stream(files_per_batch=1))
    assert as_multiset(job.result()) == as_multiset(
        [(hour_at(26), "aa", 1, "A", 1), (hour_at(-2000), "aa", 2, "Late", 1)]
    )
    assert list_completed_periods(spark, root, Grain.HOUR) == [
        hour_at(-2000),
        hour_at(26),
        hour_at(27),
        hour_at(28),
    ]
    (empty_report,) = (root / Grain.HOUR.report_folder(hour_at(28))).glob("part-*")
    assert read_csv(empty_report) == [list(schemas.REPORT_FIELDS)]
    assert mtimes_before.items() <= get_file_mtimes(root / "hourly").items()


def test_page_below_cutoff_enters_leaderboard_with_cumulative_views(
    spark, root, deliver
):
    job = DailyLeaderboard(spark, str(root), create_blocklist_df(spark), k=1)
    next_day_row = (date(2020, 3, 8), "aa", 1, "C", 1)
    first_result = deliver(
        job, [(0, "aa", "A", 5), (0, "aa", "B", 4), (24, "aa", "C", 1)]
    )
    next_day_mtimes = get_file_mtimes(root / "leaderboard/view_date=2020-03-08")
    assert first_result == as_multiset([(DAY, "aa", 5, "A", 1), next_day_row])
    assert deliver(job, [(1, "aa", "B", 2, 500)]) == as_multiset(
        [(DAY, "aa", 6, "B", 1), next_day_row]
    )
    assert get_file_mtimes(root / "leaderboard/view_date=2020-03-08") == next_day_mtimes


def test_leaderboard_state_does_not_grow_with_batch_count(spark, root):
    job = DailyLeaderboard(spark, str(root), create_blocklist_df(spark))
    for hour in range(4):
        job.process(counts(spark, [(hour, "aa", "A", 2), (hour, "aa", "B", 1)]), hour)
        assert spark.read.parquet(str(root / "page_sums/days")).count() == 2
    assert as_multiset(job.result()) == as_multiset(
        [(DAY, "aa", 8, "A", 1), (DAY, "aa", 4, "B", 2)]
    )


def test_day_closes_once_and_late_rows_go_to_side_output(spark, root, deliver):
    job = DayClose(spark, str(root), create_blocklist_df(spark, ("aa", "Spam")))
    assert deliver(job, [(hour, "aa", "A", 1) for hour in range(1, 24)]) == {}

    rows_after_close = [(5, "aa", "A", 100, 31), (0, "aa", "B", 100, 50)]
    expected = as_multiset([(DAY, hour_at(30), "aa", 33, "A", 1)])
    rows_at_close = [(0, "aa", "Spam", 1, 30), (4, "aa", "A", 10, 30)]
    assert deliver(job, rows_at_close + rows_after_close[:1]) == expected
    mtimes_before = get_file_mtimes(root / "daily")
    assert deliver(job, rows_after_close[1:]) == expected
    assert get_file_mtimes(root / "daily") == mtimes_before
    assert as_multiset(job.rows_after_close()) == as_multiset(
        counts(spark, rows_after_close)
    )


def test_late_traffic_is_counted_separately_and_goes_to_side_output(
    spark, root, deliver
):
    job = DomainTraffic(spark, str(root))
    late_rows = [(0, None, "A", 7, 2.01), (0, None, "A", None, 90)]
    deliver(job, [(0, None, "A", -1, 2), late_rows[0]])
    assert deliver(job, late_rows[1:]) == as_multiset([(hour_at(0), None, 1, -1, 2, 7)])
    assert as_multiset(job.late_rows()) == as_multiset(counts(spark, late_rows))


def test_arrival_hour_metrics_accumulate_across_restarts(spark, root, deliver):
    job = ArrivalLag(spark, str(root))
    assert deliver(job, [(25, None, "A", 1, 26.25)]) == as_multiset(
        [(hour_at(26), None, 1, 0, 75)]
    )
    assert deliver(job, [(0, None, "A", 1, 26.5)]) == as_multiset(
        [(hour_at(26), None, 2, 1, 1590)]
    )


def test_delivery_one_week_out_of_order_is_counted(spark, root, deliver):
    job = ArrivalLag(spark, str(root))
    deliver(job, [(200, "aa", "A", 1, 201)])
    expected = [(hour_at(201), "aa", 1, 0, 60), (hour_at(3), "aa", 2, 2, 180)]
    assert deliver(job, [(0, "aa", "A", 1, 3)] * 2) == as_multiset(expected)


def test_late_row_recomputes_alerts_only_for_affected_page(spark, root, monkeypatch):
    job = SpikeAlerts(spark, str(root), create_blocklist_df(spark))
    job.process(counts(spark, [(5, "aa", "A", 100), (5, "aa", "B", 100)]), 0)
    recomputed_titles = []

    def recording_busy_hours(hourly_df):
        recomputed_titles.extend(row.page_title for row in hourly_df.collect())
        return busy_hours(hourly_df)

    monkeypatch.setattr(monitors, "busy_hours", recording_busy_hours)
    job.process(counts(spark, [(4, "aa", "A", 1)]), 1)
    assert recomputed_titles == ["A", "A"]
    assert as_multiset(job.result()) == as_multiset(
        [(hour_at(5), "aa", "A", 100, 1), (hour_at(5), "aa", "B", 100, 0)]
    )


def test_late_rows_update_and_retract_next_day_alert(spark, root, deliver):
    job = SpikeAlerts(spark, str(root), create_blocklist_df(spark))
    assert deliver(job, [(26, "aa", "A", 100)]) == as_multiset(
        [(hour_at(26), "aa", "A", 100, 0)]
    )
    rows_at_threshold = [(hour, "aa", "A", 80) for hour in (1, 2, 3, 4)]
    assert deliver(job, rows_at_threshold) == as_multiset(
        [(hour_at(26), "aa", "A", 100, 240)]
    )
    assert deliver(job, [(5, "aa", "A", 1)]) == {}


def test_deduplication_keeps_first_arrival_of_each_record(spark, root, deliver):
    job = DropReplays(spark, str(root))
    deliver(
        job, [(0, None, None, None, 2), (0, None, None, None, 1), (0, "aa", "A", 1, 1)]
    )
    result = deliver(job, [(0, None, None, None, 900), (0, "aa", "A", 2, 900)])
    expected_records = [
        (None, None, None, 0, hour_at(1)),
        ("aa", "A", 1, 0, hour_at(1)),
        ("aa", "A", 2, 0, hour_at(900)),
    ]
    assert result == as_multiset((hour_at(0), *record) for record in expected_records)
    assert (root / "records/view_date=2020-03-07").is_dir()
