"""Test how many times jobs scan their input and how they handle nulls, duplicates and skew."""

import pytest
from pyspark.sql import functions as F

from hitparade import Landing
from hitparade.operators import pages
from hitparade.plans.restate import RankedLake
from hitparade.streaming.monitors import SpikeAlerts
from hitparade.streaming.reports import DayClose
from tests.helpers import (
    hour_at,
    as_multiset,
    create_blocklist_df,
    counts,
    write_hourly_file,
)


@pytest.fixture
def metered(spark):
    """Return a factory that builds a view counts DataFrame and a getter for its scan count."""

    def create_instrumented_df(rows):
        df = counts(spark, rows)
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / len(rows)

    return create_instrumented_df


@pytest.fixture(params=[1, 100], ids=["hot page", "no hot page"])
def any_task_size(request, monkeypatch):
    monkeypatch.setattr(pages, "ROWS_PER_TASK", request.param)


@pytest.mark.parametrize("rows_per_task, is_hot", [(4, True), (5, False)])
def test_collect_input_stats_scans_once(metered, monkeypatch, rows_per_task, is_hot):
    monkeypatch.setattr(pages, "ROWS_PER_TASK", rows_per_task)
    null_key_rows = [(hour, None, None, None) for hour in (0, 26, 26, 26, 26)]
    df, get_scan_count = metered(
        [*null_key_rows, (26, "aa", "A", 1), (26, "aa", "B", 1)]
    )
    stats = pages.collect_input_stats(df)
    assert as_multiset(stats.hours) == as_multiset([(hour_at(0), 1), (hour_at(26), 6)])
    assert (stats.row_count, stats.has_hot_page) == (7, is_hot)
    assert (
        pages.preaggregate_if_skewed(df, pages.sum_views, stats) is not df
    ) == is_hot
    assert get_scan_count() == 1


@pytest.mark.parametrize(
    "title, is_hot", [("id", False), ("if(id % 5 = 0, NULL, id)", True)]
)
def test_sampling_distinguishes_key_skew_from_high_hourly_volume(
    spark, monkeypatch, title, is_hot
):
    monkeypatch.setattr(pages, "ROWS_PER_TASK", 5_000)
    df = spark.range(50_000).crossJoin(counts(spark, [(0, "aa", "A", 1)]))
    stats = pages.collect_input_stats(
        df.withColumn("page_title", F.expr(f"string({title})"))
    )
    assert (stats.row_count, stats.has_hot_page) == (50_000, is_hot)


def test_ranked_lake_initial_load_scans_archive_four_times(spark, tmp_path, metered):
    df, get_scan_count = metered([(0, "aa", "A", 1), (1, "aa", "B", 2)])
    RankedLake(
        spark, str(tmp_path), create_blocklist_df(spark, ("aa", "Spam"))
    ).store_archive(df)
    assert get_scan_count() == 4
    assert as_multiset(spark.read.parquet(str(tmp_path / "archived"))) == as_multiset(
        [(hour_at(0),), (hour_at(1),)]
    )


def test_restatement_keeps_nulls_and_sums_duplicates(spark, tmp_path, any_task_size):
    lake = RankedLake(
        spark, str(tmp_path / "lake"), create_blocklist_df(spark, ("aa", None))
    )
    lake.store_archive(counts(spark, [(0, "aa", None, 2), (0, None, None, None)] * 2))
    write_hourly_file(tmp_path / "source", 1, "aa  3 0", "aa  3 0")
    lake.restate(Landing(spark, tmp_path / "source"))
    rollup_grains = ("day", "month", "year")
    assert as_multiset(lake.rankings().drop("period_start")) == as_multiset(
        [
            *(("hour", "aa", views, None, 1) for views in (4, 6)),
            *((grain, "aa", 10, None, 1) for grain in rollup_grains),
            *((grain, None, None, None, 1) for grain in ("hour", *rollup_grains)),
        ]
    )


def test_empty_archive_has_no_rankings(spark, tmp_path):
    lake = RankedLake(spark, str(tmp_path), create_blocklist_df(spark))
    lake.store_archive(counts(spark, []))
    assert lake.rankings().isEmpty()


def test_spike_alerts_scan_batch_three_times(spark, tmp_path, metered):
    df, get_scan_count = metered([(0, "aa", "A", 1), (1, "aa", "A", 100)])
    job = SpikeAlerts(spark, str(tmp_path), create_blocklist_df(spark))
    job.process(df, 0)
    assert get_scan_count() == 3
    assert as_multiset(job.result()) == as_multiset([(hour_at(1), "aa", "A", 100, 1)])


def test_spike_alerts_skip_nulls_and_sum_duplicates_across_batches(
    spark, tmp_path, any_task_size
):
    job = SpikeAlerts(spark, str(tmp_path), create_blocklist_df(spark, ("aa", None)))
    max_long = 2**63 - 1
    invalid = [
        (5, None, "A", 500),
        (5, "aa", None, 500),
        (5, "aa", "A", None),
        (5, "aa", "A", -1),
    ]
    batches = [
        [
            *invalid,
            *[(5, "aa", "A", 20)] * 2,
            (5, "aa", "B", 98),
            (0, "aa", "Huge", max_long),
        ],
        [],
        [(5, "aa", "A", 59), (4, "aa", "B", 7)],
        [(5, "aa", "A", 1), (5, "aa", "B", 1), (30, "aa", "Huge", max_long)],
    ]
    for batch_id, rows in enumerate(batches):
        job.process(counts(spark, rows), batch_id)
    max_long_alerts = [(hour_at(hour), "aa", "Huge", max_long, 0) for hour in (0, 30)]
    assert as_multiset(job.result()) == as_multiset(
        [(hour_at(5), "aa", "A", 100, 0), *max_long_alerts]
    )


def test_daily_close_scans_batch_three_times_or_four_when_day_closes(
    spark, tmp_path, metered
):
    job = DayClose(spark, str(tmp_path), create_blocklist_df(spark))
    df, get_scan_count = metered([(hour, "aa", "A", 1) for hour in range(23)])
    job.process(df, 0)
    assert get_scan_count() == 3
    assert job.rows_after_close().isEmpty()
    df, get_scan_count = metered([(23, "aa", "A", 1)])
    job.process(df, 1)
    assert get_scan_count() == 4
    assert as_multiset(job.result().drop("view_date")) == as_multiset(
        [(hour_at(24), "aa", 24, "A", 1)]
    )


def test_daily_close_keeps_nulls_and_duplicates_and_separates_late_rows(
    spark, tmp_path, any_task_size
):
    job = DayClose(spark, str(tmp_path), create_blocklist_df(spark, ("aa", None)))
    null_key_rows = [(hour, None, None, None) for hour in range(24)]
    late_rows = [(23, None, None, None, 25)] * 2
    job.process(counts(spark, []), 0)
    job.process(
        counts(spark, [*null_key_rows, *[(0, "aa", None, 2)] * 2, *late_rows]), 1
    )
    expected = [(hour_at(24), None, None, None, 1), (hour_at(24), "aa", 4, None, 1)]
    assert as_multiset(job.result().drop("view_date")) == as_multiset(expected)
    assert as_multiset(job.rows_after_close()) == as_multiset(counts(spark, late_rows))
