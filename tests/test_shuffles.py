"""Tests for shuffles and broadcasts in the jobs' physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hitparade import Publisher, schemas
from hitparade.analytics.sensitivity import duplicate_record_impact
from hitparade.operators import joins, pages
from hitparade.plans.lake import DailyTotalsTable, rank_months_and_years
from hitparade.plans.refresh import refresh_reports
from hitparade.plans.requests import process_requests
from hitparade.plans.restate import RankedLake
from hitparade.streaming.ingest import DropReplays
from hitparade.streaming.job import replay_archive
from hitparade.streaming.monitors import SpikeAlerts
from hitparade.streaming.reports import DailyLeaderboard, DayClose
from tests.helpers import (
    hour_at,
    as_multiset,
    create_blocklist_df,
    configured,
    counts,
    create_df,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def written(spark, plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test, in order."""
    plans = []

    def recording_writer(df):
        plans.append(plan_of(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(recording_writer))
    return plans


def extract_shuffle_keys(*plans):
    """Return the partitioning keys of each shuffle in the given plans."""
    return re.findall(r"- Exchange \w+partitioning\((.*), \d+\)", "\n".join(plans))


def test_ranked_lake_does_not_shuffle_duplicate_rows_per_grain(
    spark, tmp_path, written
):
    lake = RankedLake(
        spark, str(tmp_path), create_blocklist_df(spark, ("aa", "Spam")), k=1
    )
    rows = [
        (0, "aa", "A", 2),
        (0, "aa", "A", 2),
        (0, "aa", "B", 3),
        (0, "aa", "Spam", 9),
    ]
    lake.store_archive(counts(spark, rows))
    assert "domain_code, page_title" in extract_shuffle_keys(*written)
    assert "grain, period_start, domain_code, page_title" not in extract_shuffle_keys(
        *written
    )
    assert as_multiset(lake.rankings().drop("period_start")) == as_multiset(
        (grain, "aa", 4, "A", 1) for grain in ("hour", "day", "month", "year")
    )


def test_rows_are_preaggregated_only_when_skewed(spark, monkeypatch):
    counts_df = counts(spark, [(0, "aa", None, 1)] * 5 + [(0, "aa", "B", 1)])
    assert pages.preaggregate_if_skewed(counts_df, pages.sum_views) is counts_df
    monkeypatch.setattr(pages, "ROWS_PER_TASK", 4)
    preaggregated_df = pages.preaggregate_if_skewed(counts_df, pages.sum_views)
    assert as_multiset(preaggregated_df) == as_multiset(
        [("aa", None, 5), ("aa", "B", 1)]
    )


def test_alerts_do_not_shuffle_deliveries_or_explode_pages(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    job = SpikeAlerts(spark, str(tmp_path), create_blocklist_df(spark, ("aa", "Spam")))
    counts_df = counts(
        spark, [(0, "aa", "A", 1), (1, "aa", "A", 100), (1, "aa", "Spam", 100)]
    )
    assert as_multiset(replay_archive(job, counts_df, batches=1)) == as_multiset(
        [(hour_at(1), "aa", "A", 100, 1)]
    )
    delivery_plan, totals_plan, alerts_plan, _ = written
    assert extract_shuffle_keys(delivery_plan) == []
    assert len(extract_shuffle_keys(totals_plan)) == 1
    assert "explode" not in alerts_plan


def test_alerts_scan_and_aggregate_history_once(spark, tmp_path, written):
    job = SpikeAlerts(spark, str(tmp_path), create_blocklist_df(spark, ("aa", "Spam")))
    job.process(counts(spark, [(0, "aa", "A", 100)]), 0)
    _, alerts_plan, _ = written
    assert alerts_plan.count("FileScan parquet") == 1
    assert alerts_plan.count("partial_sum(count_views)") == 1
    assert extract_shuffle_keys(alerts_plan) == ["domain_code, page_title"] * 2


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_requests_share_one_page_shuffle(
    spark, tmp_path, written, monkeypatch, rows_per_task
):
    monkeypatch.setattr(pages, "ROWS_PER_TASK", rows_per_task)
    page_views = [
        ("Spam", 9),
        ("A", 2),
        ("A", 2),
        ("B", 3),
        (None, 3),
        ("C", 1),
        ("D", None),
    ]
    counts_df = counts(
        spark, [(hour, "aa", *page) for hour in range(3) for page in page_views]
    )
    request_rows = [
        (n, hour_at(9), hour_at(n).isoformat(), None, k, None)
        for n, k in enumerate(["1", "2", "2000"])
    ]
    requests_df = create_df(spark, schemas.RUN_REQUESTS_SCHEMA, request_rows)
    log_df = process_requests(
        requests_df,
        counts_df,
        create_blocklist_df(spark, ("aa", "Spam")),
        str(tmp_path),
    )
    report_sizes_df = log_df.select("request_id", "report_rows", "report_views")
    assert as_multiset(report_sizes_df) == as_multiset(
        [(0, 1, 4), (1, 3, 10), (2, 5, 11)]
    )
    assert not re.search(
        "xxhash64|snapshot_id.*page_title", "\n".join(extract_shuffle_keys(*written))
    )


def test_rollup_partition_count_scales_with_row_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(pages, "ROWS_PER_TASK", 10)
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    counts_df = counts(
        spark, [(0, "aa", str(n), -n) for n in range(10 * num_partitions)]
    )
    result = rank_months_and_years(
        counts_df, create_blocklist_df(spark, ("aa", "0"), ("bb", "1")), k=1
    )
    assert set(re.findall(r"\(domain_code, page_title, (\d+)\)", plan_of(result))) == {
        str(num_partitions)
    }
    assert as_multiset(result.drop("period_start")) == as_multiset(
        (grain, "aa", -1, "1", 1) for grain in ("month", "year")
    )


def test_refresh_aggregates_once_and_prefilters_join_with_bloom_filter(
    spark, tmp_path, written
):
    counts_path = str(tmp_path / "counts")
    out_root = str(tmp_path / "reports")
    counts(spark, [(0, "aa", "A", 2), (0, "aa", None, 1)]).write.parquet(counts_path)
    counts_df = spark.read.parquet(counts_path)
    publisher = Publisher(
        spark, create_blocklist_df(spark), out_root, grain="day", allow_incomplete=True
    )
    publisher.backfill_archive(counts_df)
    written.clear()
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        changes_df = refresh_reports(
            counts_df, create_blocklist_df(spark, ("aa", "A"), ("aa", None)), out_root
        )
    assert written[0].count("partial_sum(count_views)") == 1
    assert "bloom_bits" in written[0]
    assert as_multiset(changes_df.select("page_title", "change_kind")) == as_multiset(
        [("A", "left"), (None, "moved")]
    )


def test_duplicate_detection_reuses_page_aggregation_shuffle(spark, plan_of, written):
    counts_df = counts(
        spark, [(0, "aa", "A", 2, 1), (0, "aa", "A", 2, 9), (0, "aa", "B", 3)]
    )
    result = duplicate_record_impact(
        counts_df, create_blocklist_df(spark, ("aa", "Spam"))
    )
    assert not any(
        "total_response_size" in keys
        for keys in extract_shuffle_keys(*written, plan_of(result))
    )
    assert as_multiset(result.drop("view_date")) == as_multiset(
        [("aa", "A", 1, 2, 4, 2), ("aa", "B", 2, 1, 3, 3)]
    )


@pytest.mark.parametrize("rows_per_task, moves", [(100, 1), (1, 2)])
def test_deduplication_shuffles_once_unless_skewed(
    spark, tmp_path, written, monkeypatch, rows_per_task, moves
):
    monkeypatch.setattr(pages, "ROWS_PER_TASK", rows_per_task)
    job = DropReplays(spark, str(tmp_path))
    first_row = (0, "aa", None, None, 1)
    second_row = (0, "aa", "A", 1, 5)
    job.process(counts(spark, [first_row]), 0)
    job.process(
        counts(spark, [(0, "aa", None, None, 5), second_row, (0, "aa", "A", 1, 6)]), 1
    )
    assert len(extract_shuffle_keys(written[-1])) == moves
    assert as_multiset(job.result()) == as_multiset(
        counts(spark, [first_row, second_row]).select(job.result().columns)
    )


def test_daily_totals_are_merged_and_written_with_one_shuffle(spark, tmp_path, written):
    counts_df = counts(spark, [(0, "aa", "A", 1), (1, "aa", "A", 2)])
    job = DailyLeaderboard(spark, str(tmp_path / "board"), create_blocklist_df(spark))
    job.process(counts_df, 0)
    staging_plan, copy_plan, _ = written
    assert len(extract_shuffle_keys(staging_plan, copy_plan)) == 1
    assert as_multiset(job.result().drop("view_date")) == as_multiset(
        [("aa", 3, "A", 1)]
    )
    written.clear()
    DailyTotalsTable(spark, str(tmp_path / "totals")).apply(counts_df, 0)
    assert len(extract_shuffle_keys(*written)) == 1


def test_open_day_is_aggregated_and_written_with_one_shuffle(spark, tmp_path, written):
    job = DayClose(spark, str(tmp_path), create_blocklist_df(spark))
    job.process(counts(spark, [(hour, "aa", "A", 1) for hour in range(24)]), 0)
    _, totals_plan, *_ = written
    assert len(extract_shuffle_keys(totals_plan)) == 1
    assert as_multiset(job.result().drop("view_date")) == as_multiset(
        [(hour_at(24), "aa", 24, "A", 1)]
    )
