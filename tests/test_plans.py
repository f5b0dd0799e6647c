"""Tests for physical plan properties that affect scalability."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hitparade.operators import joins
from hitparade.queries import get_query_catalog
from tests.helpers import configured

COUNTS_SCAN_PATTERN = r"FileScan parquet \[[^]]*count_views.*view_counts\.parquet"


@pytest.fixture
def plans_of(spark, odd_dir, capsys, monkeypatch):
    """Return a function that gets executed plans for a query's result and intermediate writes."""
    written_dfs = []

    def record_write(df):
        written_dfs.append(df)
        return DataFrameWriter(df)

    def get_executed_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    def get_query_plans(query_name):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            result = get_query_catalog()[query_name](spark, odd_dir)
            return "\n".join(map(get_executed_plan, [*written_dfs, result]))

    monkeypatch.setattr(type(spark.range(0)), "write", property(record_write))
    return get_query_plans


@pytest.mark.parametrize(
    "name",
    [
        "top_pages",
        "top_k_dense",
        "rank_in_group",
        "global_top_titles",
        "trending_pages",
        "burst_trimmed_top_pages",
        "rolling_24h_top_pages",
        "daily_backfill",
        "scheduled_runs",
    ],
)
def test_ranking_scans_counts_once_without_python_udfs(plans_of, name):
    plan = plans_of(name)
    assert len(re.findall(COUNTS_SCAN_PATTERN, plan)) == 1
    assert "total_response_size" not in plan
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_rank_join_reuses_totals_exchange(spark, plans_of):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plans_of("rank_in_group")
    assert plan.count("functions=[sum(count_views") == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(xxhash64", plan)) == 2
    assert (
        len(re.findall(r"ReusedExchange .* Exchange hashpartitioning\(xxhash64", plan))
        == 1
    )


def test_top_pages_filters_totals_before_reshuffling(plans_of):
    plan = plans_of("top_pages")
    assert plan.count("partial_sum(count_views") == 1
    assert "SortMergeJoin" not in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("isnull(top_ranks")


def test_approx_top_pages_aggregates_before_shuffle(spark, plans_of, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plans_of("approx_top_pages")
    above_scan = plan[: re.search(COUNTS_SCAN_PATTERN, plan).start()]
    assert above_scan.rindex("Exchange") < above_scan.rindex("partial_sum")


def test_quantiles_do_not_shuffle_by_title(plans_of):
    assert not re.search(
        "Exchange hashpartitioning.*page_title", plans_of("approx_view_quantiles")
    )


def test_hourly_report_restores_only_one_source_file(spark, odd_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("landing-*"))
    get_query_catalog()["hourly_report"](spark, odd_dir)
    (landing_dir,) = set(checkpoint_dir.glob("landing-*")) - existing_dirs
    assert [file.name for file in landing_dir.rglob("*.gz")] == [
        "pageviews-20200121-110000.gz"
    ]


def test_large_blocklist_is_joined_after_aggregation(spark, plans_of):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plans_of("top_k_exact")
    assert "Broadcast" not in plan
    assert plan.index("LeftAnti") < plan.index("partial_sum")


def test_titles_are_normalized_after_aggregation(plans_of):
    plan = plans_of("canonical_title_top_pages")
    above_scan = plan[: re.search(COUNTS_SCAN_PATTERN, plan).start()]
    assert above_scan.rindex("ArrowEvalPython") < above_scan.rindex("partial_sum")


def test_exact_top_k_applies_group_limit_before_shuffle(plans_of):
    assert re.search(r"WindowGroupLimit .* Partial", plans_of("top_k_exact"))


def test_filters_are_pushed_down_to_scan(plans_of):
    assert "GreaterThan(count_views,0)" in plans_of("traffic_concentration")
