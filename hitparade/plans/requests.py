"""Process a table of run requests with sequential semantics, ranking all reports in one batch."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions import clock, settings
from hitparade.functions.aggregates import sum_or_zero
from hitparade.layout import Grain
from hitparade.operators.calendar import (
    list_distinct_hours,
    in_hours,
    create_periods_df,
    expand_to_hour_and_day,
)
from hitparade.operators.joins import join_lookup
from hitparade.operators.pages import (
    preaggregate_if_skewed,
    sum_views,
    repartition_unblocked_by_page,
)
from hitparade.operators.ranking import top_k_with_ties
from hitparade.settings import Cut
from hitparade.sinks.reports import mark_finished, write_reports
from hitparade.sources.reports import list_completed_periods
from hitparade.storage import materialize

PERIOD_KEYS = ["grain", "period_start"]

# The first request with all its hours available is written regardless of its force flag, so
# "an earlier request wrote it" is equivalent to "an earlier request was ready".
_OUTCOME_SQL = """
    CASE WHEN grain IS NULL THEN 'invalid'
         WHEN NOT force AND (was_finished OR request_id > first_ready_id) THEN 'skipped'
         WHEN is_ready THEN 'written'
         ELSE 'failed' END
"""


def process_requests(
    requests: DataFrame, counts: DataFrame, blocklist: DataFrame, out_root: str
) -> DataFrame:
    """Process the requests in ``request_id`` order, then write and return the run log.

    A request is ``invalid`` if a setting cannot be parsed, ``skipped`` if its period is completed
    and it is not forced, ``failed`` if an hour had not arrived when it was submitted, and otherwise
    ``written`` from the rows that had arrived by then. The latest report for each period is stored
    under ``out_root``, and the log in a new directory under ``<out_root>/run_log``. If ``counts``
    is partitioned by ``view_date``, only the requested days are read.
    """
    spark = requests.sparkSession
    parsed = parse_request_settings(requests)
    if "view_date" in counts.columns:
        days = (
            parsed.select(clock.view_date("period_start")).dropna().distinct().collect()
        )
        counts = counts.filter(F.col("view_date").isin([row.view_date for row in days]))
    deliveries = materialize(
        counts.select("hour_ts", "arrived_at").distinct(), "deliveries"
    )
    resolved = _resolve_outcomes(
        parsed, deliveries, _read_completed_periods(spark, out_root)
    )
    resolved = materialize(resolved, "request-outcomes")
    written_requests = _assign_snapshot_ids(
        resolved.filter("outcome = 'written'"), deliveries
    )
    written_requests = materialize(written_requests, "written-requests")
    ranked = materialize(
        _rank_snapshots(written_requests, counts, blocklist), "snapshot-rankings"
    )
    _write_latest_reports(written_requests, ranked, out_root)

    outcomes = resolved.join(
        _compute_report_sizes(written_requests, ranked), "request_id", "left"
    ).select("request_id", *PERIOD_KEYS, "outcome", "report_rows", "report_views")
    log_dir = f"{out_root}/run_log/run={uuid.uuid4().hex}"
    outcomes.write.parquet(log_dir)
    return spark.read.schema(outcomes.schema).parquet(log_dir)


def parse_request_settings(requests: DataFrame) -> DataFrame:
    """Parse request settings and apply defaults. The period is null if any setting is invalid."""
    parsed = requests.select(
        "request_id",
        "submitted_at",
        settings.parse_requested_hour("execution_datetime").alias("hour_ts"),
        settings.parse_boolean("hourly", default=True).alias("hourly"),
        settings.top_rank("top_rank").alias("top_rank"),
        settings.parse_boolean("force_reprocess", default=False).alias("force"),
    )
    is_valid = F.expr(
        "hour_ts IS NOT NULL AND top_rank IS NOT NULL AND force IS NOT NULL"
    )
    is_hourly = is_valid & F.col("hourly")
    is_daily = is_valid & ~F.col("hourly")
    grain = F.when(is_hourly, Grain.HOUR.value).when(is_daily, Grain.DAY.value)
    start = F.when(is_hourly, F.col("hour_ts")).when(
        is_daily, clock.period_start(Grain.DAY)
    )
    return parsed.withColumns({"grain": grain, "period_start": start}).drop(
        "hour_ts", "hourly"
    )


def _read_completed_periods(spark: SparkSession, out_root: str) -> DataFrame:
    """Return the periods that were completed before this batch of requests."""
    grain_dfs = [
        create_periods_df(
            spark, list_completed_periods(spark, out_root, grain)
        ).withColumns({"grain": F.lit(grain.value), "was_finished": F.lit(True)})
        for grain in Grain
    ]
    return reduce(DataFrame.unionByName, grain_dfs)


def _resolve_outcomes(
    requests: DataFrame, deliveries: DataFrame, completed: DataFrame
) -> DataFrame:
    first_arrivals = deliveries.groupBy("hour_ts").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    ready_times = (
        expand_to_hour_and_day(first_arrivals)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.expr(
                "if(count(*) = max(hour_count), max(arrived_at), NULL) AS complete_at"
            )
        )
    )
    with_readiness = requests.join(ready_times, PERIOD_KEYS, "left").withColumn(
        "is_ready", F.expr("complete_at <= submitted_at")
    )
    first_ready = with_readiness.groupBy(*PERIOD_KEYS).agg(
        F.expr("min(request_id) FILTER (WHERE is_ready) AS first_ready_id")
    )
    return (
        with_readiness.join(first_ready, PERIOD_KEYS, "left")
        .join(completed, PERIOD_KEYS, "left")
        .selectExpr(
            "request_id",
            "submitted_at",
            *PERIOD_KEYS,
            "top_rank",
            f"{_OUTCOME_SQL} AS outcome",
        )
    )


def _assign_snapshot_ids(
    written_requests: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Assign a shared ``snapshot_id`` to requests that saw the same deliveries for a period.

    Each snapshot is ranked only once, up to the largest requested rank (``deepest_rank``), no
    matter how many forced requests use it.
    """
    requests_as_of = (
        written_requests.join(expand_to_hour_and_day(deliveries), PERIOD_KEYS)
        .filter("arrived_at <= submitted_at")
        .groupBy("request_id", *PERIOD_KEYS, "top_rank")
        .agg(F.max("arrived_at").alias("as_of"))
    )
    snapshots = requests_as_of.groupBy(*PERIOD_KEYS, "as_of").agg(
        F.min("request_id").alias("snapshot_id"),
        F.max("top_rank").alias("deepest_rank"),
    )
    return requests_as_of.join(snapshots, [*PERIOD_KEYS, "as_of"])


def _rank_snapshots(
    written_requests: DataFrame, counts: DataFrame, blocklist: DataFrame
) -> DataFrame:
    snapshot_hours = written_requests.filter(
        "request_id = snapshot_id AND deepest_rank > 0"
    ).select(
        "snapshot_id",
        "deepest_rank",
        "as_of",
        F.explode(clock.period_hours()).alias("hour_ts"),
    )
    # Repartition before replicating rows per snapshot, so the aggregation needs no further shuffle.
    input_df = in_hours(counts, list_distinct_hours(snapshot_hours))
    input_df = preaggregate_if_skewed(
        input_df, lambda df: sum_views(df, "hour_ts", "arrived_at")
    )
    snapshot_hour_sizes = (
        input_df.groupBy("hour_ts").count().join(snapshot_hours, "hour_ts")
    )
    joined_count, max_rank = snapshot_hour_sizes.agg(
        sum_or_zero("count"), F.max("deepest_rank")
    ).first()
    joined = join_lookup(
        repartition_unblocked_by_page(input_df, blocklist, joined_count),
        snapshot_hours,
        ["hour_ts"],
    )
    totals = sum_views(
        joined.filter("arrived_at <= as_of"), "snapshot_id", "deepest_rank"
    )
    group_keys = ["snapshot_id", "deepest_rank", "domain_code"]
    ranked = top_k_with_ties(
        totals, group_keys, F.col("deepest_rank"), largest_k=max_rank
    )
    return ranked.drop("deepest_rank")


def _compute_report_sizes(written_requests: DataFrame, ranked: DataFrame) -> DataFrame:
    rank_totals = ranked.groupBy("snapshot_id", "domain_rank").agg(
        F.count("*").alias("pages"), F.sum("count_views").alias("views")
    )
    is_within_cutoff = F.expr("domain_rank <= top_rank")
    report_sizes = (
        written_requests.select("snapshot_id", "top_rank")
        .distinct()
        .join(rank_totals, "snapshot_id", "left")
        .groupBy("snapshot_id", "top_rank")
        .agg(
            sum_or_zero("pages", is_within_cutoff).alias("report_rows"),
            sum_or_zero("views", is_within_cutoff).alias("report_views"),
        )
    )
    with_sizes = written_requests.join(report_sizes, ["snapshot_id", "top_rank"])
    return with_sizes.select("request_id", "report_rows", "report_views")


def _write_latest_reports(
    written_requests: DataFrame, ranked: DataFrame, out_root: str
) -> None:
    latest_requests = written_requests.groupBy(*PERIOD_KEYS).agg(
        F.max_by("snapshot_id", "request_id").alias("snapshot_id"),
        F.max_by("top_rank", "request_id").alias("top_rank"),
    )
    for grain in Grain:
        grain_requests = latest_requests.filter(F.col("grain") == grain.value)
        cutoffs = {
            row.period_start: Cut(row.top_rank) for row in grain_requests.collect()
        }
        ranking = ranked.join(F.broadcast(grain_requests), "snapshot_id")
        write_reports(
            ranking.filter("domain_rank <= top_rank"), out_root, grain, cutoffs
        )
        mark_finished(written_requests.sparkSession, out_root, grain, cutoffs)
