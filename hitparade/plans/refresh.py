"""Find and refresh reports made stale by late-arriving rows or a blocklist change."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions import clock
from hitparade.layout import Grain, format_hour_ranges
from hitparade.operators.calendar import (
    list_distinct_hours,
    in_hours,
    create_periods_df,
    expand_to_hour_and_day,
)
from hitparade.operators.changes import diff_rankings, align_rankings
from hitparade.operators.joins import join_lookup
from hitparade.operators.pages import exclude_blocklisted_totals
from hitparade.operators.ranking import top_k_with_ties
from hitparade.plans.top_pages import top_pages
from hitparade.schemas import PAGE_KEYS
from hitparade.settings import DEFAULT_TOP_RANK, Cut
from hitparade.sinks.reports import mark_finished, mark_provisional, write_reports
from hitparade.sources import reports
from hitparade.storage import StorageDirectory, materialize

log = logging.getLogger(__name__)

PERIOD_KEYS = ["grain", "period_start"]


def find_stale_reports(
    counts: DataFrame,
    blocklist: DataFrame,
    listing: DataFrame,
    k: int = DEFAULT_TOP_RANK,
) -> DataFrame:
    """Return completed periods with unblocked rows that arrived after their marker in ``listing``.

    Each row has the number of late rows and the number of pages that a forced rerun would add to
    the report, remove from it, or update with a different total or rank.
    """
    period_counts = join_lookup(
        counts, _get_late_period_hours(counts, listing), ["hour_ts"]
    )
    page_totals = period_counts.groupBy(*PERIOD_KEYS, *PAGE_KEYS).agg(
        F.expr("sum(count_views) AS views_now"),
        F.expr(
            "sum(count_views) FILTER (WHERE arrived_at <= finished_at) AS views_then"
        ),
        F.expr("bool_or(arrived_at <= finished_at) AS was_known"),
        F.expr("count_if(arrived_at > finished_at) AS late_rows"),
    )
    page_totals = materialize(
        exclude_blocklisted_totals(page_totals, blocklist), "pages-then-and-now"
    )
    versions = page_totals.selectExpr(
        *PERIOD_KEYS,
        *PAGE_KEYS,
        "was_known",
        "stack(2, false, views_then, true, views_now) AS (is_new, count_views)",
    ).filter("is_new OR was_known")
    rankings = top_k_with_ties(versions, [*PERIOD_KEYS, "is_new", "domain_code"], k)
    changes = (
        align_rankings(rankings, *PERIOD_KEYS)
        .withColumn("in_both", F.expr("old_rank IS NOT NULL AND new_rank IS NOT NULL"))
        .withColumn(
            "differs", F.expr("old_rank != new_rank OR NOT old_views <=> new_views")
        )
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.expr("count_if(old_rank IS NULL) AS entered_pages"),
            F.expr("count_if(new_rank IS NULL) AS left_pages"),
            F.expr("count_if(in_both AND differs) AS changed_pages"),
        )
    )
    late_row_counts = page_totals.groupBy(*PERIOD_KEYS).agg(
        F.sum("late_rows").alias("late_rows")
    )
    return late_row_counts.filter("late_rows > 0").join(changes, PERIOD_KEYS)


def refresh_reports(
    counts: DataFrame,
    blocklist: DataFrame,
    out_root: str,
    grain: Grain = Grain.DAY,
    time_range: Sequence[datetime] | None = None,
    assumed_cut: Cut | None = None,
) -> DataFrame:
    """Recompute the published reports with ``blocklist``, rewriting only those that differ.

    Returns every page whose rank changed, with its total, both ranks and ``change_kind``. The new
    ranking is compared with the stored files, so the previous blocklist is not needed. A completed
    report is skipped unless ``counts`` has all its hours; a provisional one needs at least one.
    ``time_range`` (start, end) limits the refresh to the periods in that range.

    Every report keeps the rank cutoff and tie rule it was published with. Reports without that
    metadata are skipped with a warning, unless ``assumed_cut`` provides a fallback.
    """
    spark = counts.sparkSession
    published = set(reports.list_published_periods(spark, out_root, grain))
    if time_range:
        published.intersection_update(grain.periods(*time_range))
    required_hours = [hour for period in published for hour in grain.hours_of(period)]
    available_hours = set(list_distinct_hours(in_hours(counts, required_hours)))
    complete = {
        period
        for period in published
        if available_hours.issuperset(grain.hours_of(period))
    }
    provisional = published.difference(
        reports.list_completed_periods(spark, out_root, grain, published)
    )
    periods = complete | (
        provisional & {grain.start_of(hour) for hour in available_hours}
    )

    # Overwriting a report deletes its cutoff metadata, so journal the cutoffs until it is restored.
    out_dir = StorageDirectory(spark, out_root)
    journal_path = f"{grain.root}/_REFRESHING"
    journal = json.loads(out_dir.read_text(journal_path) or "{}")
    cutoffs = dict.fromkeys(periods, assumed_cut)
    cutoffs |= {
        period: Cut(*journal[str(period)])
        for period in periods
        if str(period) in journal
    }
    cutoffs |= reports.read_cutoffs(spark, out_root, grain, periods)
    if missing_cutoff := [period for period, cutoff in cutoffs.items() if not cutoff]:
        log.warning(
            "left alone, as their cut is not recorded: %s",
            format_hour_ranges(missing_cutoff),
        )
    cutoffs = {period: cutoff for period, cutoff in cutoffs.items() if cutoff}

    new_rankings = materialize(
        _rank_with_published_cutoffs(counts, blocklist, grain, cutoffs), "new-rankings"
    )
    old_rankings = reports.read_reports(spark, out_root, grain, cutoffs)
    changes = materialize(
        diff_rankings(old_rankings, new_rankings, "period_start"), "report-changes"
    )

    stale_periods = [
        row.period_start for row in changes.select("period_start").distinct().collect()
    ]
    updates = new_rankings.join(
        F.broadcast(create_periods_df(spark, stale_periods)),
        "period_start",
        "left_semi",
    )
    if stale_periods:
        out_dir.write_text(
            journal_path,
            json.dumps(journal | {str(p): cutoffs[p] for p in stale_periods}),
        )
    write_reports(updates, out_root, grain, stale_periods)
    unmarked = complete & provisional.union(stale_periods) & cutoffs.keys()
    mark_finished(
        spark, out_root, grain, {period: cutoffs[period] for period in unmarked}
    )
    mark_provisional(
        spark,
        out_root,
        grain,
        {p: cutoffs[p] for p in stale_periods if p not in complete},
    )
    if stale_periods:
        out_dir.write_text(journal_path, json.dumps(journal))

    return changes.filter("NOT old_rank <=> new_rank").selectExpr(
        "period_start",
        *PAGE_KEYS,
        "if(new_rank IS NULL, old_views, new_views) AS count_views",
        "old_rank",
        "new_rank",
        """CASE WHEN old_rank IS NULL THEN 'entered'
                WHEN new_rank IS NULL THEN 'left'
                ELSE 'moved' END AS change_kind""",
    )


def _rank_with_published_cutoffs(
    counts: DataFrame,
    blocklist: DataFrame,
    grain: Grain,
    cutoffs: Mapping[datetime, Cut],
) -> DataFrame:
    """Rank periods that share a tie rule together, then apply each period's own rank cutoff."""
    spark, rankings = counts.sparkSession, []
    for ties in sorted({cutoff.ties for cutoff in cutoffs.values()} or {Cut().ties}):
        top_ranks = {
            period: cutoff.top_rank
            for period, cutoff in cutoffs.items()
            if cutoff.ties == ties
        }
        cutoffs_table = pa.table(
            {"period_start": list(top_ranks), "top_rank": list(top_ranks.values())}
        )
        cutoffs_df = spark.createDataFrame(
            cutoffs_table, "period_start TIMESTAMP_NTZ, top_rank BIGINT"
        )
        period_counts = in_hours(
            counts, [hour for period in top_ranks for hour in grain.hours_of(period)]
        )
        max_rank = max(top_ranks.values(), default=0)
        ranking = top_pages(
            period_counts, blocklist, clock.period_start(grain), k=max_rank, ties=ties
        )
        rankings.append(ranking.join(F.broadcast(cutoffs_df), "period_start", "left"))
    # An inner join would push a null filter down one branch of the ranking and double its shuffle.
    is_within_cutoff = F.col("domain_rank") <= F.zeroifnull("top_rank")
    return (
        reduce(DataFrame.unionByName, rankings)
        .filter(is_within_cutoff)
        .drop("top_rank")
    )


def _get_late_period_hours(counts: DataFrame, listing: DataFrame) -> DataFrame:
    """Return all hours of completed periods with late rows, so only those periods are reranked."""
    last_arrivals = counts.groupBy("hour_ts").agg(
        F.max("arrived_at").alias("arrived_at")
    )
    late_periods = (
        expand_to_hour_and_day(last_arrivals)
        .join(reports.parse_success_markers(listing), PERIOD_KEYS)
        .filter("arrived_at > finished_at")
        .select(*PERIOD_KEYS, "finished_at")
        .distinct()
    )
    hours = late_periods.withColumn("hour_ts", F.explode(clock.period_hours()))
    return materialize(hours, "overtaken-hours")
