"""Page-level filtering and aggregation of view counts."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.operators.joins import join_lookup, key_hash, split_by_bloom_filter
from hitparade.schemas import PAGE_KEYS, RECORD_KEYS

ROWS_PER_TASK = 1_000_000

_SAMPLES_PER_TASK = 100


def exclude_blocklisted(df: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop rows whose domain and title match a blocklist entry, leaving other rows unchanged.

    Null keys never match, and duplicate entries have no effect.
    """
    return join_lookup(df, blocklist.select(*PAGE_KEYS), PAGE_KEYS, "left_anti").select(
        df.columns
    )


def exclude_blocklisted_totals(totals: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop blocklisted pages from data that is already aggregated by page and has no hot keys.

    The result is the same as applying ``exclude_blocklisted`` before aggregating. Spark pushes the
    join below the aggregation if the blocklist is small enough to broadcast. A larger one is joined
    to one row per page and group instead of all the raw rows.
    """
    return totals.join(
        blocklist.select(*PAGE_KEYS), list(PAGE_KEYS), "left_anti"
    ).select(totals.columns)


def flag_blocklisted(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add ``is_blocked``, true for the rows that ``exclude_blocklisted`` would drop."""
    entries = (
        blocklist.select(*PAGE_KEYS).distinct().withColumn("is_blocked", F.lit(True))
    )
    return pages.join(entries, list(PAGE_KEYS), "left").fillna({"is_blocked": False})


@dataclass(frozen=True)
class InputStats:
    """Statistics that a job needs about its input counts before shuffling them.

    ``hours`` has one row per ``hour_ts``, and using it does not rescan the input.
    """

    hours: DataFrame
    row_count: int
    has_hot_page: bool


def collect_input_stats(counts: DataFrame, *extra_aggs: Column) -> InputStats:
    """Collect the hours, row count and skew sample for ``preaggregate_if_skewed`` in one pass.

    Any ``extra_aggs`` are computed over all rows of each hour.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    is_hot = F.col("drawn_page").isNotNull() & (
        F.col("row_count") > sample_fraction * ROWS_PER_TASK
    )
    stats_df = (
        counts.withColumn(
            "drawn_page", F.when(F.rand(seed=0) < sample_fraction, key_hash(*PAGE_KEYS))
        )
        .groupingSets([["hour_ts"], ["drawn_page"]], "hour_ts", "drawn_page")
        .agg(
            F.expr("grouping(hour_ts) = 0 AS is_hour"),
            F.count("*").alias("row_count"),
            *extra_aggs,
        )
        .filter(F.col("is_hour") | is_hot)
    )
    stats_table = stats_df.toArrow()
    hours = counts.sparkSession.createDataFrame(stats_table, stats_df.schema).filter(
        "is_hour"
    )
    hourly_counts = stats_table["row_count"].filter(stats_table["is_hour"]).to_pylist()
    return InputStats(
        hours=hours.drop("drawn_page", "is_hour").coalesce(1),
        row_count=sum(hourly_counts),
        has_hot_page=len(stats_table) > len(hourly_counts),
    )


def preaggregate_if_skewed(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    stats: InputStats | None = None,
) -> DataFrame:
    """Apply ``aggregate`` early if any page has too many rows for one task.

    Otherwise return ``df`` unchanged, since aggregating mostly distinct rows at the scan only
    causes spill. Skew is detected by sampling, so ``df`` should be cheap to read. The decision
    affects performance only.

    If ``stats`` covering ``df`` are given, their skew flag is used and no sample is taken.
    """
    if stats is not None:
        return aggregate(df) if stats.has_hot_page else df
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    sample_counts = (
        df.select(*PAGE_KEYS)
        .sample(sample_fraction, seed=0)
        .groupBy(*PAGE_KEYS)
        .count()
    )
    return (
        df
        if sample_counts.filter(
            F.col("count") > sample_fraction * ROWS_PER_TASK
        ).isEmpty()
        else aggregate(df)
    )


def repartition_by_page(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Repartition by page key so that later per-page operations need no further shuffle.

    The input must have no hot pages: pass totals or the output of ``preaggregate_if_skewed``.

    With ``row_count``, each partition gets at most about ``ROWS_PER_TASK`` rows. Use this when the
    rows fan out downstream, which Spark's own partition sizing does not account for.
    """
    if row_count is None:
        return df.repartition(*PAGE_KEYS)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *PAGE_KEYS
    )


def repartition_unblocked_by_page(
    df: DataFrame, blocklist: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Repartition by page and drop blocklisted pages. Each task holds one blocklist partition."""
    # Both sides need the same partition count, or Spark would fall back to the session default.
    entries = repartition_by_page(blocklist.select(*PAGE_KEYS), row_count).distinct()
    entries = entries.withColumn("has_entry", F.lit(True))
    # Spark would push an anti join below the repartition and shuffle the rows twice.
    flagged = repartition_by_page(df, row_count).join(
        entries.hint("shuffle_hash"), list(PAGE_KEYS), "left"
    )
    return flagged.filter("has_entry IS NULL").select(df.columns)


def aggregate_range_partitioned(
    df: DataFrame,
    time: str,
    aggregate: Callable[[DataFrame], DataFrame],
    stats: InputStats | None = None,
) -> DataFrame:
    """Range-partition by the ``time`` column and page key, then apply ``aggregate``.

    One shuffle serves both the aggregation and a time-partitioned write. ``aggregate`` must group
    by at least those columns and accept its own output. Passing ``stats`` saves a scan, as in
    ``preaggregate_if_skewed``.
    """
    return aggregate(
        preaggregate_if_skewed(df, aggregate, stats).repartitionByRange(
            time, *PAGE_KEYS
        )
    )


def sum_views_range_partitioned(
    counts: DataFrame, time: str, stats: InputStats | None = None
) -> DataFrame:
    """Sum views by the ``time`` column and page using ``aggregate_range_partitioned``."""
    return aggregate_range_partitioned(
        counts, time, lambda df: sum_views(df, time), stats
    )


def sum_views(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``count_views`` by ``group_cols`` and page.

    Null values are ignored, an all-null group sums to null, and null keys form their own groups.
    """
    return counts.groupBy(*group_cols, *PAGE_KEYS).agg(
        F.sum("count_views").alias("count_views")
    )


def sum_unblocked_views(
    counts: DataFrame, blocklist: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Sum views as in ``sum_views``, excluding blocklisted pages.

    With ``group_cols``, there can be nearly as many totals as input rows. Only Bloom filter hits
    are joined to the blocklist, so the rest avoid another shuffle regardless of its size.
    """
    totals = sum_views(counts, *group_cols)
    if not group_cols:
        return exclude_blocklisted_totals(totals, blocklist)
    candidates, non_matches = split_by_bloom_filter(totals, blocklist, PAGE_KEYS)
    # Spark may push an anti join below the aggregation, so the branches would no longer share it.
    false_positives = (
        flag_blocklisted(candidates, blocklist)
        .filter("NOT is_blocked")
        .drop("is_blocked")
    )
    return non_matches.unionByName(false_positives)


def deduplicate_counts(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by hour, page and metric values, keeping the earliest ``arrived_at``.

    Any ``extra_aggs`` are computed over each group of duplicates.
    """
    return counts.groupBy(*RECORD_KEYS).agg(
        F.min("arrived_at").alias("arrived_at"), *extra_aggs
    )


def filter_positive_views(counts: DataFrame) -> DataFrame:
    """Keep rows with at least one view."""
    return counts.filter("count_views > 0")


def drop_null_page_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null domain or title."""
    return df.filter("domain_code IS NOT NULL AND page_title IS NOT NULL")
