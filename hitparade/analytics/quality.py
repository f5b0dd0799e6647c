"""Input data quality checks: completeness, outages, reconciliation and blocklist auditing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions import deliveries
from hitparade.functions.aggregates import sum_or_zero
from hitparade.operators.calendar import list_distinct_hours, hour_range, in_hours
from hitparade.operators.pages import flag_blocklisted
from hitparade.schemas import PAGE_KEYS
from hitparade.sources.landing import parse_counts


def source_completeness(counts: DataFrame) -> DataFrame:
    """Return delivery metrics and status (on time, retried, late, missing) per hour in range."""
    per_delivery = counts.groupBy("hour_ts", "arrived_at", "domain_code").count()
    per_hour = per_delivery.groupBy("hour_ts").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("domain_code").alias("domain_count"),
        F.count_distinct("arrived_at").alias("deliveries"),
        sum_or_zero("count", deliveries.is_late()).alias("late_rows"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    first_arrival_col = "first_arrived_at"
    status = (
        F.when(F.isnull(first_arrival_col), "missing")
        .when(
            deliveries.arrived_within(
                deliveries.SCHEDULE_DELAY_MINUTES, first_arrival_col
            ),
            "on_time",
        )
        .when(
            deliveries.arrived_within(deliveries.LAST_RETRY_MINUTES, first_arrival_col),
            "retried",
        )
        .otherwise("late")
    )
    all_hours = hour_range(counts).join(per_hour, "hour_ts", "left")
    return all_hours.fillna(0).withColumn("status", status)


def wait_time_coverage(
    counts: DataFrame,
    wait_minutes: Sequence[int] = (90, 120, 180, 360, 720, 1440, 2880, 10080),
) -> DataFrame:
    """Measure data completeness after each candidate wait time to help tune the schedule delay.

    For each wait, count the hours whose first and last deliveries have arrived, respectively, and
    report the fraction of all rows received.
    """
    wait_col = F.explode(F.lit(list(wait_minutes)))
    per_hour = (
        counts.groupBy("hour_ts", "arrived_at")
        .count()
        .withColumn("wait_minutes", wait_col)
        .groupBy("wait_minutes", "hour_ts")
        .agg(
            F.sum("count").alias("expected"),
            sum_or_zero(
                "count", deliveries.arrived_within(F.col("wait_minutes"))
            ).alias("arrived"),
        )
    )
    return per_hour.groupBy("wait_minutes").agg(
        F.expr("count(*) AS delivered_hours"),
        F.expr("count_if(arrived > 0) AS started_hours"),
        F.expr("count_if(arrived = expected) AS final_hours"),
        F.expr("sum(arrived) / sum(expected) AS row_share"),
    )


def find_domain_outages(counts: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps where a domain is missing for at least ``min_hours`` consecutive delivered hours.

    Only domains present in at least half of the delivered hours are checked. Hours with no delivery
    neither count toward a gap nor end it. Gaps are derived from the hours in which each domain is
    present, which avoids a cross join of domains and hours.
    """
    calendar = counts.agg(F.sort_array(F.collect_set("hour_ts")).alias("hours"))
    hour_lookup = calendar.selectExpr(
        "hours", "posexplode(hours) AS (place, hour_ts)"
    ).selectExpr(
        "hour_ts",
        "place",
        "size(hours) AS places",
        "get(hours, place - 1) AS hour_before",
        "get(hours, place + 1) AS hour_after",
        "element_at(hours, 1) AS opening_hour",
        "element_at(hours, -1) AS closing_hour",
    )
    domain_window = Window.partitionBy("domain_code")
    ordered_window = domain_window.orderBy("place")
    domain_hours = (
        counts.filter("domain_code IS NOT NULL")
        .select("domain_code", "hour_ts")
        .distinct()
        .join(F.broadcast(hour_lookup), "hour_ts")
        .withColumns(
            {
                "present": F.count("*").over(domain_window),
                "last_place": F.max("place").over(domain_window),
                "previous_place": F.lag("place", default=-1).over(ordered_window),
                "silent_since": F.lag("hour_after").over(ordered_window),
            }
        )
    )
    gaps = domain_hours.filter("2 * present >= places").selectExpr(
        "domain_code",
        """stack(2,
            coalesce(silent_since, opening_hour), hour_before, place - previous_place - 1L,
            hour_after, closing_hour, if(place = last_place, places - place - 1L, 0)
        ) AS (first_hour, last_hour, silent_hours)""",
    )
    return gaps.filter(F.col("silent_hours") >= min_hours)


def reconcile_republished(counts: DataFrame, hour_lines: DataFrame) -> DataFrame:
    """Reconcile archived counts with republished lines for the hours present in both.

    Per hour and domain, count the pages that match, differ or exist on only one side, and report
    the view difference (republished minus archived).
    """
    common_hours = set(list_distinct_hours(hour_lines))
    common_hours = list_distinct_hours(in_hours(counts, common_hours))
    columns = ["hour_ts", *PAGE_KEYS, "count_views"]
    archived = in_hours(counts, common_hours).selectExpr(*columns, "false AS is_file")
    republished = parse_counts(in_hours(hour_lines, common_hours)).selectExpr(
        *columns, "true AS is_file"
    )
    page_totals = (
        archived.unionByName(republished)
        .groupBy("hour_ts", *PAGE_KEYS)
        .agg(
            F.expr(
                "sum(zeroifnull(count_views)) FILTER (WHERE NOT is_file) AS archived"
            ),
            F.expr(
                "sum(zeroifnull(count_views)) FILTER (WHERE is_file) AS republished"
            ),
        )
    )
    return page_totals.groupBy("hour_ts", "domain_code").agg(
        F.expr("count_if(archived = republished) AS same_pages"),
        F.expr("count_if(archived != republished) AS changed_pages"),
        F.expr("count_if(republished IS NULL) AS archive_only"),
        F.expr("count_if(archived IS NULL) AS file_only"),
        (sum_or_zero("republished") - sum_or_zero("archived")).alias("view_difference"),
    )


def cleaning_audit(counts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Summarize row and distinct domain counts before and after blocklist filtering in one row."""
    per_domain = (
        flag_blocklisted(counts.groupBy(*PAGE_KEYS).count(), blocklist)
        .groupBy("domain_code")
        .agg(
            F.sum("count").alias("raw"),
            sum_or_zero("count", ~F.col("is_blocked")).alias("kept"),
        )
    )
    blocklist_stats = blocklist.agg(F.count("*").alias("entries"))
    return per_domain.unionByName(blocklist_stats, allowMissingColumns=True).agg(
        sum_or_zero("raw").alias("raw_rows"),
        sum_or_zero("entries").alias("blocklist_rows"),
        sum_or_zero("kept").alias("cleaned_rows"),
        F.expr("count(domain_code) AS raw_domains"),
        F.expr("count(domain_code) FILTER (WHERE kept > 0) AS cleaned_domains"),
    )
