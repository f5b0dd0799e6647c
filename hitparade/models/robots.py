"""Unsupervised detection of pages with automated traffic.

Human traffic has daily seasonality, decays gradually and spans desktop and mobile. Each page is
compared with its own domain on these three signals. Scores account for the noise in its traffic,
so a handful of views cannot get a page flagged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions import domains
from hitparade.functions.clock import to_epoch_hour
from hitparade.operators.joins import join_lookup
from hitparade.operators.pages import (
    drop_null_page_keys,
    sum_views,
    filter_positive_views,
)
from hitparade.schemas import PAGE_KEYS
from hitparade.storage import materialize

# Minimum views in a burst hour, and their minimum ratio to the views in each adjacent hour.
BURST_VIEWS, BURST_FACTOR = 100, 30
# Between-page variance of daily seasonality, and the prior log odds against flat traffic.
SWING_VARIANCE, FLAT_LOG_ODDS = 0.002, 3.0
# A title is skewed if its views on the other platform are this many times below the site baseline.
PLATFORM_SKEW_FACTOR = 20

SIGNALS = {
    "flat_rhythm": "rhythm_score",
    "bursts": "burst_score",
    "one_platform": "platform_score",
}


def score_pages(counts: DataFrame) -> DataFrame:
    """Return every viewed page with three scores from 0 to 1, their maximum and its ``reason``.

    ``rhythm_score`` is the probability that the page's traffic is uniform over the day rather than
    following its domain's seasonality. ``burst_score`` is the share of its views in isolated hourly
    spikes. ``platform_score`` increases as the title's views on the other platform fall below the
    expected count.
    """
    domain_columns = {
        "language_code": domains.language_code(),
        "site": domains.site(),
        "is_mobile": domains.is_mobile(),
    }
    pages = materialize(
        _build_page_profiles(counts).withColumns(domain_columns), "page-profiles"
    )
    signal_structs = ", ".join(
        f"struct({score} AS automation_score, '{reason}' AS reason)"
        for reason, score in SIGNALS.items()
    )
    return (
        _add_platform_score(_add_seasonality_score(pages), pages)
        .withColumn("burst_score", F.expr("burst_views / count_views"))
        .withColumns({score: F.round(score, 6) for score in SIGNALS.values()})
        .withColumn("strongest", F.expr(f"greatest({signal_structs})"))
        .select(
            *PAGE_KEYS, "count_views", "active_hours", *SIGNALS.values(), "strongest.*"
        )
    )


def find_automated_pages(counts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the pages whose ``automation_score`` is at least ``threshold``."""
    return score_pages(counts).filter(F.col("automation_score") >= threshold)


def _build_page_profiles(counts: DataFrame) -> DataFrame:
    """Aggregate burst and time-of-day statistics per page.

    ``x`` and ``y`` are the mean resultant vector of the non-burst views on a 24-hour circle.
    ``clumps`` is their effective sample size: the number of equally weighted hours that would give
    the same variance.
    """
    hourly = sum_views(
        drop_null_page_keys(filter_positive_views(counts)),
        to_epoch_hour().alias("hour"),
    )
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("hour")
    adjacent_views = [
        F.max("count_views").over(page_window.rangeBetween(n, n)) for n in (-1, 1)
    ]
    is_burst = (
        f"count_views >= {BURST_VIEWS} AND count_views / beside >= {BURST_FACTOR}"
    )
    return (
        hourly.withColumn("beside", F.greatest(*adjacent_views, F.lit(1)))
        .withColumn("is_burst", F.expr(is_burst))
        .withColumn("calm", F.expr("if(is_burst, 0D, count_views)"))
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("sum(count_views) AS count_views"),
            F.expr("count(*) AS active_hours"),
            F.expr("sum(if(is_burst, count_views, 0)) AS burst_views"),
            F.expr(
                "zeroifnull(try_divide(sum(calm * cos(hour * pi() / 12)), sum(calm))) AS x"
            ),
            F.expr(
                "zeroifnull(try_divide(sum(calm * sin(hour * pi() / 12)), sum(calm))) AS y"
            ),
            F.expr(
                "coalesce(try_divide(pow(sum(calm), 2), sum(calm * calm)), 1) AS clumps"
            ),
        )
    )


def _add_seasonality_score(pages: DataFrame) -> DataFrame:
    """Score flat traffic against the domain's daily seasonality using a Gaussian likelihood ratio.

    The domain baseline weights pages by active hours rather than views, so bots do not dominate it.
    """
    baselines = pages.groupBy("domain_code").agg(
        F.expr("sum(x * active_hours) / sum(active_hours) AS norm_x"),
        F.expr("sum(y * active_hours) / sum(active_hours) AS norm_y"),
    )
    log_likelihood_ratio = f"""
        (pow(x - norm_x, 2) + pow(y - norm_y, 2) - x * x - y * y)
            / (1 / clumps + 2 * {SWING_VARIANCE})
    """
    score = F.expr(f"1 / (1 + exp({FLAT_LOG_ODDS} - {log_likelihood_ratio}))")
    return join_lookup(pages, baselines, ["domain_code"]).withColumn(
        "rhythm_score", score
    )


def _add_platform_score(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare a title's views on the other platform with what the site's usual split predicts."""
    site_keys = ["language_code", "site"]
    platform_hours = pages.groupBy(*site_keys).agg(
        F.expr("sum(if(is_mobile, active_hours, 0)) AS mobile_hours"),
        F.expr("sum(if(is_mobile, 0, active_hours)) AS desktop_hours"),
    )
    other_platform_views = pages.groupBy(
        *site_keys, F.expr("NOT is_mobile AS is_mobile"), "page_title"
    ).agg(F.sum("count_views").alias("twin_views"))
    expected_ratio = (
        "if(is_mobile, desktop_hours / mobile_hours, mobile_hours / desktop_hours)"
    )
    skew = f"({expected_ratio} * clumps + 1) / (zeroifnull(twin_views) / count_views * clumps + 1)"
    return (
        join_lookup(df, platform_hours, site_keys)
        .join(other_platform_views, [*site_keys, "is_mobile", "page_title"], "left")
        .withColumn(
            "platform_score",
            F.expr(f"1 / (1 + pow({PLATFORM_SKEW_FACTOR} / ({skew}), 2))"),
        )
    )
