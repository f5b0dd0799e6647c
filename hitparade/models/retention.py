"""Predict which of a day's top pages will still be listed the next day."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.analytics.trends import get_top_page_history
from hitparade.functions.clock import view_date
from hitparade.models.logistic import train_and_score
from hitparade.operators.calendar import get_time_bounds
from hitparade.operators.joins import join_lookup
from hitparade.operators.pages import (
    drop_null_page_keys,
    exclude_blocklisted_totals,
    filter_positive_views,
)
from hitparade.schemas import PAGE_KEYS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.storage import materialize

HISTORY_DAYS = 14

# These capture whether the page will get any views, and its usual margin over the domain's cutoff.
_FEATURES = [
    "ln(domain_rank)",
    "ln(count_views)",
    "ln(hours_read)",
    "ln(cut_views)",
    "double(cut_views = 1)",
    "double(count_views = cut_views)",
    "ln(listed_pages)",
    "days_read / history_days",
    "days_listed / history_days",
    "days_listed / days_read",
    "ln(recent_hours / history_days)",
    "ln(recent_views / history_days / cut_views)",
    "1 - exp(-recent_hours / history_days / cut_views)",
    "double(days_read = 1)",
]


def predict_retention(
    counts: DataFrame,
    blocklist: DataFrame,
    k: int = DEFAULT_TOP_RANK,
    scored_days: int = 7,
) -> DataFrame:
    """Predict ``stay_probability`` for the top pages of the ``scored_days`` before the last day.

    ``stayed`` is the actual outcome. The model is trained on the days before the scoring period,
    and features use no future data, so later rows cannot leak into a prediction.
    """
    first_day, last_day = map(F.to_date, get_time_bounds(counts))
    listings = materialize(
        _build_listing_features(counts, blocklist, k, first_day), "listings"
    )
    examples = listings.withColumn("features", array_to_vector("features"))
    day = F.col("view_date")
    split_date = F.date_sub(last_day, scored_days)
    scored = train_and_score(
        examples.filter(day < split_date),
        examples.filter((day >= split_date) & (day < last_day)),
        "stayed",
        "stay_probability",
    )
    return scored.drop("features")


def _build_listing_features(
    counts: DataFrame, blocklist: DataFrame, k: int, first_day: Column
) -> DataFrame:
    """Return each day's top pages with their label and features."""
    daily_totals = (
        drop_null_page_keys(filter_positive_views(counts))
        .groupBy(view_date(), *PAGE_KEYS)
        .agg(
            F.expr("sum(count_views) AS count_views"),
            F.expr("bit_count(bit_or(shiftleft(1, hour(hour_ts)))) AS hours_read"),
        )
    )
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("day_number")
    lookback_window = page_window.rangeBetween(1 - HISTORY_DAYS, 0)
    history = (
        get_top_page_history(exclude_blocklisted_totals(daily_totals, blocklist), k)
        .withColumn("day_number", F.date_diff("view_date", first_day))
        .withColumns(
            {
                "history_days": F.expr(f"least(day_number + 1, {HISTORY_DAYS})"),
                "days_read": F.count("*").over(lookback_window),
                "days_listed": F.count("domain_rank").over(lookback_window),
                "recent_hours": F.sum("hours_read").over(lookback_window),
                "recent_views": F.sum("count_views").over(lookback_window),
                "stayed": F.count("domain_rank").over(page_window.rangeBetween(1, 1))
                > 0,
            }
        )
    )
    group_keys = ["view_date", "domain_code"]
    top_pages = materialize(history.filter("domain_rank IS NOT NULL"), "listed-pages")
    domain_stats = top_pages.groupBy(*group_keys).agg(
        F.min("count_views").alias("cut_views"), F.count("*").alias("listed_pages")
    )
    features = f"array({', '.join(_FEATURES)}) AS features"
    return join_lookup(top_pages, domain_stats, group_keys).selectExpr(
        "view_date", *PAGE_KEYS, "domain_rank", "stayed", features
    )
