"""Per-domain hourly traffic models: daily profile clustering, imputation and forecasting."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions import clock
from hitparade.functions.aggregates import sums_by_slot
from hitparade.functions.vectors import dot
from hitparade.layout import Grain
from hitparade.operators.calendar import list_distinct_hours
from hitparade.operators.clustering import refine_clusters
from hitparade.operators.pages import filter_positive_views
from hitparade.storage import materialize

WEEK = timedelta(days=7)

_BASIS_SCHEMA = "hour_ts TIMESTAMP_NTZ, basis ARRAY<DOUBLE>"


def cluster_hourly_profiles(counts: DataFrame, min_rows: int = 100) -> DataFrame:
    """Assign domains to four clusters by the distribution of their rows over the hours of the day.

    K-means is initialized from each domain's busiest quarter of the day, so the result is never
    worse than that baseline.
    """
    hourly_counts = (
        _filter_valid_domain_rows(counts)
        .groupBy("domain_code", F.hour("hour_ts").alias("hour"))
        .count()
    )
    profiles = (
        hourly_counts.withColumn("quarter", F.expr("hour DIV 6"))
        .groupBy("domain_code")
        .agg(
            F.sum("count").alias("row_count"),
            sums_by_slot("count", "hour", 24).alias("hours"),
            sums_by_slot("count", "quarter", 4).alias("quarters"),
        )
        .where(F.col("row_count") >= min_rows)
        .selectExpr(
            "domain_code",
            "row_count",
            "int(array_position(hours, array_max(hours))) - 1 AS peak_hour",
            "int(array_position(quarters, array_max(quarters))) - 1 AS cluster_id",
            "transform(hours, n -> n / row_count) AS vector",
            "'all domains' AS population",
        )
    )
    clustered = refine_clusters(materialize(profiles, "rhythms"), "population", 24)
    return clustered.select("domain_code", "row_count", "peak_hour", "cluster_id")


def estimate_missing_hours(counts: DataFrame, iterations: int = 20) -> DataFrame:
    """Impute each domain's views for the hours missing from the input's time range.

    Views are modelled as a date factor times an hour-of-day factor, estimated by iterative
    proportional fitting. That needs only a domain's marginal totals by date and by hour of day, so
    Spark aggregates those and each domain is fitted in one task from this small input.
    """
    observed_hours = list_distinct_hours(counts)
    missing_hours = sorted(
        set(Grain.HOUR.periods_spanning(observed_hours)).difference(observed_hours)
    )
    origin = Grain.DAY.start_of(min(observed_hours, default=datetime.min))

    def to_grid_indices(hours: list[datetime]) -> tuple[list[int], list[int]]:
        return [(hour - origin).days for hour in hours], [hour.hour for hour in hours]

    observed_mask = np.zeros((len(Grain.DAY.periods_spanning(observed_hours)), 24))
    observed_mask[to_grid_indices(observed_hours)] = 1
    missing_day_idx, missing_hour_idx = to_grid_indices(missing_hours)

    def impute_domain(totals: pd.DataFrame) -> pd.DataFrame:
        def get_marginal(axis: str, size: int) -> np.ndarray:
            axis_totals = totals[totals[axis].notna()]
            return np.bincount(
                axis_totals[axis].astype(int), axis_totals["views"], size
            )

        def safe_divide(views: np.ndarray, exposure: np.ndarray) -> np.ndarray:
            return views / np.where(exposure > 0, exposure, np.inf)

        day_views = get_marginal("day", len(observed_mask))
        hour_views = get_marginal("clock_hour", 24)
        hour_factors = np.ones(24)
        for _ in range(iterations):
            day_factors = safe_divide(day_views, observed_mask @ hour_factors)
            hour_factors = safe_divide(hour_views, day_factors @ observed_mask)
        return pd.DataFrame(
            {
                "hour_ts": missing_hours,
                "domain_code": totals["domain_code"].iat[0],
                "estimated_views": day_factors[missing_day_idx]
                * hour_factors[missing_hour_idx],
            }
        )

    day_offset = F.date_diff(
        clock.view_date(), F.to_date(clock.timestamp_literal(origin))
    )
    grouping_sets = [["domain_code", "day"], ["domain_code", "clock_hour"]]
    return (
        _aggregate_hourly_views(counts)
        .where(F.lit(bool(missing_hours)))
        .withColumns({"day": day_offset, "clock_hour": F.hour("hour_ts")})
        .groupingSets(grouping_sets, "domain_code", "day", "clock_hour")
        .agg(F.sum("views").alias("views"))
        .groupBy("domain_code")
        .applyInPandas(
            impute_domain,
            "hour_ts TIMESTAMP_NTZ, domain_code STRING, estimated_views DOUBLE",
        )
    )


def backtest_forecast(counts: DataFrame, horizon: timedelta = WEEK) -> DataFrame:
    """Hold out the last ``horizon``, fit on earlier hours and return actual and predicted views."""
    observed_hours = list_distinct_hours(counts)
    train_hours = [
        hour for hour in observed_hours if hour <= observed_hours[-1] - horizon
    ]
    hourly_views = materialize(_aggregate_hourly_views(counts), "domain-hours")
    predictions = _fit_and_predict(
        hourly_views, train_hours, observed_hours[len(train_hours) :]
    )
    return predictions.join(
        hourly_views, ["domain_code", "hour_ts"], "left"
    ).selectExpr(
        "domain_code", "hour_ts", "zeroifnull(views) AS actual_views", "predicted_views"
    )


def forecast(counts: DataFrame, horizon: timedelta = WEEK) -> DataFrame:
    """Forecast hourly ``predicted_views`` per domain for ``horizon`` after the last input hour."""
    train_hours = list_distinct_hours(counts)
    start = max(train_hours, default=datetime.min) + timedelta(hours=1)
    return _fit_and_predict(
        _aggregate_hourly_views(counts),
        train_hours,
        Grain.HOUR.periods(start, start + horizon),
    )


def _filter_valid_domain_rows(counts: DataFrame) -> DataFrame:
    return filter_positive_views(counts).where("domain_code IS NOT NULL")


def _aggregate_hourly_views(counts: DataFrame) -> DataFrame:
    grouped = _filter_valid_domain_rows(counts).groupBy("domain_code", "hour_ts")
    return grouped.agg(F.sum("count_views").alias("views"))


def _fit_and_predict(
    hourly_views: DataFrame, train_hours: list[datetime], forecast_hours: list[datetime]
) -> DataFrame:
    """Fit ln(1 + views) per domain on ``train_hours`` and predict ``forecast_hours``.

    All domains share one basis that is orthonormal over the training hours. Each least-squares
    coefficient is then a sum over the hours with views, so one aggregation fits all domains. Every
    coefficient except the intercept is shrunk by the fraction attributable to noise (James-Stein),
    so a sparse domain falls back to its mean.
    """
    basis = _build_calendar_basis(train_hours, forecast_hours)
    terms = range(basis.shape[1])
    train_basis = {
        "hour_ts": pa.array(train_hours, pa.timestamp("us")),
        "basis": basis[: len(train_hours)].tolist(),
    }
    basis_df = hourly_views.sparkSession.createDataFrame(
        pa.table(train_basis), _BASIS_SCHEMA
    )
    fit_stats = (
        hourly_views.join(F.broadcast(basis_df), "hour_ts")
        .withColumn("y", F.log1p("views"))
        .groupBy("domain_code")
        .agg(
            F.expr("sum(y * y) AS energy"),
            F.array(*(F.expr(f"sum(y * basis[{term}])") for term in terms)).alias(
                "fitted"
            ),
        )
    )
    degrees_of_freedom = max(len(train_hours) - len(terms), 1)
    models = fit_stats.selectExpr(
        "domain_code",
        f"greatest(aggregate(fitted, energy, (rest, c) -> rest - c * c), 0) / {degrees_of_freedom} AS noise",
        "transform(fitted, (c, i) -> if(i = 0, c, if(c * c > noise, c - noise / c, 0))) AS weights",
    )
    forecast_basis = [
        {"hour_ts": hour.isoformat(), "basis": values}
        for hour, values in zip(forecast_hours, basis[len(train_hours) :].tolist())
    ]
    forecast_steps = F.from_json(
        F.lit(json.dumps(forecast_basis)), f"ARRAY<STRUCT<{_BASIS_SCHEMA}>>"
    )
    log_views = dot("weights", "basis")
    return models.select("domain_code", "weights", F.inline(forecast_steps)).selectExpr(
        "domain_code",
        "hour_ts",
        f"round(expm1(greatest({log_views}, 0)), 6) AS predicted_views",
    )


def _build_calendar_basis(
    train_hours: list[datetime], forecast_hours: list[datetime]
) -> np.ndarray:
    """Build an hourly design matrix: intercept, daily harmonics, weekend and last-week indicators.

    The columns are orthonormal over ``train_hours``. A feature is dropped if the training data is
    insufficient to distinguish it from the others.
    """
    hours = train_hours + forecast_hours
    num_train = len(train_hours)
    angle = np.array([hour.hour for hour in hours]) * np.pi / 12
    features = [
        *(
            trig_fn(harmonic * angle)
            for harmonic in (1, 2)
            for trig_fn in (np.cos, np.sin)
        ),
        np.array([hour.weekday() >= 5 for hour in hours], float),
        np.array(
            [bool(train_hours) and hour > train_hours[-1] - WEEK for hour in hours],
            float,
        ),
    ]
    basis = np.ones((len(hours), 1)) / np.sqrt(max(num_train, 1))
    for feature in features:
        residual = feature - basis @ (feature[:num_train] @ basis[:num_train])
        norm = np.linalg.norm(residual[:num_train])
        if norm > 2:
            basis = np.column_stack([basis, residual / norm])
    return basis
