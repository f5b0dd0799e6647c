"""Tests for models: holdout accuracy, data leakage and detection of synthetic patterns."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitparade import Warehouse
from hitparade.analytics.confidence import estimate_hold_probabilities
from hitparade.functions.clock import timestamp_literal
from hitparade.models import robots, topics, traffic
from hitparade.models.retention import predict_retention
from hitparade.models.suggestions import suggest_entries
from hitparade.models.topics import co_trending_topics
from hitparade.schemas import PAGE_KEYS
from tests.helpers import hour_at, create_blocklist_df, counts, connect_duckdb

EDGE_CASE_ROWS = [
    (0, None, "Nowhere", 9),
    (0, "aa", "Minus", -1),
    (0, "aa", "Unknown", None),
]
VALID_ROWS_FILTER = "count_views > 0 AND domain_code IS NOT NULL"


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Warehouse(spark, sample_dir)


def table(df, *keys):
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys), verify_integrity=True)
        .sort_index()
    )


def perturb_views_from(df, start_hour):
    views = F.when(
        F.col("hour_ts") >= timestamp_literal(start_hour), F.length("page_title")
    )
    return df.withColumn("count_views", views.otherwise(F.col("count_views")))


def daily_seasonality(hour, peak_hour=14):
    return 1 + 0.8 * math.cos((hour - peak_hour) * math.pi / 12)


def test_forecast_beats_seasonal_naive_and_mean_baselines(sample):
    result = table(
        traffic.backtest_forecast(sample.view_counts), "domain_code", "hour_ts"
    )
    hourly_sql = f"""
        SELECT hour_ts, domain_code, sum(count_views) v FROM view_counts WHERE {VALID_ROWS_FILTER} GROUP BY ALL
    """
    views = (
        connect_duckdb(sample.root)
        .sql(hourly_sql)
        .df()
        .pivot(index="hour_ts", columns="domain_code")
        .v
    )
    log_views = np.log1p(views.fillna(0))
    predicted = np.log1p(result.predicted_views.unstack(0))
    actual = log_views.iloc[-168:][predicted.columns]
    last_week = log_views.reindex(actual.index - pd.Timedelta(days=7), fill_value=0)[
        predicted.columns
    ]

    def mse(estimate):
        return np.mean((actual.to_numpy() - estimate.to_numpy()) ** 2)

    assert mse(np.log1p(result.actual_views.unstack(0))) == 0
    assert mse(predicted) < min(
        mse(last_week), mse(log_views.iloc[:-168].mean()[actual.columns])
    )

    perturbed_df = perturb_views_from(sample.view_counts, actual.index[0])
    perturbed_result = table(
        traffic.backtest_forecast(perturbed_df), "domain_code", "hour_ts"
    )
    np.testing.assert_allclose(
        perturbed_result.predicted_views, result.predicted_views, atol=2e-6
    )


def test_forecast_extrapolates_daily_seasonality(spark):
    def views(hour):
        return round(math.exp(4 + daily_seasonality(hour)))

    rows = [(hour, "aa", "A", views(hour)) for hour in range(240) if hour != 100]
    result = table(traffic.forecast(counts(spark, rows + EDGE_CASE_ROWS)), "hour_ts")
    assert list(result.index) == [hour_at(hour) for hour in range(240, 408)]
    np.testing.assert_allclose(
        result.predicted_views, list(map(views, range(240, 408))), rtol=0.03
    )


def test_imputes_missing_hours_from_multiplicative_day_and_hour_effects(spark):
    def views(hour):
        return (1 + hour // 24) * (1 + hour % 24)

    rows = [
        (hour, "aa", "A", views(hour)) for hour in range(96) if hour not in (26, 70)
    ]
    result = table(
        traffic.estimate_missing_hours(counts(spark, rows + EDGE_CASE_ROWS)), "hour_ts"
    )
    assert result.estimated_views.to_dict() == pytest.approx(
        {hour_at(h): views(h) for h in (26, 70)}
    )


def test_hourly_profile_cluster_inertia_is_at_most_quarter_day_baseline(sample):
    result = table(traffic.cluster_hourly_profiles(sample.view_counts), "domain_code")
    query = (
        f"SELECT domain_code, hour(hour_ts) FROM view_counts WHERE {VALID_ROWS_FILTER}"
    )
    per_hour = (
        connect_duckdb(sample.root)
        .sql(query)
        .df()
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
    )
    per_hour = per_hour[per_hour.sum(axis=1) >= 100]
    profiles = per_hour.div(per_hour.sum(axis=1), axis=0)

    def inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert result.row_count.to_dict() == per_hour.sum(axis=1).to_dict()
    assert result.peak_hour.to_dict() == per_hour.idxmax(axis=1).to_dict()
    assert set(result.cluster_id) == {0, 1, 2, 3}
    assert inertia(result.cluster_id) <= inertia(
        per_hour.to_numpy().reshape(-1, 4, 6).sum(2).argmax(1)
    )


def test_retention_beats_base_rate_without_temporal_leakage(sample):
    result = table(
        predict_retention(sample.view_counts, sample.blocklist), "view_date", *PAGE_KEYS
    )
    outcomes_sql = f"""
        WITH listed AS (
            SELECT hour_ts::DATE AS d, domain_code, page_title,
                   rank() OVER (PARTITION BY d, domain_code ORDER BY sum(count_views) DESC) AS r
            FROM view_counts ANTI JOIN blocklist USING (domain_code, page_title)
            WHERE {VALID_ROWS_FILTER} AND page_title IS NOT NULL GROUP BY 1, 2, 3 QUALIFY r <= 25
        )
        SELECT *, EXISTS (FROM listed b WHERE (b.d, b.domain_code, b.page_title)
                                            = (a.d + 1, a.domain_code, a.page_title))
        FROM listed a WHERE (SELECT max(hour_ts)::DATE FROM view_counts) - d BETWEEN 1 AND 7
    """
    actual = (
        result.reset_index().drop(columns="stay_probability").itertuples(index=False)
    )
    assert set(map(tuple, actual)) == set(
        connect_duckdb(sample.root).sql(outcomes_sql).fetchall()
    )
    assert result.stay_probability.between(0, 1).all()
    assert np.mean((result.stayed - result.stay_probability) ** 2) <= 0.85 * np.var(
        result.stayed
    )

    first_day, second_day = result.index.levels[0][:2]
    perturbed_df = perturb_views_from(sample.view_counts, pd.Timestamp(second_day))
    perturbed_result = table(
        predict_retention(perturbed_df, sample.blocklist), "view_date", *PAGE_KEYS
    )
    np.testing.assert_allclose(
        perturbed_result.stay_probability[first_day],
        result.stay_probability[first_day],
        atol=2e-6,
    )


def test_blocked_pages_score_higher_without_label_leakage(spark, sample):
    result = table(suggest_entries(sample.view_counts, sample.blocklist), *PAGE_KEYS)
    num_positives = result.is_blocked.sum()
    mean_rank = result.block_score.rank()[result.is_blocked].mean()
    assert result.block_score.between(0, 1).all()
    assert (mean_rank - (num_positives + 1) / 2) / (len(result) - num_positives) >= 0.8

    page = result[~result.is_blocked].block_score.idxmax()
    extended_blocklist_df = sample.blocklist.union(
        create_blocklist_df(spark, page, page)
    )
    rescored = table(
        suggest_entries(sample.view_counts, extended_blocklist_df), *PAGE_KEYS
    )
    assert rescored.is_blocked[page]
    assert rescored.block_score[page] == pytest.approx(
        result.block_score[page], abs=2e-6
    )


def test_sharing_rare_token_or_domain_with_blocked_pages_increases_score(spark):
    def make_word(number):
        return "".join("klmnopqrst"[int(digit)] for digit in str(number))

    normal = [("aa", make_word(n)) for n in range(5000)]
    spam = [("aa", f"{make_word(n)}_zzpill") for n in range(20)] + [
        ("qq", make_word(n)) for n in range(20)
    ]
    unlabeled = [("aa", "New_zzpill"), ("qq", "Novel")]
    df = counts(spark, [(0, *page, 1) for page in normal + spam + unlabeled])
    scores = table(
        suggest_entries(df, create_blocklist_df(spark, *spam, *normal[50::25])),
        *PAGE_KEYS,
    ).block_score
    assert (scores[unlabeled] > 4 * scores.median()).all()


def test_hold_probabilities_match_monte_carlo_simulation(spark):
    totals = {
        "few": [1, 2, 40],
        "ones": [1] * 500 + [2, 2, 3, 9],
        "close": [30, 28, 27, 27, 25, 24, 20, 3],
        "large": [3 * 10**9 + n * 30_000 for n in range(8)],
    }
    rows = [
        (0, domain, str(n), v)
        for domain, views in totals.items()
        for n, v in enumerate(views)
    ]
    result = table(
        estimate_hold_probabilities(
            counts(spark, rows + EDGE_CASE_ROWS), create_blocklist_df(spark), k=5
        ),
        *PAGE_KEYS,
    )
    expected = {}
    for domain, views in totals.items():
        samples = np.random.default_rng(11).poisson(views, (20_000, len(views)))
        in_top_k = (samples > 0) & (samples >= np.sort(samples)[:, -5:][:, :1])
        top_k_indices = (n for n, v in enumerate(views) if v >= sorted(views)[-5:][0])
        expected |= {(domain, str(n)): in_top_k[:, n].mean() for n in top_k_indices}
    assert result.hold_probability.to_dict() == pytest.approx(expected, abs=0.02)


def test_flags_synthetic_bot_traffic_but_not_organic_traffic(spark):
    rng = np.random.default_rng(9)
    rows = [
        (50, "aa", "Burst", 5000),
        (50, "aa.m", "Burst", 4000),
        (7, "aa", "Rare", 3),
        *EDGE_CASE_ROWS,
    ]
    for hour in range(7 * 24):
        rates = {f"Read_{n}": n * daily_seasonality(hour) for n in range(1, 9)}
        rates |= {"Flat": 20, "News": 2000 * 0.9 ** (hour - 60) if hour >= 60 else 0}
        rows += [
            (hour, domain, title, int(rng.poisson(rate)))
            for domain in ("aa", "aa.m")
            for title, rate in rates.items()
        ]
        rows.append(
            (hour, "aa", "Scraped", int(rng.poisson(30 * daily_seasonality(hour))))
        )
    assert table(
        robots.find_automated_pages(counts(spark, rows)), *PAGE_KEYS
    ).reason.to_dict() == {
        ("aa", "Burst"): "bursts",
        ("aa", "Flat"): "flat_rhythm",
        ("aa", "Scraped"): "one_platform",
        ("aa.m", "Burst"): "bursts",
        ("aa.m", "Flat"): "flat_rhythm",
    }


def test_synthetic_topics_form_separate_clusters(spark):
    rng = np.random.default_rng(10)
    curves = {
        "Match": lambda hour: 300 * (91 <= hour < 95),
        "Storm": lambda hour: 200 * 0.95 ** (hour - 73) * (hour >= 73),
        "Launch": lambda hour: 40 * (hour >= 84),
    }
    rows = [
        (hour, domain, "Steady", 50) for hour in range(168) for domain in ("aa", "bb")
    ] + EDGE_CASE_ROWS
    rows += [
        (hour, domain, f"{topic}_{n}", int(rng.poisson(curve(hour) / n)))
        for topic, curve in curves.items()
        for n, domain in ((1, "aa"), (1, "bb"), (2, "aa"), (3, "bb"), (4, "bb"))
        for hour in range(168)
    ]
    topics_df = co_trending_topics(
        counts(spark, rows), create_blocklist_df(spark, ("bb", "Storm_4"))
    )
    result = table(topics_df, *PAGE_KEYS).reset_index()
    summary = result[
        ["topic_rank", "topic_title", "topic_shape", "topic_pages"]
    ].drop_duplicates()
    assert set(result.view_date) == {hour_at(72).date()}
    assert sorted(summary.itertuples(index=False)) == [
        (1, "Storm_1", "fading", 4),
        (2, "Match_1", "flash", 5),
        (3, "Launch_1", "lasting", 5),
    ]
    assert (result.page_title.str[:-2] == result.topic_title.str[:-2]).all()
    assert (result.similarity > 0.95).all()


@pytest.mark.parametrize("curves_per_task", [12, 3])
def test_detects_one_topic_per_event_within_a_day(spark, monkeypatch, curves_per_task):
    monkeypatch.setattr(topics, "CURVES_PER_TASK", curves_per_task)
    rows = [(hour, "aa", "Steady", 50) for hour in range(96)]
    rows += [
        (24 + 2 * n, domain, f"{n}_{domain}", 90 + n)
        for n in range(12)
        for domain in "abc"
    ]
    rows += [(25 + 2 * n, "a", f"{n}_a", 1) for n in range(12)]
    rows += [(hour, "d", "Unrelated", 40) for hour in (24, 35, 46)] + [
        (24, "e", "Rare", 1)
    ]
    result = table(
        co_trending_topics(counts(spark, rows), create_blocklist_df(spark)),
        "page_title",
    )
    event_topics = {f"{n}_{domain}": f"{n}_a" for n in range(12) for domain in "abc"}
    assert result.topic_title.to_dict() == event_topics | {
        "Unrelated": "Unrelated",
        "Rare": "Rare",
    }
    assert result.topic_shape["Rare"] == "sparse"


@pytest.mark.parametrize("curves_per_task", [5000, 4])
def test_noisy_event_is_one_topic_regardless_of_partitioning(
    spark, monkeypatch, curves_per_task
):
    monkeypatch.setattr(topics, "CURVES_PER_TASK", curves_per_task)
    rows = [(hour, "aa", "Steady", 50) for hour in range(96)]
    # Each title has 5% of its views in a distinct hour, so pairwise cosine similarity is 0.95.
    for n, noise_hour in enumerate([25, 47, 26, 46, 27, 45, 28, 44]):
        rows += [
            (36, "aa", f"Noon_{n}", 19 * (30 - n)),
            (noise_hour, "aa", f"Noon_{n}", 30 - n),
        ]
    # Fringe is similar to Noon_1, but not to Noon_0.
    rows += [(36, "aa", "Fringe", 75), (47, "aa", "Fringe", 25)]
    result = table(
        co_trending_topics(counts(spark, rows), create_blocklist_df(spark)),
        "page_title",
    )
    event_topics = {f"Noon_{n}": "Noon_0" for n in range(8)}
    assert result.topic_title.to_dict() == event_topics | {"Fringe": "Fringe"}
    assert result.similarity["Noon_7"] == pytest.approx(0.95)
