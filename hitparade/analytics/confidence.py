"""Estimate the stability of daily top-k rankings by modeling views as Poisson counts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.clock import view_date
from hitparade.operators.joins import join_spread
from hitparade.operators.pages import (
    drop_null_page_keys,
    sum_unblocked_views,
    filter_positive_views,
)
from hitparade.operators.ranking import aggregate_value_levels
from hitparade.schemas import REPORT_FIELDS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.storage import materialize, ship_library

TOP_LIST_KEYS = ["view_date", "domain_code"]

_QUANTILE_MIDPOINTS = (np.arange(128) + 0.5) / 128
_MAX_EXACT_MEAN = 10_000


def estimate_hold_probabilities(
    counts: DataFrame, blocklist: DataFrame, k: int = DEFAULT_TOP_RANK
) -> DataFrame:
    """Return the daily top ``k`` viewed, unblocked pages with their ``hold_probability``.

    This is the probability that a page has at least one view and fewer than ``k`` pages above it
    when each total for its day and domain is resampled from a Poisson distribution with that mean.
    Tied pages have the same probability, so each task processes only a ranking's distinct totals
    rather than its pages. The estimate is deterministic, with a maximum error of about 0.01.
    """
    ship_library(counts.sparkSession)
    totals = sum_unblocked_views(
        drop_null_page_keys(filter_positive_views(counts)), blocklist, view_date()
    )
    totals = materialize(totals, "daily-totals")
    levels = aggregate_value_levels(totals, TOP_LIST_KEYS).select(
        *TOP_LIST_KEYS, "count_views", "tied", F.col("level_rank").alias("domain_rank")
    )
    levels = levels.withColumn(
        "is_contested", F.sum("tied").over(Window.partitionBy(*TOP_LIST_KEYS)) > k
    )
    uncontested = levels.where("NOT is_contested").withColumn(
        "hold_probability", -F.expm1(-F.col("count_views"))
    )

    def estimate_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("domain_rank")
        top_levels = pdf[pdf["domain_rank"] <= k]
        means = pdf["count_views"].to_numpy()
        page_counts = pdf["tied"].to_numpy()
        return top_levels.assign(
            hold_probability=_compute_hold_probabilities(
                means, page_counts, len(top_levels), k
            )
        )

    contested = levels.where("is_contested").groupBy(*TOP_LIST_KEYS)
    probabilities = uncontested.union(
        contested.applyInPandas(estimate_group, uncontested.schema)
    )
    probabilities = materialize(probabilities, "hold-chances")
    return (
        join_spread(totals, probabilities, [*TOP_LIST_KEYS, "count_views"], "tied")
        .withColumn("domain_rank", F.col("domain_rank").cast("int"))
        .select("view_date", *REPORT_FIELDS, "hold_probability")
    )


def _compute_hold_probabilities(
    means: np.ndarray, page_counts: np.ndarray, num_top_levels: int, k: int
) -> list[float]:
    """Compute hold probabilities for the first ``num_top_levels`` of the descending ``means``.

    The probability generating function of the number of pages above a value is a product over the
    distinct totals. Evaluating it on a circle in the complex plane and applying a discrete Fourier
    transform gives the probability that this number is less than ``k``.
    """
    quantiles = []
    for mean in means[:num_top_levels]:
        support, cdf = _poisson_cdf_table(mean)
        quantiles.append(support[np.searchsorted(cdf, _QUANTILE_MIDPOINTS)])
    values, value_indices = np.unique(quantiles, return_inverse=True)
    num_points = 2 * k + 1
    contour = 1e-4 ** (1 / num_points) * np.exp(
        2j * np.pi * np.arange(num_points) / num_points
    )
    dft_weights = (contour[:, None] ** -np.arange(k)).sum(axis=1) / num_points

    total_pgf = np.ones((len(values), num_points), complex)
    page_pgfs = []
    for mean, count in zip(means, page_counts):
        support, cdf = _poisson_cdf_table(mean)
        if support[-1] < values[0]:
            break
        tail_probs = 1 - np.append(0, cdf)[np.searchsorted(support, values, "right")]
        nonzero_mask = tail_probs > 0
        total_pgf[nonzero_mask] *= (
            1 + np.outer(tail_probs[nonzero_mask], contour - 1)
        ) ** count
        if len(page_pgfs) < num_top_levels:
            page_pgfs.append(
                1 + np.outer(tail_probs[value_indices[len(page_pgfs)]], contour - 1)
            )
    hold_probs = (
        (total_pgf[idx] / pgf @ dft_weights).real
        for idx, pgf in zip(value_indices, page_pgfs)
    )
    return [
        np.clip(np.mean(probs * (views > 0)), 0, 1)
        for probs, views in zip(hold_probs, quantiles)
    ]


def _poisson_cdf_table(mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the truncated Poisson support and CDF, rescaling a smaller table for large means."""
    base_mean = min(mean, _MAX_EXACT_MEAN)
    half_width = int(8 * np.sqrt(base_mean)) + 12
    support = np.arange(max(0, base_mean - half_width), base_mean + half_width)
    cumulative_mass = np.cumsum(np.cumprod(np.append(1, base_mean / support[1:])))
    return (
        mean + (support - base_mean) * np.sqrt(mean / base_mean),
        cumulative_mass / cumulative_mass[-1],
    )
