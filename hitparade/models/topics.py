"""Cluster each day's new top pages into topics of titles with similar traffic curves."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.analytics.trends import get_top_page_history
from hitparade.functions.clock import view_date
from hitparade.functions.vectors import dot
from hitparade.operators.calendar import get_time_bounds
from hitparade.operators.numbering import add_global_row_number
from hitparade.operators.pages import (
    drop_null_page_keys,
    sum_views,
    sum_unblocked_views,
    filter_positive_views,
)
from hitparade.operators.ranking import rank_in_group
from hitparade.schemas import PAGE_KEYS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.storage import materialize

# A curve has one value per hour, from the day before a page enters the top list to two days after.
DAYS_BEFORE, DAYS_AFTER = 1, 2
WINDOW_HOURS = (DAYS_BEFORE + 1 + DAYS_AFTER) * 24

# Number of curves in the block that each task clusters. Does not affect the results.
CURVES_PER_TASK = 5000

TITLE_DAY_KEYS = ["view_date", "page_title"]
TOPIC_KEYS = ["view_date", "topic_title"]


def co_trending_topics(
    counts: DataFrame,
    blocklist: DataFrame,
    k: int = DEFAULT_TOP_RANK,
    min_growth_ratio: float = 3.0,
    min_similarity: float = 0.9,
    min_views: int = 10,
) -> DataFrame:
    """Return one row per page trending into its domain's daily top ``k``, with that day's topic.

    A page is trending if it was not listed the day before and has at least ``min_growth_ratio``
    times its mean daily views of the previous week. A title's hourly views across all domains where
    it is trending form one curve. Each topic is centred on its most viewed title, ``topic_title``,
    and every member's curve has a cosine ``similarity`` of at least ``min_similarity`` to that
    title's. The number of topics per day is not fixed, and an unmatched title forms a singleton
    topic. So does a title with fewer than ``min_views`` that day, as sparse curves match by chance.

    ``topic_rank`` ranks a day's topics by views. ``topic_shape`` is ``flash``, ``fading``,
    ``lasting``, ``open`` (the data ends too early to tell) or ``sparse`` (too few views).
    """
    first_day, last_day = map(F.to_date, get_time_bounds(counts))
    valid_counts = drop_null_page_keys(filter_positive_views(counts))
    trending = materialize(
        _find_trending_pages(valid_counts, blocklist, k, min_growth_ratio, first_day),
        "surges",
    )
    curves = materialize(
        _build_traffic_vectors(valid_counts, trending, min_views), "title-curves"
    )

    leaders = _assign_topic_leaders(curves, min_similarity)
    centres = curves.selectExpr(
        "view_date", "page_title AS topic_title", "vector AS centre"
    )
    assignments = (
        leaders.withColumnRenamed("leader", "topic_title")
        .join(curves, TITLE_DAY_KEYS)
        .join(centres, TOPIC_KEYS)
        .withColumn("similarity", F.round(F.expr(dot("vector", "centre")), 6))
        .select(
            *TITLE_DAY_KEYS,
            "topic_title",
            _classify_trend(last_day).alias("topic_shape"),
            "similarity",
        )
    )
    members = (
        trending.join(assignments, TITLE_DAY_KEYS, "left")
        .withColumn("topic_title", F.coalesce("topic_title", "page_title"))
        .fillna({"topic_shape": "sparse", "similarity": 1.0})
    )
    members = materialize(members, "topic-members")
    topics = members.groupBy(*TOPIC_KEYS).agg(
        F.count("*").alias("topic_pages"), F.sum("count_views").alias("topic_views")
    )
    topics = rank_in_group(topics, ["view_date"], "topic_views", "topic_rank")
    return members.join(topics, TOPIC_KEYS).select(
        "view_date",
        "topic_rank",
        "topic_title",
        "topic_shape",
        "topic_pages",
        "topic_views",
        *PAGE_KEYS,
        "count_views",
        "domain_rank",
        "similarity",
    )


def _find_trending_pages(
    counts: DataFrame,
    blocklist: DataFrame,
    k: int,
    min_growth_ratio: float,
    first_day: Column,
) -> DataFrame:
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("day_number")
    history_columns = {
        "prior_views": F.sum("count_views").over(page_window.rangeBetween(-7, -1)),
        "previous_rank": F.max("domain_rank").over(page_window.rangeBetween(-1, -1)),
    }
    baseline_views = F.expr("try_divide(zeroifnull(prior_views), least(day_number, 7))")
    return (
        get_top_page_history(sum_unblocked_views(counts, blocklist, view_date()), k)
        .withColumn("day_number", F.date_diff("view_date", first_day))
        .withColumns(history_columns)
        .where("day_number > 0 AND domain_rank IS NOT NULL AND previous_rank IS NULL")
        .where(F.col("count_views") >= baseline_views * min_growth_ratio)
        .select("view_date", *PAGE_KEYS, "count_views", "domain_rank")
    )


def _build_traffic_vectors(
    counts: DataFrame, trending: DataFrame, min_views: int
) -> DataFrame:
    """Return ``views`` and the square roots of the hourly view shares for each day and title."""
    window_days = (
        trending.withColumn(
            "views", F.sum("count_views").over(Window.partitionBy(*TITLE_DAY_KEYS))
        )
        .where(F.col("views") >= min_views)
        .withColumn(
            "offset", F.expr(f"explode(sequence({-DAYS_BEFORE}, {DAYS_AFTER}))")
        )
        .selectExpr(
            "view_date", *PAGE_KEYS, "views", "offset", "view_date + offset AS day"
        )
    )
    # Spark pushes the semi join below the aggregation if the trending pages fit in a broadcast.
    return (
        sum_views(counts, view_date().alias("day"), F.hour("hour_ts").alias("hour"))
        .join(window_days, ["day", *PAGE_KEYS], "left_semi")
        .join(window_days, ["day", *PAGE_KEYS])
        .groupBy(
            *TITLE_DAY_KEYS,
            "views",
            F.expr(f"(offset + {DAYS_BEFORE}) * 24 + hour AS slot"),
        )
        .agg(F.sum("count_views").cast("double").alias("n"))
        .groupBy(*TITLE_DAY_KEYS, "views")
        .agg(
            F.expr("map_from_entries(collect_list((slot, n))) AS curve"),
            F.expr("sum(n) AS total"),
        )
        .selectExpr(
            *TITLE_DAY_KEYS,
            "views",
            f"transform(sequence(0, {WINDOW_HOURS - 1}), h -> sqrt(nvl(curve[h], 0) / total)) AS vector",
        )
    )


def _assign_topic_leaders(curves: DataFrame, min_similarity: float) -> DataFrame:
    """Assign a topic ``leader`` to each day's titles using leader clustering.

    In descending order of views, each curve joins the nearest existing leader if their cosine
    similarity is at least ``min_similarity``, and otherwise becomes a leader. Each day is split
    into blocks in that order. Every iteration finalizes one block and compares all later blocks
    with its leaders, so block boundaries do not affect the result.
    """
    sort_order = F.asc("view_date"), F.desc("views"), F.asc("page_title")
    ordered = add_global_row_number(curves, *sort_order, name="n")
    day_offsets = F.broadcast(
        ordered.groupBy("view_date").agg(F.min("n").alias("first_n"))
    )
    pending = ordered.join(day_offsets, "view_date").selectExpr(
        *TITLE_DAY_KEYS,
        "vector",
        "n AS place",
        f"(n - first_n) DIV {CURVES_PER_TASK} AS block",
        "string(NULL) AS leader",
        "double('-inf') AS cosine",
    )
    tasks = pending.selectExpr("view_date", "block AS task").distinct()
    finalized = []
    for block_id in range((pending.agg(F.max("block")).first()[0] or 0) + 1):
        current = pending.where(F.col("block") == block_id)
        replicated = current.join(
            F.broadcast(tasks.where(F.col("task") >= block_id)), "view_date"
        )
        remaining = pending.where(F.col("block") > block_id).withColumn(
            "task", F.col("block")
        )
        pending = materialize(
            _assign_nearest_leaders(
                replicated.unionByName(remaining), block_id, min_similarity
            ),
            "topics",
        )
        finalized.append(
            pending.where(F.col("block") == block_id).select(*TITLE_DAY_KEYS, "leader")
        )
    return reduce(lambda acc, df: acc.unionByName(df), finalized)


def _assign_nearest_leaders(
    block_pairs: DataFrame, block_id: int, min_similarity: float
) -> DataFrame:
    """Return each task's block with every curve's nearest ``leader`` through block ``block_id``."""

    def assign_leaders(curves: pd.DataFrame) -> pd.DataFrame:
        curves = curves.sort_values("place")
        titles = curves["page_title"].to_numpy()
        is_candidate = (curves["block"] == block_id).to_numpy()
        best_leader = curves["leader"].tolist()
        best_cosine = curves["cosine"].tolist()
        leaders = []
        centres = np.empty((is_candidate.sum(), WINDOW_HOURS))
        for row, vector in enumerate(curves["vector"]):
            # Round so that floating-point error, which varies with matrix size, cannot break ties.
            cosines = (centres[: len(leaders)] @ vector).round(12)
            if cosines.max(initial=-np.inf) > best_cosine[row]:
                best_leader[row], best_cosine[row] = (
                    leaders[cosines.argmax()],
                    cosines.max(),
                )
            if is_candidate[row] and best_cosine[row] < min_similarity:
                best_leader[row], centres[len(leaders)] = titles[row], vector
                leaders.append(titles[row])
        assignments = curves.assign(leader=best_leader, cosine=best_cosine)
        return assignments[assignments["block"] == assignments["task"]].drop(
            columns="task"
        )

    schema = block_pairs.drop("task").schema.toNullable()
    return block_pairs.groupBy("view_date", "task").applyInPandas(
        assign_leaders, schema
    )


def _classify_trend(last_day: Column) -> Column:
    def get_view_share(day_offset: int) -> Column:
        day_vector = f"slice(centre, {(DAYS_BEFORE + day_offset) * 24 + 1}, 24)"
        return F.expr(dot(day_vector, day_vector))

    return (
        F.when(F.date_add("view_date", DAYS_AFTER) > last_day, "open")
        .when(get_view_share(DAYS_AFTER) >= 0.5 * get_view_share(0), "lasting")
        .when(get_view_share(1) >= 0.1 * get_view_share(0), "fading")
        .otherwise("flash")
    )
