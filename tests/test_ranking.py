"""Tests for blocklist filtering, view aggregation and ranking under the three tie rules."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from hitparade import top_pages
from hitparade.operators import ranking
from hitparade.operators.pages import exclude_blocklisted, flag_blocklisted
from hitparade.plans.views import register_views, run_sql
from tests.helpers import (
    hour_at,
    as_multiset,
    create_blocklist_df,
    configured,
    counts,
    create_df,
)

ROWS = [
    (0, "aa", "Alpha", 5),
    (0, "aa", "Beta", 5),
    (0, "aa", "Gamma", 4),
    (0, "aa", "Delta", 1),
    (0, "aa", "Spam", 99),
    (0, "bb.m", "Spam", 7),
    (0, "bb.m", "Été", 2),
    (0, "bb.m", None, 3),
    (1, "aa", "Gamma", 4),
    (1, "aa", "Epsilon", 6),
    (1, "aa", "spam", 1),
    (1, "bb.m", "Été", None),
    (1, "bb.m", "L'eau", None),
]

# Each row is (domain, total views, title, "keep" rank, "dense" rank, "break" rank).
EXPECTED_RANKS = [
    ("aa", 8, "Gamma", 1, 1, 1),
    ("aa", 6, "Epsilon", 2, 2, 2),
    ("aa", 5, "Alpha", 3, 3, 3),
    ("aa", 5, "Beta", 3, 3, 4),
    ("aa", 1, "Delta", 5, 4, 5),
    ("aa", 1, "spam", 5, 4, 6),
    ("bb.m", 7, "Spam", 1, 1, 1),
    ("bb.m", 3, None, 2, 2, 2),
    ("bb.m", 2, "Été", 3, 3, 3),
    ("bb.m", None, "L'eau", 4, 4, 4),
]
TIE_RULE_NAMES = ["keep", "dense", "break"]
TOTALS_SCHEMA = "domain_code STRING, page_title STRING, count_views BIGINT"


@pytest.fixture
def blocklist(spark):
    return create_blocklist_df(
        spark, ("aa", "Spam"), ("aa", "Spam"), ("bb.m", None), ("cc", "Alpha")
    )


def test_blocklist_requires_exact_match_on_domain_and_title(spark, blocklist):
    counts_df = counts(spark, ROWS * 2)
    filtered_df = exclude_blocklisted(counts_df, blocklist)
    expected = as_multiset(
        counts(spark, [row for row in ROWS * 2 if row[1:3] != ("aa", "Spam")])
    )
    assert as_multiset(filtered_df) == expected
    assert as_multiset(exclude_blocklisted(filtered_df, blocklist)) == expected
    assert (
        as_multiset(
            flag_blocklisted(counts_df, blocklist)
            .filter("NOT is_blocked")
            .drop("is_blocked")
        )
        == expected
    )


@pytest.mark.parametrize("k", [0, 3, 25])
@pytest.mark.parametrize("ties", TIE_RULE_NAMES)
def test_tie_rules(spark, blocklist, ties, k):
    result = top_pages(counts(spark, ROWS), blocklist, k=k, ties=ties)
    expected_rows = [
        (*row[:3], row[3 + TIE_RULE_NAMES.index(ties)]) for row in EXPECTED_RANKS
    ]
    assert as_multiset(result) == as_multiset(
        row for row in expected_rows if row[3] <= k
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "string",
        "int",
    ]


@pytest.mark.parametrize("broadcast_levels, k", [(0, 3), (3, 3), (100, 2), (100, 500)])
@pytest.mark.parametrize("ties", TIE_RULE_NAMES[:2])
def test_ranks_match_with_and_without_broadcast_cutoff(
    spark, blocklist, monkeypatch, ties, broadcast_levels, k
):
    monkeypatch.setattr(ranking, "BROADCAST_LEVELS", broadcast_levels)
    null_domain_rows = [(0, None, title, None) for title in "ABCD"]
    result = top_pages(
        counts(spark, ROWS + null_domain_rows), blocklist, k=k, ties=ties
    )
    expected_rows = [
        (*row[:3], row[3 + TIE_RULE_NAMES.index(ties)]) for row in EXPECTED_RANKS
    ]
    expected_rows += [(None, None, title, 1) for title in "ABCD"]
    assert as_multiset(result) == as_multiset(
        row for row in expected_rows if row[3] <= k
    )


def test_page_can_rank_first_overall_without_ranking_first_in_any_hour(
    spark, blocklist
):
    counts_df = counts(spark, ROWS).filter("domain_code = 'aa'")
    hourly_top_df = top_pages(counts_df, blocklist, "hour_ts", k=1).select(
        "hour_ts", "page_title"
    )
    assert as_multiset(hourly_top_df) == as_multiset(
        [(hour_at(0), "Alpha"), (hour_at(0), "Beta"), (hour_at(1), "Epsilon")]
    )
    assert top_pages(counts_df, blocklist, k=1).first().page_title == "Gamma"


def test_ranking_is_independent_of_partitioning_and_join_strategy(spark, blocklist):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, spark_conf):
        result = as_multiset(
            top_pages(counts(spark, ROWS[::-1]).repartition(5), blocklist)
        )
    assert result == as_multiset(row[:4] for row in EXPECTED_RANKS)


def test_total_exceeding_bigint_raises_overflow_error(spark):
    # Spark wraps the error if both readers of the shared shuffle raise it concurrently.
    with pytest.raises(
        (ArithmeticException, Py4JJavaError), match="ARITHMETIC_OVERFLOW"
    ):
        top_pages(
            counts(spark, [(0, "aa", "Big", 2**62)] * 2), create_blocklist_df(spark)
        ).collect()


def test_ranks_match_brute_force_reference(spark):
    rng = random.Random(1)
    view_counts = [None, -1, 0, 1, 1, 1, 2, 2**63 - 1, -(2**63), *range(40)]
    rows = [
        (rng.choice(["aa", "", None]), str(n), rng.choice(view_counts))
        for n in range(600)
    ]

    def compute_expected_rank(domain, views):
        domain_views = [
            other_views
            for code, _, other_views in rows
            if code == domain and other_views is not None
        ]
        return 1 + sum(
            views is None or other_views > views for other_views in domain_views
        )

    result = ranking.rank_in_group(
        create_df(spark, TOTALS_SCHEMA, rows), ["domain_code"]
    )
    assert as_multiset(result) == as_multiset(
        (*row, compute_expected_rank(row[0], row[2])) for row in rows
    )


def test_top_k_exact_returns_expected_rows_for_large_k(spark):
    rows = [("aa", f"{n:05}", n % 7) for n in range(3000)]
    top_rows = sorted(rows, key=lambda row: (-row[2], row[1]))[:1500]
    result = ranking.top_k_exact(
        create_df(spark, TOTALS_SCHEMA, rows), ["domain_code"], 1500
    )
    assert as_multiset(result) == as_multiset(
        (*row, rank) for rank, row in enumerate(top_rows, 1)
    )


def test_fully_tied_domain_does_not_skew_partitions(spark):
    tied_df = create_df(
        spark, TOTALS_SCHEMA, [("aa", str(n), 1) for n in range(40_000)]
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, spark_conf):
        ranked_df = ranking.top_k_with_ties(tied_df, ["domain_code"], 25)
        by_partition = ranked_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task", "domain_rank"
        )
        partition_sizes = by_partition.count().collect()
    assert {row.domain_rank for row in partition_sizes} == {1}
    assert sum(row["count"] for row in partition_sizes) == 40_000
    assert max(row["count"] for row in partition_sizes) < 10_000


def test_sql_can_use_stage_views_and_k_parameter(spark, blocklist):
    statement = "SELECT page_title, :k FROM ranked_pages"
    result = run_sql(statement, counts(spark, ROWS), blocklist, k=1)
    view_names = register_views(counts(spark, ROWS[:5]), blocklist, prefix="trial_")
    assert as_multiset(result) == as_multiset([("Gamma", 1), ("Spam", 1)])
    assert [spark.table(name).count() for name in view_names] == [4, 5, 4, 4, 4]
