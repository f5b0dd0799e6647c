"""Test boundary cases of audit and trend queries on small inputs with hand-computed results."""

from datetime import date

from hitparade import Grain, schemas
from hitparade.analytics import coverage, quality, rankings, sensitivity, trends
from hitparade.plans.refresh import find_stale_reports
from tests.helpers import hour_at, as_multiset, create_blocklist_df, counts, create_df

FIRST_DAY = date(2020, 3, 7)
SECOND_DAY = date(2020, 3, 8)
EIGHTH_DAY = date(2020, 3, 14)


def make_page_rows(hour, **views):
    return [(hour, "aa", title, count) for title, count in views.items()]


def test_report_is_stale_only_if_unblocked_rows_arrive_after_success_marker(spark):
    markers = [
        (f"{Grain.HOUR.report_folder(hour_at(hour))}/_SUCCESS", 0, hour_at(5))
        for hour in (0, 1)
    ]
    rows = [(0, "aa", "A", 5, 5), (0, "aa", "B", 4, 5), (0, "aa", "C", 6, 5.01)]
    rows += [(1, "aa", "A", 1, 5), (1, "aa", "Spam", 9, 6), (2, "aa", "A", 1, 9)]
    listing_df = create_df(spark, schemas.OBJECT_LISTING_SCHEMA, markers)
    result = find_stale_reports(
        counts(spark, rows), create_blocklist_df(spark, ("aa", "Spam")), listing_df, k=2
    )
    assert as_multiset(result) == as_multiset([("hour", hour_at(0), 1, 1, 1, 1)])


def test_outage_requires_regular_domain_missing_from_three_delivered_hours(spark):
    hours_by_domain = {
        "always": [0, 1, 2, 4, 5, 6, 7, 8],
        "over_the_gap": [0, 5, 6, 7, 8],
        "two_hours": [0, 1, 5, 6, 7, 8],
        "half": [0, 1, 2, 4],
        "under_half": [0, 1, 2],
    }
    rows = [
        (hour, domain, None, None)
        for domain, hours in hours_by_domain.items()
        for hour in hours
    ]
    outages = [
        ("over_the_gap", hour_at(1), hour_at(4), 3),
        ("half", hour_at(5), hour_at(8), 4),
    ]
    assert as_multiset(quality.find_domain_outages(counts(spark, rows))) == as_multiset(
        outages
    )


def test_hour_is_on_time_up_to_90_minutes_and_retried_up_to_120(spark):
    rows = [(0, "aa", "A", 1, 1.5), (0, None, "A", 1, 2.25), (1, "aa", "A", 1, 3)]
    assert as_multiset(
        quality.source_completeness(counts(spark, [*rows, (3, "aa", "A", 1, 5.25)]))
    ) == as_multiset(
        [
            (hour_at(0), 2, 1, 2, 1, hour_at(1.5), "on_time"),
            (hour_at(1), 1, 1, 1, 0, hour_at(3), "retried"),
            (hour_at(2), 0, 0, 0, 0, None, "missing"),
            (hour_at(3), 1, 1, 1, 1, hour_at(5.25), "late"),
        ]
    )


def test_removes_bursts_iteratively(spark):
    rows = make_page_rows(0, Limit=10, Over=10, Hidden=2) + make_page_rows(
        1, Limit=150, Over=151, Hidden=500
    )
    result = rankings.rank_without_bursts(
        counts(spark, rows + make_page_rows(2, Hidden=9000)), create_blocklist_df(spark)
    )
    assert as_multiset(result.drop("domain_code")) == as_multiset(
        [("Limit", 160, 0, 0, 1), ("Over", 10, 1, 151, 2), ("Hidden", 2, 2, 9500, 3)]
    )


def test_view_concentration_handles_threshold_within_tied_pages(spark):
    counts_df = counts(
        spark, make_page_rows(0, A=10, B=3, C=3, D=2, E=1, F=1, Unread=0)
    )
    assert as_multiset(
        coverage.compute_view_concentration(counts_df, create_blocklist_df(spark), k=2)
    ) == as_multiset([("aa", 6, 20, 0.65, 1, 4, 2.5)])


def test_tie_rules_produce_different_top_k_sizes(spark):
    counts_df = counts(
        spark,
        make_page_rows(0, A=5, B=5, C=5, D=2, E=None) + make_page_rows(24, A=None),
    )
    assert as_multiset(
        coverage.compare_tie_rules(counts_df, create_blocklist_df(spark), k=2)
    ) == as_multiset(
        [(FIRST_DAY, "aa", 5, 2, 3, 4, 5, 3), (SECOND_DAY, "aa", 1, 1, 1, 1, None, 1)]
    )


def test_rank_movers_classifies_all_movement_types(spark):
    counts_df = counts(
        spark,
        make_page_rows(0, A=9, B=8, C=7, D=6)
        + make_page_rows(24, A=9, C=8, B=7, E=6, D=5),
    )
    result = trends.rank_movers(counts_df, create_blocklist_df(spark), k=4)
    moves = [("A", 1, 1, "same"), ("C", 2, 3, "up"), ("B", 3, 2, "down")]
    moves += [("E", 4, None, "entered"), ("D", None, 4, "left")]
    assert as_multiset(result) == as_multiset(
        (SECOND_DAY, "aa", *move) for move in moves
    )


def test_streak_spans_midnight_and_ends_on_gap_or_leaving_top_k(spark):
    rows = [(hour, "aa", "A", 2) for hour in (23, 24, 26, 27, 28, 29)] + make_page_rows(
        28, B=3
    )
    assert as_multiset(
        trends.top_streaks(counts(spark, rows), create_blocklist_df(spark), k=1)
    ) == as_multiset(
        [
            ("aa", "A", hour_at(23), hour_at(24), 2, 1, 4),
            ("aa", "A", hour_at(26), hour_at(27), 2, 1, 4),
        ]
    )


def test_page_trends_only_above_its_trailing_weekly_mean(spark):
    rows = make_page_rows(0, Steady=70, Rising=69) + make_page_rows(6 * 24, Early=99)
    rows += make_page_rows(7 * 24, Steady=10, Rising=10, New=1)
    assert as_multiset(
        trends.trending_pages(counts(spark, rows), create_blocklist_df(spark))
    ) == as_multiset(
        [(EIGHTH_DAY, "aa", "New", 1, 0, 1), (EIGHTH_DAY, "aa", "Rising", 10, 69, 2)]
    )


def test_deduplicating_replayed_row_changes_top_page(spark):
    counts_df = counts(
        spark,
        [*make_page_rows(0, A=3, B=2), (0, "aa", "A", 3, 9), *make_page_rows(1, B=2)],
    )
    assert as_multiset(
        sensitivity.duplicate_record_impact(counts_df, create_blocklist_df(spark), k=1)
    ) == as_multiset(
        [
            (FIRST_DAY, "aa", "A", 1, None, 6, None),
            (FIRST_DAY, "aa", "B", None, 1, None, 4),
        ]
    )


def test_literal_quote_parsing_distinguishes_quoted_and_unquoted_titles(spark):
    lines = [(hour_at(0), line) for line in ("aa A 3 0", 'aa "A" 2 0', "aa Top 9 0")]
    lines_df = create_df(spark, "hour_ts TIMESTAMP_NTZ, line_text STRING", lines)
    assert as_multiset(
        sensitivity.quote_rule_impact(
            lines_df, create_df(spark, schemas.LINES_SCHEMA, [])
        )
    ) == as_multiset(
        [(FIRST_DAY, "aa", "A", 2, 2, 5, 3), (FIRST_DAY, "aa", '"A"', None, 3, None, 2)]
    )
