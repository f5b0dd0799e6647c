"""Test sketch estimates against exact results on datasets that exceed sketch capacity."""

import random
from datetime import date
from itertools import combinations

import pytest

from hitparade import top_pages
from hitparade.analytics import summaries
from hitparade.analytics.domains import cluster_domains
from hitparade.operators.pages import drop_null_page_keys, filter_positive_views
from tests.helpers import as_multiset, create_blocklist_df, counts

EDGE_CASE_ROWS = [(0, None, "Nowhere", 9), (0, "aa", None, 9)]


def test_estimated_top_pages_match_exact_results_with_long_tail(spark):
    rows = [(0, "aa", f"Tail_{n}", 1) for n in range(30_000)] + EDGE_CASE_ROWS
    rows += [(hour, "aa", f"Top_{n}", 50 * n) for n in range(1, 31) for hour in (0, 1)]
    rows += [(0, "aa", "Spam", 10**12), (0, "aa", "Top_30", -(10**6)), (0, "bb", "", 1)]
    pageviews_df = counts(spark, rows).repartition(3)
    blocklist_df = create_blocklist_df(spark, ("aa", "Spam"))
    exact = top_pages(
        drop_null_page_keys(filter_positive_views(pageviews_df)), blocklist_df
    ).collect()
    estimates = summaries.estimate_top_pages(pageviews_df, blocklist_df).collect()
    tolerance = (30_000 + 100 * sum(range(31))) / 2000
    assert {row.page_title: row.estimated_views for row in estimates} == pytest.approx(
        {row.page_title: row.count_views for row in exact}, abs=tolerance
    )


def test_daily_sketches_roll_up_to_monthly_and_yearly_estimates(spark, tmp_path):
    sketches = summaries.DistinctPageSketches(spark, str(tmp_path))
    for hour, first_page_id in ((0, 0), (24, 10_000), (30 * 24, 20_000), (24, 10_000)):
        rows = [
            (hour, "aa", str(n), None)
            for n in range(first_page_id, first_page_id + 20_000)
        ]
        sketches.store(
            counts(spark, rows + [(hour, "bb", "", 0), (hour, "bb", None, 1)])
        )
    aa_distinct_counts = {
        ("day", date(2020, 3, 7)): 20_000,
        ("day", date(2020, 3, 8)): 20_000,
        ("day", date(2020, 4, 6)): 20_000,
        ("month", date(2020, 3, 1)): 30_000,
        ("month", date(2020, 4, 1)): 20_000,
        ("year", date(2020, 1, 1)): 40_000,
    }
    expected = {
        (*period, "aa"): page_count for period, page_count in aa_distinct_counts.items()
    }
    expected |= {(*period, "bb"): 1 for period in aa_distinct_counts}
    estimates = {row[:3]: row.estimated_pages for row in sketches.estimates().collect()}
    assert estimates == pytest.approx(expected, rel=0.03)


def test_overlap_approximates_jaccard_similarity_for_large_and_small_domains(spark):
    pages_by_domain = {
        f"large{n}": set(range(n * 1500, n * 1500 + 6000)) for n in range(5)
    }
    pages_by_domain |= {
        "half": set(range(3000)),
        "": {1, 2},
        "tiny": {2, 3, 4},
        "alone": {-1},
    }
    rows = [
        (0, domain, str(n), None)
        for domain, page_ids in pages_by_domain.items()
        for n in page_ids
    ]
    overlap_df = summaries.estimate_domain_overlap(
        counts(spark, rows + rows[:5000] + EDGE_CASE_ROWS)
    )
    estimates = {row[:2]: row.estimated_overlap for row in overlap_df.collect()}
    exact_overlaps = {
        (a, b): len(pages_by_domain[a] & pages_by_domain[b])
        / len(pages_by_domain[a] | pages_by_domain[b])
        for a, b in combinations(sorted(pages_by_domain), 2)
    }
    assert estimates == pytest.approx(
        {pair: overlap for pair, overlap in exact_overlaps.items() if overlap >= 0.2},
        abs=0.05,
    )


def test_overlap_is_exact_for_small_domains_including_at_threshold(spark):
    rng = random.Random(11)
    pages_by_domain = {
        f"d{n:02}": set(rng.sample(range(40), rng.randint(1, 25))) for n in range(70)
    }
    rows = [
        (0, domain, str(n), 1)
        for domain, page_ids in pages_by_domain.items()
        for n in page_ids
    ]
    exact_overlaps = [
        (
            a,
            b,
            len(pages_by_domain[a] & pages_by_domain[b])
            / len(pages_by_domain[a] | pages_by_domain[b]),
        )
        for a, b in combinations(pages_by_domain, 2)
    ]
    assert any(overlap == 0.2 for _, _, overlap in exact_overlaps)
    overlap_df = summaries.estimate_domain_overlap(counts(spark, rows))
    assert as_multiset(overlap_df) == as_multiset(
        pair for pair in exact_overlaps if pair[2] >= 0.2
    )


def test_cluster_domains_finds_connected_components_and_counts_near_duplicates(spark):
    pages_by_domain = {f"chain{n}": range(n * 5, n * 5 + 10) for n in range(4)}
    pages_by_domain |= {f"copy{n}": [*range(20, 25), 100 + n] for n in range(3)}
    pages_by_domain |= {"few1": range(50, 54), "few2": range(50, 54)}
    rows = [
        (0, domain, str(n), 1)
        for domain, page_ids in pages_by_domain.items()
        for n in page_ids
    ]
    degrees = {
        "chain0": 1,
        "chain1": 2,
        "chain2": 2,
        "chain3": 4,
        "copy0": 3,
        "copy1": 3,
        "copy2": 3,
    }
    expected = [(domain, "chain0", 7, degree) for domain, degree in degrees.items()]
    expected += [("few1", "few1", 1, 0), ("few2", "few2", 1, 0)]
    assert as_multiset(
        cluster_domains(
            counts(spark, rows + EDGE_CASE_ROWS), create_blocklist_df(spark)
        )
    ) == as_multiset(expected)
