"""Tests for recurring SQL jobs: per-period output, skipped and deferred periods, and validation."""

import pytest

from hitparade import InvalidSetting
from hitparade.plans.sql_job import SqlJob
from tests.helpers import (
    hour_at,
    as_multiset,
    create_blocklist_df,
    counts,
    get_file_mtimes,
)

STAGE_COUNTS_SQL = """
    SELECT (SELECT count(*) FROM raw_counts) AS raw, (SELECT count(*) FROM cleaned_counts) AS clean,
           count(*) AS pages, (SELECT count(*) FROM blocked_pages) AS entries
    FROM page_totals;
"""
ROWS = [
    (24, "aa", "A", 1),
    (24, "aa", "A", 1),
    (24, "aa", "Spam", 1),
    (26, "aa", "Spam", 1),
]


def test_each_period_is_processed_once_using_only_its_own_rows(spark, tmp_path):
    def run_job(name="sizes", **options):
        job = SqlJob(spark, name, STAGE_COUNTS_SQL, str(tmp_path), "hour", **options)
        return job, job.run(
            counts(spark, ROWS),
            create_blocklist_df(spark, ("aa", "Spam")),
            (hour_at(24), hour_at(27)),
        )

    job, first_run = run_job()
    assert (first_run.written, first_run.held_back) == (
        [hour_at(24), hour_at(26)],
        [hour_at(25)],
    )
    assert as_multiset(job.read(first_run.written)) == as_multiset(
        [(hour_at(24), 3, 2, 1, 1), (hour_at(26), 1, 0, 0, 1)]
    )
    assert (tmp_path / "sizes/hour/2020-03-08T02/_SUCCESS").is_file()

    mtimes_before = get_file_mtimes(tmp_path)
    assert run_job()[1].skipped == first_run.written
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (
        run_job(force=True)[1].written
        == run_job("other")[1].written
        == first_run.written
    )


@pytest.mark.parametrize(
    "name, statement",
    [
        ("job", "SELEC 1"),
        ("job", "SELECT nothing FROM page_totals"),
        ("job", "SELECT 1 AS twice, 2 AS twice"),
        ("job", "DROP VIEW raw_counts"),
        ("../job", "SELECT 1 AS one"),
    ],
)
def test_invalid_job_is_rejected_before_writing(spark, tmp_path, name, statement):
    with pytest.raises(InvalidSetting):
        SqlJob(spark, name, statement, str(tmp_path))
    assert not get_file_mtimes(tmp_path)
