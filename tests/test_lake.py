"""Tests for lake tables: partition overwrites, idempotent loads and failure recovery."""

import re
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from hitparade import Landing, layout, schemas, storage
from hitparade.operators.calendar import list_distinct_hours, in_hours
from hitparade.plans.lake import CountLake, DailyTotalsTable, write_rollups
from hitparade.plans.quarantine import quarantine_bad_lines
from hitparade.plans.restate import RankedLake
from tests.helpers import (
    Stop,
    hour_at,
    as_multiset,
    create_blocklist_df,
    configured,
    counts,
    create_df,
    get_file_mtimes,
    stop,
    write_hourly_file,
)


def test_load_replaces_adds_or_clears_hour_partitions(spark, tmp_path):
    source_dir = tmp_path / "source"
    root = tmp_path / "lake"
    lake = CountLake(spark, str(root))
    lake.store_archive(
        counts(spark, [(hour, "aa", "Old", 1) for hour in (0, 1, 2, 26)])
    )
    other_day_mtimes = get_file_mtimes(root / "counts/view_date=2020-03-08")
    write_hourly_file(source_dir, 1, "aa New 5 0", "aa New 5 0")
    write_hourly_file(source_dir, 2, "")
    write_hourly_file(source_dir, 3, "aa New x 7")
    expected_origins = [
        (hour_at(0), "aa", "kept", 1, 1),
        (hour_at(1), "aa", "replaced", 2, 10),
        (hour_at(3), "aa", "added", 1, None),
        (hour_at(26), "aa", "kept", 1, 1),
    ]
    for _ in range(2):
        hours = lake.load(Landing(spark, source_dir))
        assert as_multiset(lake.origins()) == as_multiset(expected_origins)
    manifest = [
        (hour_at(1), 2, 1, 0, 10, 0),
        (hour_at(2), 0, 0, 0, 0, 0),
        (hour_at(3), 1, 1, 1, 0, 7),
    ]
    assert as_multiset(lake.manifest(hours)) == as_multiset(manifest)
    assert (
        other_day_mtimes
        and get_file_mtimes(root / "counts/view_date=2020-03-08") == other_day_mtimes
    )


@pytest.mark.parametrize("task_size, is_split", [("64m", False), ("50k", True)])
def test_oversized_hour_partition_is_split_into_multiple_files(
    spark, tmp_path, task_size, is_split
):
    df = counts(spark, [(0, "aa", str(n), 1) for n in range(40_000)])
    with configured(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size}
    ):
        CountLake(spark, str(tmp_path)).store_archive(df)
    files = list(tmp_path.glob("counts/view_date=2020-03-07/hour=0/part-*"))
    assert len(files) > 1 if is_split else len(files) == 1


def test_hour_filter_prunes_lake_partitions(spark, tmp_path, capsys):
    lake = CountLake(spark, str(tmp_path))
    lake.store_archive(counts(spark, [(hour, "aa", "A", 1) for hour in (0, 26, 50)]))
    in_hours(lake.read(), [hour_at(26)]).explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*view_date.* = 2020-03-08", capsys.readouterr().out
    )
    assert list_distinct_hours(lake.read()) == [hour_at(0), hour_at(26), hour_at(50)]


def test_interrupted_restatement_resumes_and_preserves_other_periods(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "source"
    root = tmp_path / "lake"
    april_hour = 25 * 24
    lake = RankedLake(spark, str(root), create_blocklist_df(spark, ("aa", "Spam")), k=1)
    archive = [
        (0, "aa", "A", 9),
        (1, "aa", "B", 1),
        (24, "aa", "A", 9),
        (april_hour, "aa", "B", 2),
    ]
    lake.store_archive(counts(spark, archive))
    mtimes_before = get_file_mtimes(root / "rankings")
    write_hourly_file(source_dir, 0, "aa C 2 0", "aa Spam 9 0")
    write_hourly_file(source_dir, 24, "")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RankedLake, "_rank", stop)
        lake.restate(Landing(spark, source_dir), [hour_at(0)])
    lake.restate(Landing(spark, source_dir), [hour_at(24)])

    assert as_multiset(
        lake.rankings().drop("domain_code", "domain_rank")
    ) == as_multiset(
        [
            *((grain, hour_at(0), 2, "C") for grain in ("hour", "day")),
            *(
                (grain, hour_at(april_hour), 2, "B")
                for grain in ("hour", "day", "month")
            ),
            ("hour", hour_at(1), 1, "B"),
            ("month", datetime(2020, 3, 1), 2, "C"),
            ("year", datetime(2020, 1, 1), 3, "B"),
        ]
    )
    unaffected = {
        f: t
        for f, t in mtimes_before.items()
        if re.search("2020-04-01|hour=1/", str(f))
    }
    assert (
        unaffected and unaffected.items() <= get_file_mtimes(root / "rankings").items()
    )


FIRST_BATCH = [(0, "aa", "A", 1), (0, None, None, None), (24, "aa", "A", 1)]
LATE_BATCH = [(1, "aa", "A", 2, 90), (1, None, None, 4, 90), (1, "aa", "B", None, 90)]
EXPECTED_MERGED_ROWS = [
    (date(2020, 3, 7), "aa", "A", 3, 2, hour_at(90)),
    (date(2020, 3, 7), None, None, 4, 2, hour_at(90)),
    (date(2020, 3, 7), "aa", "B", None, 1, hour_at(90)),
    (date(2020, 3, 8), "aa", "A", 1, 1, hour_at(25)),
]


def test_upsert_is_idempotent_and_rewrites_only_affected_days(spark, tmp_path):
    totals = DailyTotalsTable(spark, str(tmp_path))
    totals.apply(counts(spark, FIRST_BATCH), 0)
    other_day_mtimes = get_file_mtimes(tmp_path / "days/view_date=2020-03-08")
    for batch, batch_id in ((LATE_BATCH, 1), (LATE_BATCH, 1), (FIRST_BATCH, 0)):
        totals.apply(counts(spark, batch), batch_id)
    assert as_multiset(totals.read()) == as_multiset(EXPECTED_MERGED_ROWS)
    assert (
        other_day_mtimes
        and get_file_mtimes(tmp_path / "days/view_date=2020-03-08") == other_day_mtimes
    )


@pytest.mark.parametrize("stop_before", ["staging/_BATCH_1", "applied/1"])
def test_interrupted_upsert_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, stop_before
):
    original_write_text = storage.StorageDirectory.write_text

    def write_or_fail(directory, name, text=""):
        if name == stop_before:
            raise Stop
        original_write_text(directory, name, text)

    DailyTotalsTable(spark, str(tmp_path)).apply(counts(spark, FIRST_BATCH), 0)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(storage.StorageDirectory, "write_text", write_or_fail)
        DailyTotalsTable(spark, str(tmp_path)).apply(counts(spark, LATE_BATCH), 1)
    restarted = DailyTotalsTable(spark, str(tmp_path))
    restarted.apply(counts(spark, LATE_BATCH), 1)
    assert as_multiset(restarted.read()) == as_multiset(EXPECTED_MERGED_ROWS)


def test_rollups_overwrite_only_input_periods(spark, tmp_path):
    this_year = [(0, "aa", "A", 1)]
    next_year = [(365 * 24, "aa", "B", 1)]
    write_rollups(
        counts(spark, this_year + next_year), create_blocklist_df(spark), str(tmp_path)
    )
    rollups_df = write_rollups(
        counts(spark, next_year), create_blocklist_df(spark, ("aa", "B")), str(tmp_path)
    )
    periods = [("month", date(2020, 3, 1)), ("year", date(2020, 1, 1))]
    assert as_multiset(rollups_df) == as_multiset(
        (*period, "aa", 1, "A", 1) for period in periods
    )
    assert (tmp_path / "grain=month/period_start=2020-03-01").is_dir()


def test_non_blank_lines_are_accepted_or_quarantined(spark, tmp_path):
    # Synthetic malformed lines, mapped to their expected quarantine reasons.
    malformed = {
        'aa "Open 1 0': "too_few_fields",
        "aa A 1 0 ": "too_many_fields",
        'aa "" x 0': "empty_key",
        "aa A -1 ": "bad_number",
        "aa A 1 -1": "negative_number",
    }
    file = layout.source_name(hour_at(0))
    lines = [(file, line) for line in [*malformed, 'aa "B c" +1 0', " \t"]]
    lines.append(("sums.txt", "aa A 1 0"))
    lines_df = create_df(spark, schemas.FILE_LINES_SCHEMA, lines)
    quarantine_bad_lines(lines_df, str(tmp_path))
    accepted_df, quarantined_df = quarantine_bad_lines(lines_df, str(tmp_path))
    expected = [(file, *entry) for entry in malformed.items()] + [
        (*lines[-1], "stray_file")
    ]
    assert as_multiset(accepted_df) == as_multiset([(hour_at(0), "aa", "B c", 1, 0)])
    assert as_multiset(quarantined_df) == as_multiset(expected)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = storage.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
