"""End-to-end CLI tests covering arguments, output files and exit codes."""

import json
from datetime import datetime, timedelta

import pytest

from hitparade import schemas
from hitparade.cli import main
from tests.helpers import (
    hour_at,
    as_multiset,
    counts,
    create_df,
    read_csv,
    write_hourly_file,
)


@pytest.fixture
def run(spark, tmp_path):
    source_dir = tmp_path / "source"
    blocklist_path = tmp_path / "blocked.txt"
    tied_lines = [f"aa {title} 1 0" for title in "ABCD"]
    for hour in (0, 1):
        write_hourly_file(source_dir, hour, *tied_lines, "aa Spam 9 0", "aa Short")
    blocklist_path.write_text("aa Spam\n")

    def run_command(command, *args):
        args = [command, *args, "--source-root", str(source_dir)]
        if command not in ("load-lake", "validate"):
            args += ["--blocklist", str(blocklist_path)]
        return main(
            [*args, "--save" if command == "sql" else "--out", str(tmp_path / "out")]
        )

    return run_command


def test_report_skips_existing_output_unless_forced(run, capsys):
    for force_args, expected_written in (([], 1), ([], 0), (["--force"], 1)):
        assert run("report", "--time", "2020-03-07T01:30", *force_args) == 0
        assert json.loads(capsys.readouterr().out)["written"] == expected_written


def test_missing_input_fails_after_publishing_available_hours(run, capsys):
    assert run("report", "--time", "2020-03-07", "--grain", "day") == 1
    assert run("backfill", "--range", "2020-03-07", "2020-03-07T04") == 1
    summary = {
        "written": 2,
        "skipped": 0,
        "missing_hours": "2020-03-07T02 to 2020-03-07T03",
    }
    assert json.loads(capsys.readouterr().out) == summary


def test_invalid_time_exits_with_usage_error(run, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        run("report", "--time", "yesterday")
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("command", ["backfill", "watch"])
def test_writes_one_report_per_source_file(run, tmp_path, command):
    assert run(command, "--top-rank", "1", "--ties", "break") == 0
    reports = [
        read_csv(file)[1:] for file in (tmp_path / "out/hourly").rglob("part-*.csv.gz")
    ]
    assert reports == [[["aa", "1", "A", "1"]]] * 2


def test_export_defaults_to_three_pages(run, tmp_path):
    assert run("export") == 0
    (file,) = (tmp_path / "out").glob("part-*.csv")
    assert [row[2] for row in read_csv(file)[1:]] == ["A", "B", "C"]


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("load-lake", "counts", 12),
        ("restate", "rankings", 25),
        ("validate", "verdict=quarantined", 2),
    ],
)
def test_command_writes_parquet_table(spark, run, tmp_path, command, table, rows):
    assert run(command) == 0
    assert spark.read.parquet(str(tmp_path / "out" / table)).count() == rows


def test_sql_saves_query_result(spark, run, tmp_path):
    assert run("sql", "SELECT count(*) AS pages FROM page_totals") == 0
    assert as_multiset(spark.read.parquet(str(tmp_path / "out"))) == as_multiset([(5,)])


@pytest.fixture
def delivery(spark, tmp_path):
    path = str(tmp_path / "inbox/0")
    counts(spark, [(0, "aa", "A", 2), (0, "aa", "B", 1)]).write.parquet(path)
    return path


def test_archive_commands_apply_current_blocklist(spark, tmp_path, delivery):
    blocklist = tmp_path / "blocked.txt"
    requests_path = str(tmp_path / "requests")
    forced_request = (1, hour_at(9), "2020-03-07", None, "1", "yes")
    create_df(spark, schemas.RUN_REQUESTS_SCHEMA, [forced_request]).write.parquet(
        requests_path
    )
    args = [
        "--counts",
        delivery,
        "--blocklist",
        str(blocklist),
        "--out",
        str(tmp_path / "out"),
    ]
    for command, blocklist_entry, expected_title in (
        (["backfill-archive"], "aa B", "A"),
        (["refresh"], "aa A", "B"),
        (["serve", "--requests", requests_path], "aa C", "A"),
    ):
        blocklist.write_text(blocklist_entry)
        assert main([*command, *args]) == 0
        (file,) = (tmp_path / "out/hourly").rglob("part-*.csv.gz")
        assert [row[2] for row in read_csv(file)[1:]] == [expected_title]


def test_serve_processes_requests_from_loaded_lake(spark, run, tmp_path):
    requests_path = str(tmp_path / "requests")
    output_dir = tmp_path / "served"
    request_times = {1: hour_at(9), 2: datetime.now() + timedelta(days=2)}
    rows = [
        (n, sent_at, "2020-03-07", None, None, None)
        for n, sent_at in request_times.items()
    ]
    create_df(spark, schemas.RUN_REQUESTS_SCHEMA, rows).write.parquet(requests_path)
    assert run("load-lake") == 0
    input_args = [
        "--counts",
        f"{tmp_path}/out/counts",
        "--blocklist",
        f"{tmp_path}/blocked.txt",
    ]
    assert (
        main(
            [
                "serve",
                "--requests",
                requests_path,
                *input_args,
                "--out",
                str(output_dir),
            ]
        )
        == 0
    )
    outcomes_df = spark.read.parquet(str(output_dir / "run_log")).select(
        "request_id", "outcome"
    )
    assert as_multiset(outcomes_df) == as_multiset([(1, "failed"), (2, "written")])


def test_follow_requires_blocklist_only_for_jobs_that_use_it(spark, tmp_path, delivery):
    args = ["--inbox", str(tmp_path / "inbox"), "--out", str(tmp_path / "out")]
    assert main(["follow", "leaderboard", *args]) == 2
    assert main(["follow", "drop-replays", *args]) == 0
    assert spark.read.parquet(str(tmp_path / "out/records")).count() == 2


def test_query_prints_catalog_query_result(spark, odd_dir, capsys):
    assert main(["query", "cleaning_audit", "--data-dir", odd_dir]) == 0
    assert "cleaned_rows" in capsys.readouterr().out
