"""Rank pages from hourly view counts. Exits with 1 if input is missing and 2 for bad settings."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hitparade import schemas, settings
from hitparade.layout import Grain, format_hour_ranges
from hitparade.plans.lake import CountLake
from hitparade.plans.publish import Publisher, RunSummary
from hitparade.plans.quarantine import quarantine_bad_lines
from hitparade.plans.refresh import refresh_reports
from hitparade.plans.requests import process_requests
from hitparade.plans.restate import RankedLake
from hitparade.plans.sql_job import SqlJob
from hitparade.plans.top_pages import TIE_RULES, top_pages
from hitparade.plans.views import run_sql
from hitparade.queries import get_query_catalog
from hitparade.sinks.exports import export_single_file
from hitparade.sources.blocklist import read_blocklist
from hitparade.sources.landing import Landing, MissingInput
from hitparade.sources.web import open_landing
from hitparade.streaming.ingest import DropReplays
from hitparade.streaming.job import read_delivery_stream
from hitparade.streaming.monitors import ArrivalLag, DomainTraffic, SpikeAlerts
from hitparade.streaming.reports import DailyLeaderboard, DayClose, HourlyReportJob

log = logging.getLogger(__name__)

Options = argparse.Namespace

_PLAIN_STREAM_JOBS = {
    "traffic": DomainTraffic,
    "lag": ArrivalLag,
    "drop-replays": DropReplays,
}
_BLOCKLIST_STREAM_JOBS = {
    "leaderboard": DailyLeaderboard,
    "day-close": DayClose,
    "spikes": SpikeAlerts,
}


def report(spark: SparkSession, options: Options) -> None:
    """Publish the top pages of one hour or day, by default that of 24 hours ago."""
    _report_summary(
        _publisher(spark, options).report(
            options.source_root, options.time, options.now
        )
    )


def backfill(spark: SparkSession, options: Options) -> None:
    """Publish every period of a range, or without one every period that has a file."""
    publisher = _publisher(spark, options)
    if options.range:
        _report_summary(publisher.backfill(options.source_root, *options.range))
    else:
        _report_summary(publisher.catch_up(options.source_root))


def watch(spark: SparkSession, options: Options) -> None:
    """Publish each hour as soon as its file appears in a folder."""
    landing = Landing(spark, options.source_root, options.literal_quotes)
    job = HourlyReportJob(_publisher(spark, options), landing)
    job.start(landing.stream(options.files_per_batch), options.every).awaitTermination()


def backfill_archive(spark: SparkSession, options: Options) -> None:
    """Publish every period of a Parquet table of counts, or those of a range."""
    _report_summary(
        _publisher(spark, options).backfill_archive(
            _read_archive(spark, options), options.range
        )
    )


def refresh(spark: SparkSession, options: Options) -> None:
    """Rewrite the published reports that a new blocklist changes, each with its own cut."""
    counts = _read_archive(spark, options)
    blocklist = _blocklist(spark, options)
    grain = Grain(options.grain)
    assumed = (
        None
        if options.assume_top_rank is None
        else settings.Cut(options.assume_top_rank)
    )
    changes = refresh_reports(
        counts, blocklist, options.out, grain, options.range, assumed
    )
    changes.groupBy("change_kind").count().orderBy("change_kind").show()


def serve(spark: SparkSession, options: Options) -> None:
    """Serve a Parquet table of run requests and log their outcomes."""
    requests = spark.read.schema(schemas.RUN_REQUESTS_SCHEMA).parquet(options.requests)
    counts = _read_archive(spark, options)
    blocklist = _blocklist(spark, options)
    outcomes = process_requests(requests, counts, blocklist, options.out)
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


def follow(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over the deliveries of typed counts that appear in an inbox."""
    if options.job in _PLAIN_STREAM_JOBS:
        job = _PLAIN_STREAM_JOBS[options.job](spark, options.out)
    elif options.blocklist:
        job = _BLOCKLIST_STREAM_JOBS[options.job](
            spark, options.out, _blocklist(spark, options)
        )
    else:
        raise settings.InvalidSetting(f"{options.job} needs --blocklist")
    job.start(
        read_delivery_stream(spark, options.inbox), options.every
    ).awaitTermination()


def export(spark: SparkSession, options: Options) -> None:
    """Rank many hours together and write the result as one plain CSV file."""
    counts = _read_counts(spark, options)
    blocklist = _blocklist(spark, options)
    ranking = top_pages(counts, blocklist, k=options.top_rank, ties=options.ties)
    export_single_file(ranking, options.out)


def load_lake(spark: SparkSession, options: Options) -> None:
    """Replace or add whole hours in a Parquet lake, and show its manifest."""
    landing = open_landing(spark, options.source_root, options.literal_quotes)
    lake = CountLake(spark, options.out)
    lake.manifest(lake.load(landing, _resolve_hours(spark, options))).orderBy(
        "hour_ts"
    ).show()


def restate(spark: SparkSession, options: Options) -> None:
    """Load hours into a lake and renew its rankings of their hours, days, months and years."""
    landing = open_landing(spark, options.source_root, options.literal_quotes)
    lake = RankedLake(spark, options.out, _blocklist(spark, options), options.top_rank)
    print(
        json.dumps(
            {
                "restated": format_hour_ranges(
                    lake.restate(landing, _resolve_hours(spark, options))
                )
            }
        )
    )


def validate(spark: SparkSession, options: Options) -> None:
    """Store the sound lines of a folder as typed rows and quarantine the others."""
    lines = Landing(spark, options.source_root).read_all_files()
    _, quarantined = quarantine_bad_lines(lines, options.out, options.literal_quotes)
    quarantined.groupBy("reason").count().orderBy("reason").show()


def sql(spark: SparkSession, options: Options) -> None:
    """Run SQL over blocked_pages, raw_counts, cleaned_counts, page_totals and ranked_pages."""
    counts = _read_counts(spark, options)
    blocklist = _blocklist(spark, options)
    _write_or_show(
        run_sql(options.statement, counts, blocklist, options.top_rank), options.save
    )


def sql_job(spark: SparkSession, options: Options) -> None:
    """Publish a query over the stages for every unfinished period of a Parquet table of counts."""
    job = SqlJob(
        spark,
        options.name,
        options.statement,
        options.out,
        options.grain,
        options.force,
    )
    _report_summary(
        job.run(
            _read_archive(spark, options), _blocklist(spark, options), options.range
        )
    )


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a warehouse folder."""
    _write_or_show(
        get_query_catalog()[options.name](spark, options.data_dir), options.save
    )


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hitparade").setLevel(logging.INFO)
    properties = {"spark.ui.enabled": "false", **dict(options.conf)}
    spark = SparkSession.builder.config(map=properties).getOrCreate()
    try:
        options.run(spark, options)
    except MissingInput as error:
        log.error("%s", error)
        return 1
    except settings.InvalidSetting as error:
        log.error("%s", error)
        return 2
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hitparade", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *names: str, **defaults) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=summary, description=summary)
        for option in (*names, "--conf"):
            command.add_argument(option, **_OPTIONS[option])
        command.set_defaults(run=run, **defaults)
        return command

    ranking = ("--blocklist", "--literal-quotes", "--top-rank")
    reports = (*ranking, "--ties", "--out", "--force", "--compression", "--in-place")
    periods = ("--grain", "--allow-incomplete")
    archive = ("--counts", "--blocklist", "--literal-quotes", "--out", "--grain")
    hours_only = dict(grain=Grain.HOUR.value, allow_incomplete=False)
    add(report, "--source-root", *reports, *periods, "--time", "--now")
    add(backfill, "--source-root", *reports, *periods, "--range")
    add(watch, "--source-root", *reports, "--every", "--files-per-batch", **hours_only)
    add(backfill_archive, "--counts", *reports, *periods, "--range")
    add(refresh, *archive, "--range", "--assume-top-rank")
    add(serve, "--requests", "--counts", "--blocklist", "--literal-quotes", "--out")
    stream = add(follow, "job", "--inbox", "--literal-quotes", "--out", "--every")
    stream.add_argument(
        "--blocklist", help=f"needed for {', '.join(_BLOCKLIST_STREAM_JOBS)}"
    )
    add(
        export,
        "--source-root",
        *ranking,
        "--ties",
        "--out",
        "--range",
        top_rank=3,
        ties="break",
    )
    add(load_lake, "--source-root", "--literal-quotes", "--out", "--range")
    add(restate, "--source-root", *ranking, "--out", "--range")
    add(validate, "--source-root", "--literal-quotes", "--out")
    add(sql, "statement", "--source-root", *ranking, "--range", "--save")
    add(sql_job, "statement", "--name", *archive, "--range", "--force")
    named = add(query, "name", "--data-dir", "--save")
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name:32}{run.__doc__}" for name, run in sorted(get_query_catalog().items())
    )
    return parser


def _make_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Let argparse show why a setting is unreadable."""

    def check(text: str) -> object:
        try:
            return parse(text)
        except settings.InvalidSetting as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return check


def _property(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"not KEY=VALUE: {text!r}")
    return key, value


_TIME_ARG_TYPE = _make_argument_type(settings.parse_time)
_OPTIONS = {
    "statement": dict(
        help="a SQL query; for the sql command, :k stands for the top rank"
    ),
    "name": dict(
        choices=sorted(get_query_catalog()),
        metavar="name",
        help="one of the queries below",
    ),
    "job": dict(choices=[*_PLAIN_STREAM_JOBS, *_BLOCKLIST_STREAM_JOBS]),
    "--name": dict(required=True, help="the name of the job and of its folder"),
    "--counts": dict(
        required=True, help="a Parquet table of counts, such as <lake>/counts"
    ),
    "--requests": dict(required=True, help="a Parquet table of run requests"),
    "--inbox": dict(
        required=True, help="the folder that complete delivery folders are moved into"
    ),
    "--data-dir": dict(required=True, help="the folder of Parquet tables"),
    "--source-root": dict(required=True, help="where the hourly files are"),
    "--blocklist": dict(required=True, help="the text file of blocked pages"),
    "--out": dict(required=True, help="the output folder"),
    "--save": dict(
        help="write the result to this new Parquet folder instead of showing its start"
    ),
    "--time": dict(
        type=_TIME_ARG_TYPE,
        help="any time in the period (default: 24 hours before --now)",
    ),
    "--now": dict(
        type=_TIME_ARG_TYPE,
        help="the clock of a run without --time (default: the time in UTC)",
    ),
    "--range": dict(
        nargs=2,
        type=_TIME_ARG_TYPE,
        metavar=("START", "END"),
        help="END is not included",
    ),
    "--grain": dict(choices=[grain.value for grain in Grain], default=Grain.HOUR.value),
    "--top-rank": dict(
        type=_make_argument_type(settings.parse_top_rank),
        default=settings.DEFAULT_TOP_RANK,
        help="the highest rank kept (default: %(default)s)",
    ),
    "--assume-top-rank": dict(
        type=_make_argument_type(settings.parse_top_rank),
        help="the top rank, with ties, of reports that record none (default: leave them alone)",
    ),
    "--in-place": dict(
        action="store_true", help="rename no folder, as object stores need"
    ),
    "--ties": dict(
        choices=list(TIE_RULES), default="keep", help="default: %(default)s"
    ),
    "--force": dict(action="store_true", help="redo finished periods"),
    "--allow-incomplete": dict(
        action="store_true", help="publish partial days, provisionally"
    ),
    "--literal-quotes": dict(
        action="store_true", help="read quotes as ordinary characters"
    ),
    "--compression": dict(choices=["gzip", "none"], default="gzip"),
    "--every": dict(help='keep watching at an interval such as "1 minute"'),
    "--files-per-batch": dict(type=int, default=240),
    "--conf": dict(
        type=_property,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark property",
    ),
}


def _publisher(spark: SparkSession, options: Options) -> Publisher:
    return Publisher(
        spark,
        options.blocklist,
        options.out,
        grain=options.grain,
        k=options.top_rank,
        force=options.force,
        ties=options.ties,
        allow_incomplete=options.allow_incomplete,
        literal_quotes=options.literal_quotes,
        compression=options.compression,
        in_place=options.in_place,
    )


def _resolve_hours(spark: SparkSession, options: Options) -> list[datetime]:
    """All hours that have a file, or those of the range, none of which may lack one."""
    landing = open_landing(spark, options.source_root)
    if not options.range:
        return landing.hours()
    wanted = Grain.HOUR.periods(*options.range)
    if missing := set(wanted).difference(landing.hours(wanted)):
        raise MissingInput(missing)
    return wanted


def _read_counts(spark: SparkSession, options: Options) -> DataFrame:
    landing = open_landing(spark, options.source_root, options.literal_quotes)
    return landing.read(_resolve_hours(spark, options))


def _read_archive(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(schemas.DELIVERED_COUNTS_SCHEMA).parquet(options.counts)


def _blocklist(spark: SparkSession, options: Options) -> DataFrame:
    return read_blocklist(spark, options.blocklist, options.literal_quotes)


def _report_summary(summary: RunSummary) -> None:
    """Print what was done as JSON, then fail if a period was held back, so that a timer retries."""
    done = {"written": len(summary.written), "skipped": len(summary.skipped)}
    print(
        json.dumps({**done, "missing_hours": format_hour_ranges(summary.missing_hours)})
    )
    if summary.held_back:
        raise MissingInput(summary.missing_hours)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=40)
