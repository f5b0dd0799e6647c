"""Publish reports incrementally for one or more periods, skipping completed ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import settings
from hitparade.functions.clock import timestamp_literal, period_start
from hitparade.layout import Grain, format_hour_ranges
from hitparade.operators.calendar import (
    list_distinct_hours,
    in_hours,
    create_periods_df,
)
from hitparade.plans.top_pages import TIE_RULES, top_pages
from hitparade.sinks.reports import mark_finished, mark_provisional, write_reports
from hitparade.sources.blocklist import read_blocklist
from hitparade.sources.landing import MissingInput
from hitparade.sources.reports import (
    list_completed_periods,
    parse_success_markers,
    read_reports,
)
from hitparade.sources.web import open_landing

log = logging.getLogger(__name__)

Source = str | DataFrame
TimeLike = datetime | str

# Publish long ranges in six-week batches so that an interruption loses at most one batch.
HOURS_PER_JOB = 6 * 7 * 24


@dataclass(frozen=True)
class RunSummary:
    """The result of a run: period start times by outcome, and the hours with no input."""

    written: list[datetime]
    skipped: list[datetime]
    incomplete: list[datetime]
    missing_hours: list[datetime]

    @property
    def held_back(self) -> list[datetime]:
        """The incomplete periods for which no report was written."""
        return sorted(set(self.incomplete).difference(self.written))


class Publisher:
    """Publishes hourly or daily top-page reports under an output root.

    A period is completed once its directory has a success marker. Unless ``force`` is set, it is
    then skipped before any input is read, even if the blocklist or ``k`` has changed.

    A period with missing hours is not published. With ``allow_incomplete`` it gets a provisional
    report from the available hours, but no success marker, so a later run reprocesses it.

    ``in_place`` avoids directory renames, which object stores do not support. Single-period runs
    never rename directories.

    A source root is a directory, a URL or a DataFrame of raw file lines. ``blocklist`` is a path,
    a URL or a DataFrame of (domain, page) pairs. ``grain``, ``k``, ``force`` and all times may be
    strings; ``InvalidSetting`` is raised if they cannot be parsed.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocklist: str | DataFrame,
        out_root: str,
        *,
        grain: Grain | str = Grain.HOUR,
        k: int | str = settings.DEFAULT_TOP_RANK,
        force: bool | str = False,
        ties: str = "keep",
        allow_incomplete: bool = False,
        literal_quotes: bool = False,
        compression: str = "gzip",
        in_place: bool = False,
    ):
        if ties not in TIE_RULES:
            raise settings.InvalidSetting(
                f"not a tie rule, one of {list(TIE_RULES)}: {ties!r}"
            )
        self.spark = spark
        self.blocklist = blocklist
        self.out_root = out_root
        self.grain = settings.parse_grain(grain)
        self.k = settings.parse_top_rank(k)
        self.force = settings.parse_flag(force)
        self.ties = ties
        self.allow_incomplete = allow_incomplete
        self.literal_quotes = literal_quotes
        self.compression = compression
        self.in_place = in_place

    def report(
        self,
        source_root: Source,
        time: TimeLike | None = None,
        now: TimeLike | None = None,
    ) -> RunSummary:
        """Publish the period containing ``time``.

        ``time`` defaults to 24 hours before ``now``, which defaults to the current UTC time.
        Raises ``MissingInput`` if missing hours prevent the report from being written.
        """
        target_time = (
            settings.get_scheduled_target_time(now)
            if time is None
            else settings.parse_time(time)
        )
        summary = self._publish_files(source_root, [self.grain.start_of(target_time)])
        if summary.held_back:
            raise MissingInput(summary.missing_hours)
        return summary

    def make_up_runs(
        self, source_root: Source, run_times: Iterable[TimeLike]
    ) -> RunSummary:
        """Publish, in one run, the period ``report`` would default to at each of ``run_times``."""
        periods = [
            self.grain.start_of(settings.get_scheduled_target_time(now))
            for now in run_times
        ]
        return self._publish_files(source_root, periods)

    def backfill(
        self, source_root: Source, start: TimeLike, end: TimeLike
    ) -> RunSummary:
        """Publish every period in ``[start, end)``. A missing file does not block other periods."""
        periods = self.grain.periods(
            settings.parse_time(start), settings.parse_time(end)
        )
        return self._publish_files(source_root, periods)

    def catch_up(
        self, source_root: Source, listing: DataFrame | None = None
    ) -> RunSummary:
        """Publish every period that has a source file, e.g. to resume an interrupted backfill.

        ``listing`` is an inventory of the output root, such as an object store inventory export.
        Periods with a success marker in it are treated as completed without a storage request.
        """
        periods = set(
            map(self.grain.start_of, open_landing(self.spark, source_root).hours())
        )
        known_completed = (
            [] if listing is None else self._listed_as_finished(periods, listing)
        )
        return self._publish_files(source_root, periods, known_completed)

    def backfill_archive(
        self, counts: DataFrame, time_range: Sequence[TimeLike] | None = None
    ) -> RunSummary:
        """Publish every period in a typed table, or only those in ``time_range`` (start, end).

        An hour is available if it has any rows. With ``time_range``, only pending periods are read.
        """
        read_hours = partial(in_hours, counts)
        if time_range:
            periods = self.grain.periods(*map(settings.parse_time, time_range))
            return self.publish(
                periods, lambda h: list_distinct_hours(read_hours(h)), read_hours
            )
        hours = list_distinct_hours(counts)
        return self.publish(
            self.grain.periods_spanning(hours), lambda _: hours, read_hours
        )

    def publish(
        self,
        periods: Iterable[datetime],
        find_hours: Callable[[list[datetime]], Iterable[datetime]],
        read_hours: Callable[[list[datetime]], DataFrame],
        known_completed: Iterable[datetime] = (),
    ) -> RunSummary:
        """Publish ``periods`` from any source of counts.

        ``find_hours`` returns which of the given hours are available, and ``read_hours`` reads them.
        """
        periods = set(periods)
        skipped = self._to_skip(periods, set(known_completed))
        pending = sorted(periods - skipped)
        required_hours = self._hours_of(pending)
        available_hours = set(find_hours(required_hours)).intersection(required_hours)
        missing_hours = [hour for hour in required_hours if hour not in available_hours]
        incomplete = {self.grain.start_of(hour) for hour in missing_hours}
        with_input = {self.grain.start_of(hour) for hour in available_hours}
        to_write = sorted(
            with_input if self.allow_incomplete else with_input - incomplete
        )
        if missing_hours:
            log.warning("no input for %s", format_hour_ranges(missing_hours))

        batch_size = HOURS_PER_JOB // self.grain.hour_count
        for offset in range(0, len(to_write), batch_size):
            batch = to_write[offset : offset + batch_size]
            self._write(
                read_hours([h for h in self._hours_of(batch) if h in available_hours]),
                batch,
            )
            marker_args = (self.spark, self.out_root, self.grain)
            cutoff = settings.Cut(self.k, self.ties)
            mark_provisional(
                *marker_args, dict.fromkeys(incomplete.intersection(batch), cutoff)
            )
            mark_finished(*marker_args, dict.fromkeys(set(batch) - incomplete, cutoff))
        log.info(
            "wrote %d reports and skipped %d finished ones", len(to_write), len(skipped)
        )
        return RunSummary(to_write, sorted(skipped), sorted(incomplete), missing_hours)

    def read(self, periods: Iterable[datetime] | None = None) -> DataFrame:
        """Read the stored reports for ``periods`` (default: all completed periods)."""
        return read_reports(self.spark, self.out_root, self.grain, periods)

    def _publish_files(
        self,
        source: Source,
        periods: Iterable[datetime],
        known_completed: Iterable[datetime] = (),
    ) -> RunSummary:
        landing = open_landing(self.spark, source, self.literal_quotes)
        return self.publish(periods, landing.hours, landing.read, known_completed)

    def _hours_of(self, periods: list[datetime]) -> list[datetime]:
        return [hour for period in periods for hour in self.grain.hours_of(period)]

    def _to_skip(
        self, periods: set[datetime], completed: set[datetime]
    ) -> set[datetime]:
        if self.force:
            return set()
        return completed.union(
            list_completed_periods(
                self.spark, self.out_root, self.grain, periods - completed
            )
        )

    def _listed_as_finished(
        self, periods: set[datetime], listing: DataFrame
    ) -> list[datetime]:
        markers = parse_success_markers(listing).filter(
            F.col("grain") == self.grain.value
        )
        completed = create_periods_df(self.spark, periods).join(
            markers, "period_start", "left_semi"
        )
        return [row.period_start for row in completed.collect()]

    def _write(self, counts: DataFrame, periods: list[datetime]) -> None:
        blocklist = read_blocklist(self.spark, self.blocklist, self.literal_quotes)
        rank_pages = partial(top_pages, counts, blocklist, k=self.k, ties=self.ties)
        if len(periods) == 1:
            # Fast path for a typical scheduled run: avoid computing and carrying a period per row.
            ranking = rank_pages().withColumn(
                "period_start", timestamp_literal(periods[0])
            )
        else:
            ranking = rank_pages(period_start(self.grain))
        write_reports(
            ranking, self.out_root, self.grain, periods, self.compression, self.in_place
        )
