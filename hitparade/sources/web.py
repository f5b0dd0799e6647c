"""Read count files and blocklists directly from a web server.

Each file is streamed by the task that parses it, so downloads run in parallel, nothing is staged
on a single machine, and Spark's task retries handle failed requests.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hitparade import layout, schemas
from hitparade.functions.paths import file_hour
from hitparade.settings import InvalidSetting
from hitparade.sources.archived import ArchivedLanding
from hitparade.sources.landing import Landing, repartition_by_position, parse_counts

TIMEOUT_SECONDS = 60
LINES_PER_BATCH = 50_000


def is_http_url(location: str) -> bool:
    return str(location).lower().startswith(("http://", "https://"))


def open_landing(
    spark: SparkSession, source_root: str | DataFrame, literal_quotes: bool = False
) -> Landing | WebLanding | ArchivedLanding:
    """Return an hourly file reader for a directory, URL or DataFrame of archived lines."""
    if isinstance(source_root, DataFrame):
        return ArchivedLanding(source_root, literal_quotes)
    landing_cls = WebLanding if is_http_url(source_root) else Landing
    return landing_cls(spark, source_root, literal_quotes)


class WebLanding:
    """Reader for hourly files under a URL, providing ``hours`` and ``read`` like ``Landing``.

    Concurrent requests are capped at ``connections`` because public servers throttle clients.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        literal_quotes: bool = False,
        connections: int = 3,
    ):
        self.spark = spark
        self.base_url = base_url.rstrip("/") + "/"
        self.literal_quotes = literal_quotes
        self.connections = connections

    def hours(
        self, candidate_hours: Iterable[datetime] | None = None
    ) -> list[datetime]:
        """Return the ``candidate_hours`` on the server. Any error except "not found" is raised."""
        if candidate_hours is None:
            raise InvalidSetting(
                "a web address cannot be listed, so it needs a time or a range"
            )
        base_url = self.base_url

        def file_exists(name: str) -> bool:
            try:
                urlopen(
                    Request(base_url + name, method="HEAD"), timeout=TIMEOUT_SECONDS
                ).close()
            except URLError as error:
                not_found = isinstance(error, HTTPError) and error.code == 404
                if not_found or isinstance(error.reason, FileNotFoundError):
                    return False
                raise
            return True

        def filter_existing_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(
                    [file_exists(name) for name in batch["file_path"].to_pylist()]
                )

        files_df = _create_file_names_df(
            self.spark, map(layout.source_name, candidate_hours), self.connections
        )
        existing_files = files_df.mapInArrow(
            filter_existing_files, files_df.schema
        ).collect()
        return sorted(layout.source_hour(row.file_path) for row in existing_files)

    def arrived_at(self, hour: datetime) -> datetime:
        """Return the current UTC time, since a remote file's arrival time is its download time."""
        return datetime.now(timezone.utc).replace(tzinfo=None)

    def read(self, hours: Iterable[datetime]) -> DataFrame:
        """Read the counts for ``hours``. A missing file fails the Spark job that reads it."""
        file_names = map(layout.source_name, hours)
        lines_df = download_lines(
            self.spark, self.base_url, file_names, self.connections
        )
        repartitioned_df = repartition_by_position(
            lines_df.select(file_hour("file_path"), "line_text")
        )
        return parse_counts(repartitioned_df, self.literal_quotes)


def download_lines(
    spark: SparkSession, prefix: str, file_names: Iterable[str], connections: int = 1
) -> DataFrame:
    """Download the files at ``prefix + name`` as rows of ``file_path`` and ``line_text``.

    Files are decoded as UTF-8 and may be plain text or ``.gz``.
    """

    def iter_lines(name: str) -> Iterator[str]:
        with urlopen(prefix + name, timeout=TIMEOUT_SECONDS) as response:
            body = gzip.GzipFile(fileobj=response) if name.endswith(".gz") else response
            for line in io.TextIOWrapper(body, encoding="utf-8-sig", errors="replace"):
                yield line.removesuffix("\n")
            if getattr(response, "length", None):
                raise EOFError(f"the download of {prefix + name} broke off")

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            lines = iter_lines(name)
            while chunk := list(islice(lines, LINES_PER_BATCH)):
                file_paths = pa.repeat(name, len(chunk))
                yield pa.record_batch({"file_path": file_paths, "line_text": chunk})

    return _create_file_names_df(spark, file_names, connections).mapInArrow(
        download, schemas.FILE_LINES_SCHEMA
    )


def _create_file_names_df(
    spark: SparkSession, file_names: Iterable[str], num_partitions: int
) -> DataFrame:
    table = pa.table({"file_path": pa.array(list(file_names), pa.string())})
    return spark.createDataFrame(table).repartition(num_partitions)
