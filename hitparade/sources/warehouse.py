"""Read the Parquet tables that hold a deployment's counts, blocklists, listings and runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hitparade import schemas


@dataclass(frozen=True)
class Warehouse:
    """Reader for tables at ``<root>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    root: str

    @property
    def view_counts(self) -> DataFrame:
        """The typed archive of view counts per page and hour, with arrival timestamps."""
        return self._table("view_counts", schemas.DELIVERED_COUNTS_SCHEMA)

    @property
    def dump_lines(self) -> DataFrame:
        """The raw text files from the landing directory, one row per line."""
        return self._table("dump_lines", schemas.FILE_LINES_SCHEMA)

    @property
    def blocklist(self) -> DataFrame:
        """The current blocklist of pages excluded from reports."""
        return self._table("blocklist", schemas.BLOCKLIST_SCHEMA)

    @property
    def blocklist_lines(self) -> DataFrame:
        """The next version of the blocklist, as raw text lines."""
        return self._table("blocklist_lines", schemas.LINES_SCHEMA)

    @property
    def report_objects(self) -> DataFrame:
        """A listing of the objects under an output root."""
        return self._table("report_objects", schemas.OBJECT_LISTING_SCHEMA)

    @property
    def run_requests(self) -> DataFrame:
        """Scheduled, retried and manual run requests."""
        return self._table("run_requests", schemas.RUN_REQUESTS_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")
