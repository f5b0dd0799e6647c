"""CSV exports not tied to a period. They overwrite previous exports but never unrelated files."""

from pyspark.sql import DataFrame

from hitparade import csv_dialect
from hitparade.operators.numbering import add_global_row_number
from hitparade.sinks.reports import report_sort_order
from hitparade.storage import StorageDirectory


def export_single_file(
    ranking: DataFrame, path: str, compression: str = "none"
) -> DataFrame:
    """Overwrite ``path`` with a single sorted CSV file with a header and return the written rows.

    A single task writes the file, so use this only for rankings already limited to the top k.
    """
    return _write_and_read_csv(
        ranking.repartition(1).sortWithinPartitions(*report_sort_order()),
        path,
        compression,
    )


def export_sorted_files(
    totals: DataFrame, path: str, compression: str = "gzip"
) -> DataFrame:
    """Overwrite ``path`` with CSV files globally sorted in filename order and return their rows.

    The first column, ``line_no``, is the global row number. The work is distributed across tasks,
    even within a single domain.
    """
    numbered_df = add_global_row_number(totals, *report_sort_order(), name="line_no")
    return _write_and_read_csv(numbered_df.orderBy("line_no"), path, compression)


def _write_and_read_csv(df: DataFrame, path: str, compression: str) -> DataFrame:
    StorageDirectory(df.sparkSession, path).require_only("part-*.csv", "part-*.csv.*")
    writer = df.write.mode("overwrite").options(**csv_dialect.WRITE_OPTIONS)
    writer.csv(path, compression=compression)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**csv_dialect.READ_OPTIONS)
        .csv(path)
    )
