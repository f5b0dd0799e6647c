"""Read blocklists: headerless text with one ``domain_code page_title`` pair per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade import schemas
from hitparade.functions import lines
from hitparade.sources import web


def read_blocklist(
    spark: SparkSession, source: str | DataFrame, literal_quotes: bool = False
) -> DataFrame:
    """Read a blocklist from a text file, directory or URL. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if web.is_http_url(source):
        return parse_blocklist(web.download_lines(spark, "", [source]), literal_quotes)
    return parse_blocklist(
        spark.read.schema(schemas.LINES_SCHEMA).text(str(source)), literal_quotes
    )


def parse_blocklist(lines_df: DataFrame, literal_quotes: bool = False) -> DataFrame:
    """Parse each non-blank ``line_text`` into a domain and title, keeping duplicates."""
    line = F.col("line_text")
    return (
        lines_df.filter(~lines.is_blank(line))
        .select(lines.split_fields(line, literal_quotes).alias("fields"))
        .select(*lines.page_columns("fields"))
    )
