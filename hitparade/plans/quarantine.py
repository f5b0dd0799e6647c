"""Validate raw lines, parsing valid ones into typed rows and quarantining the rest with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions import lines
from hitparade.schemas import COUNT_FIELDS
from hitparade.sources.landing import select_hourly_files
from hitparade.storage import StorageDirectory

_FIRST_ERROR_SQL = """
    CASE WHEN hour_ts IS NULL THEN 'stray_file'
         WHEN size(fields) < 4 THEN 'too_few_fields'
         WHEN size(fields) > 4 THEN 'too_many_fields'
         WHEN domain_code IS NULL OR page_title IS NULL THEN 'empty_key'
         WHEN count_views IS NULL OR total_response_size IS NULL THEN 'bad_number'
         WHEN count_views < 0 OR total_response_size < 0 THEN 'negative_number' END
"""


def validate_lines(file_lines: DataFrame, literal_quotes: bool = False) -> DataFrame:
    """Return each non-blank line with its hour, typed fields and first validation error, if any."""
    line = F.col("line_text")
    hourly_files = select_hourly_files(file_lines)
    return (
        file_lines.filter(~lines.is_blank(line))
        .join(F.broadcast(hourly_files), "file_path", "left")
        .withColumn("fields", lines.split_fields(line, literal_quotes))
        .select("*", *lines.count_columns("fields"))
        .withColumn("reason", F.expr(_FIRST_ERROR_SQL))
        .drop("fields")
    )


def quarantine_bad_lines(
    file_lines: DataFrame, root: str, literal_quotes: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted rows and the quarantined lines under ``root``, and return both.

    Overwrites the ``verdict=accepted`` and ``verdict=quarantined`` partitions in a single pass
    without a shuffle.
    """
    is_valid = F.col("reason").isNull()
    accepted_cols = ("hour_ts", *COUNT_FIELDS)
    quarantined_cols = ("file_path", "line_text", "reason")
    validated = validate_lines(file_lines, literal_quotes).select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in accepted_cols),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in quarantined_cols),
        F.when(is_valid, "accepted").otherwise("quarantined").alias("verdict"),
    )
    StorageDirectory(file_lines.sparkSession, root).require_only(
        "verdict=accepted", "verdict=quarantined"
    )
    writer = validated.write.option("partitionOverwriteMode", "static").partitionBy(
        "verdict"
    )
    writer.parquet(root, mode="overwrite")
    stored = file_lines.sparkSession.read.schema(validated.schema).parquet(root)
    return (
        stored.filter("verdict = 'accepted'").select(*accepted_cols),
        stored.filter("verdict = 'quarantined'").select(*quarantined_cols),
    )
