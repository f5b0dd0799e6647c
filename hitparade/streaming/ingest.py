"""Exactly-once ingestion of streamed counts into the data lake."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.clock import view_date
from hitparade.operators.calendar import list_distinct_hours, in_hours
from hitparade.operators.pages import aggregate_range_partitioned, deduplicate_counts
from hitparade.schemas import DELIVERED_COUNTS_SCHEMA, RECORD_KEYS
from hitparade.sinks.tables import PartitionedTable
from hitparade.streaming.job import StreamJob


class DropReplays(StreamJob):
    """Stores each record with its first ``arrived_at`` and drops duplicates, however late.

    Batches are deduplicated against the stored rows, so the job needs no other state. A replayed
    batch appends only missing records, even if the checkpoint was lost.

    Each write goes to new ``write_id`` partitions. A plain append would also commit completed task
    output that a killed write left in the table's ``_temporary`` directory, creating duplicates.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{DELIVERED_COUNTS_SCHEMA}, view_date DATE, write_id STRING"
        partition_cols = ["view_date", "write_id"]
        self._records = PartitionedTable(
            spark, f"{root}/records", schema, partition_cols
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hours = list_distinct_hours(batch_df)
        existing_df = in_hours(
            self._records.read((hour.date(),) for hour in hours), hours
        )
        existing_keys_df = existing_df.select(
            *RECORD_KEYS, F.lit(True).alias("is_stored")
        )
        combined_df = batch_df.unionByName(existing_keys_df, allowMissingColumns=True)
        is_stored = F.bool_or("is_stored").alias("is_stored")
        deduplicated_df = aggregate_range_partitioned(
            combined_df, "hour_ts", lambda df: deduplicate_counts(df, is_stored)
        )
        new_records_df = deduplicated_df.filter("is_stored IS NULL")
        partition_exprs = {
            "view_date": view_date(),
            "write_id": F.lit(uuid.uuid4().hex),
        }
        self._records.replace(
            new_records_df.withColumns(partition_exprs), in_ranges=True
        )

    def result(self) -> DataFrame:
        return self._records.read().select(*RECORD_KEYS, "arrived_at")
