"""Shared streaming components: a checkpointed base job, a delivery source and archive replay."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitparade import schemas
from hitparade.operators.calendar import arrival_batch_id
from hitparade.storage import StorageDirectory, new_scratch_path


class StreamJob(ABC):
    """Base class for micro-batch jobs that store their checkpoint and tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, including after a partial run."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        It runs at ``trigger_interval`` (e.g. ``"1 minute"``) if given, otherwise until caught up.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            )
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()


def read_delivery_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read deliveries of typed counts as a stream.

    Each delivery is a directory of Parquet files, moved into ``input_dir`` once fully written.
    """
    reader = spark.readStream.schema(schemas.DELIVERED_COUNTS_SCHEMA).option(
        "maxFileAge", "36500d"
    )
    return reader.parquet(f"{input_dir}/*")


def replay_archive(job: StreamJob, counts_df: DataFrame, batches: int = 2) -> DataFrame:
    """Replay archived counts through a new job in arrival order and return the job's result.

    The job is stopped after each batch and restarted from its checkpoint for the next.
    """
    scratch_dir = StorageDirectory(job.spark, new_scratch_path(job.spark, "replay"))
    batch_id_col = arrival_batch_id(counts_df, batches)
    for batch_id in range(batches):
        batch_df = counts_df.filter(batch_id_col == batch_id)
        if not batch_df.isEmpty():
            batch_df.write.parquet(scratch_dir.path(f"waiting/{batch_id}"))
            scratch_dir.move_in(
                scratch_dir.path(f"waiting/{batch_id}"), f"inbox/{batch_id}"
            )
            job.catch_up(read_delivery_stream(job.spark, scratch_dir.path("inbox")))
    return job.result()
