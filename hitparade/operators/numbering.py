"""Global row numbering without shuffling to a single partition."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.storage import materialize


def add_global_row_number(df: DataFrame, *order_by: Column, name: str) -> DataFrame:
    """Add unique, consecutive row numbers starting at 1 in the given sort order.

    Each range-sorted partition is numbered locally, then offset by the row count of the preceding
    partitions. The sorted data is materialized so that both passes see the same partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "block": F.spark_partition_id(),
                "local_id": F.monotonically_increasing_id(),
            }
        ),
        "sorted-blocks",
    )
    partition_stats = sorted(
        sorted_df.groupBy("block").agg(F.min("local_id"), F.count("*")).collect()
    )
    start_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        "block": [partition_id for partition_id, _, _ in partition_stats],
        "shift": [
            start - min_id
            for (_, min_id, _), start in zip(partition_stats, start_numbers)
        ],
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(offsets), "block INT, shift BIGINT"
    )
    return sorted_df.join(F.broadcast(offsets_df), "block").select(
        (F.col("local_id") + F.col("shift")).alias(name), *df.columns
    )
