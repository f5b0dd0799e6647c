"""Approximate heavy hitters per group using fixed-size summaries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    item_col: str,
    weight_col: str,
    counters: int,
    buffer_rows: int = 500_000,
) -> DataFrame:
    """Estimate the sum of a positive ``weight_col`` for the heaviest items in each group.

    Every task keeps a Misra-Gries summary of ``counters`` items per group, and only the summaries
    are shuffled and merged (Agarwal et al., "Mergeable Summaries", 2012). Estimates never
    overcount, and undercount by at most the group's total weight divided by ``counters + 1``. The
    same bound applies to the weight of any omitted item. Keys must not be null.
    """

    def compact(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        """Sum per item, subtract each group's weight at rank ``counters + 1``, keep positives."""
        grouped = pa.Table.from_batches(batches).group_by(
            [group_col, item_col], use_threads=False
        )
        table = grouped.aggregate([(weight_col, "sum")]).rename_columns(
            {f"{weight_col}_sum": weight_col}
        )
        table = table.sort_by([(group_col, "ascending"), (weight_col, "descending")])
        group_ends = pc.run_end_encode(
            table[group_col].combine_chunks()
        ).run_ends.to_numpy()
        group_sizes = np.diff(group_ends, prepend=0)
        weights = table[weight_col].to_numpy()
        decrements = weights.take(group_ends - group_sizes + counters, mode="clip")
        weights = weights - np.where(group_sizes > counters, decrements, 0).repeat(
            group_sizes
        )
        table = pa.table(
            [table[group_col], table[item_col], weights], schema=batches[0].schema
        )
        return table.filter(weights > 0).to_batches()

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, pending_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            pending_rows += batch.num_rows
            if pending_rows >= buffer_rows:
                buffer, pending_rows = compact(buffer), 0
        yield from compact(buffer) if pending_rows else buffer

    weighted = df.select(group_col, item_col, weight_col)
    summaries = weighted.mapInArrow(summarize_partition, weighted.schema)
    return summaries.groupBy(group_col, item_col).agg(
        F.sum(weight_col).alias(weight_col)
    )
