"""Aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value_col: str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    return F.zeroifnull(
        F.sum(value_col if where is None else F.when(where, F.col(value_col)))
    )


def sums_by_slot(value_col: str, slot_col: str, num_slots: int) -> Column:
    """Sum ``value_col`` into an array indexed by the zero-based ``slot_col``, with 0 for empty slots.

    The fixed-width buffer lets partial aggregation reduce data before the shuffle, unlike ``collect_list``.
    """
    sum_exprs = (
        f"coalesce(sum(if(`{slot_col}` = {index}, `{value_col}`, 0)), 0)"
        for index in range(num_slots)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")
