"""Per-group ranking by descending value, nulls last, with three ways of handling ties.

A window over a group's rows sorts the whole group in one task, and an early limit does not help
when most rows tie. Instead, the window runs over the group's *levels* (its distinct values with
their row counts) and the ranks are joined back. Levels are aggregated map-side and remain few:
whole numbers that sum to ``n`` take at most ``sqrt(2n)`` distinct positive values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitparade.operators.joins import join_null_safe, key_hash

BROADCAST_LEVELS = 2_000_000

# Each level tracks the salts of its rows in a bitmap of this many 64-bit words.
_SALT_WORDS = 4
_NUM_SALTS = 64 * _SALT_WORDS
_MAX_GROUP_LIMIT_K = 100
_MAX_WINDOW_K = 100_000
# A threshold with its group keys takes about as much broadcast space as this many keyless levels.
_LEVELS_PER_THRESHOLD = 8
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def cumulative_desc_window(
    group_cols: Sequence[str], value: str = "count_views"
) -> WindowSpec:
    """Return a cumulative window from a group's highest value to the current row."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_last(value))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def aggregate_value_levels(
    rows: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    value: str = "count_views",
) -> DataFrame:
    """Aggregate to one row per group and distinct value, including any ``extra_aggs``.

    ``tied`` is the number of rows with the value, ``level_rank`` is their rank with gaps and
    ``level_number`` is their dense rank.
    """
    levels = rows.groupBy(*group_cols, value).agg(
        F.count("*").alias("tied"), *extra_aggs
    )
    window = cumulative_desc_window(group_cols, value)
    return levels.withColumns(
        {
            "level_rank": F.sum("tied").over(window) - F.col("tied") + 1,
            "level_number": F.row_number().over(window),
        }
    )


def rank_in_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str = "count_views",
    name: str = "domain_rank",
) -> DataFrame:
    """Rank every row within its group. Ties share a rank and leave a gap: 1, 2, 2, 4."""
    return _rank_by_salted_join(rows, group_cols, value, name, "level_rank", None)


def top_k_with_ties(
    rows: DataFrame,
    group_cols: Sequence[str],
    k: int | Column,
    value: str = "count_views",
    name: str = "domain_rank",
    largest_k: int | None = None,
) -> DataFrame:
    """Keep ranks up to ``k``, including all ties at the cutoff, even if that is the whole group.

    ``k`` may be one of the group columns, giving each group its own cutoff. Passing its maximum
    as ``largest_k`` allows rows to be filtered before the shuffle.
    """
    max_rank = largest_k if isinstance(k, Column) else k
    if max_rank is None or not 0 < max_rank <= _MAX_WINDOW_K:
        return _rank_by_salted_join(rows, group_cols, value, name, "level_rank", k)
    return _top_k_by_threshold(rows, group_cols, value, name, k)


def top_k_dense(
    rows: DataFrame,
    group_cols: Sequence[str],
    k: int,
    value: str = "count_views",
    name: str = "domain_rank",
) -> DataFrame:
    """Keep rows with one of their group's ``k`` highest distinct values (dense rank: 1, 2, 2, 3)."""
    if isinstance(k, Column) or not 0 < k <= _MAX_GROUP_LIMIT_K:
        return _rank_by_salted_join(rows, group_cols, value, name, "level_number", k)
    return _top_k_by_broadcast_levels(rows, group_cols, value, name, k)


def top_k_exact(
    rows: DataFrame,
    group_cols: Sequence[str],
    k: int,
    value: str = "count_views",
    name: str = "domain_rank",
    tie_break: Sequence[str] = ("page_title",),
) -> DataFrame:
    """Keep at most ``k`` rows per group, breaking ties by ascending ``tie_break``, nulls last.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle. If ``k``
    is too large for that optimization, the limit is first applied to salted subgroups.
    """
    order_by = [F.desc_nulls_last(value), *map(F.asc_nulls_last, tie_break)]

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).filter(F.col(name) <= k)

    if k > int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        rows = take_top_k(rows, *group_cols, _deterministic_salt(rows)).drop(name)
    return take_top_k(rows, *group_cols)


def _top_k_by_threshold(
    rows: DataFrame, group_cols: Sequence[str], value: str, name: str, k: int | Column
) -> DataFrame:
    """Filter rows before the shuffle by broadcasting each group's threshold, its ``k``-th value.

    Rows at the threshold share its rank and are salted to handle any number of ties. Fewer than
    ``k`` rows exceed it, so a window ranks those. The broadcast covers as many of the largest groups
    as ``BROADCAST_LEVELS`` allows. The remaining groups are smaller and are ranked by the window.
    """
    # The salt makes both join sides read all columns, so Spark reuses the upstream shuffle.
    salt = _deterministic_salt(rows)
    rank = F.col("level_rank")
    threshold = F.col("top_ranks.floor")
    cutoff = F.struct(F.col(value).alias("floor"), rank.cast("int").alias("last"))
    thresholds = (
        aggregate_value_levels(rows, group_cols, F.min(salt).alias("salt"), value=value)
        .withColumn("size", F.sum("tied").over(Window.partitionBy(*group_cols)))
        .filter((rank <= k) & (rank + F.col("tied") > k))
        .orderBy(F.desc("size"), "salt", *group_cols)
        .limit(BROADCAST_LEVELS // _LEVELS_PER_THRESHOLD)
        .select(*group_cols, cutoff.alias("top_ranks"))
    )
    window = Window.partitionBy(*group_cols, F.when(F.col(name).isNotNull(), salt))
    return (
        join_null_safe(rows, F.broadcast(thresholds), group_cols, "left")
        .filter(
            F.col("top_ranks").isNull()
            | threshold.isNull()
            | (F.col(value) >= threshold)
        )
        .withColumn(
            name, F.when(threshold.eqNullSafe(F.col(value)), F.col("top_ranks.last"))
        )
        .drop("top_ranks")
        .withColumn(
            name,
            F.coalesce(name, F.rank().over(window.orderBy(F.desc_nulls_last(value)))),
        )
        .filter(F.col(name) <= k)
    )


def _top_k_by_broadcast_levels(
    rows: DataFrame, group_cols: Sequence[str], value: str, name: str, k: int
) -> DataFrame:
    """Filter rows before the shuffle by broadcasting each group's top ``k`` levels.

    The broadcast covers as many of the largest groups as ``BROADCAST_LEVELS`` allows. That is
    thousands of groups, so the rest are small enough for a window. Only those remaining groups and
    the output rows are shuffled, the latter with a salt. A large ``k`` is not selective enough for
    this strategy.
    """
    # The salt makes both join sides read all columns, so Spark reuses the upstream shuffle.
    salt = _deterministic_salt(rows)
    rank = F.col("level_number")
    has_value = F.col(value).isNotNull()
    top_levels = (
        aggregate_value_levels(rows, group_cols, F.min(salt).alias("salt"), value=value)
        .withColumn("size", F.sum("tied").over(Window.partitionBy(*group_cols)))
        .filter((rank <= k) & (F.col("size") > k))
        .groupBy(*group_cols, "size")
        .agg(
            F.collect_list(F.when(has_value, F.struct(value, rank))).alias("top_ranks"),
            F.max(F.when(~has_value, rank)).alias("null_rank"),
            F.min("salt").alias("salt"),
        )
        .orderBy(F.desc("size"), "salt", *group_cols)
        .limit(BROADCAST_LEVELS // k)
        .select(
            *group_cols, F.map_from_entries("top_ranks").alias("top_ranks"), "null_rank"
        )
    )
    broadcast_rank = F.when(has_value, F.try_element_at("top_ranks", value)).otherwise(
        F.col("null_rank")
    )
    window = Window.partitionBy(*group_cols, F.when(F.col(name).isNotNull(), salt))
    window_rank = F.dense_rank().over(window.orderBy(F.desc_nulls_last(value)))
    return (
        join_null_safe(rows, F.broadcast(top_levels), group_cols, "left")
        .withColumn(name, broadcast_rank)
        .filter(F.col(name).isNotNull() | F.col("top_ranks").isNull())
        .drop("top_ranks", "null_rank")
        .withColumn(name, F.coalesce(name, window_rank))
        .filter(F.col(name) <= k)
    )


def _rank_by_salted_join(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    name: str,
    rank_col: str,
    k: int | Column | None,
) -> DataFrame:
    """Join each row to its level's rank.

    One level can hold most of a group, so the join is salted. A level is replicated only for the
    salts present in its rows, so the replicated side has no more rows than the output.

    The rows are shuffled for the join first, and the levels are aggregated from that same shuffle.
    Because the salt depends on every column, Spark reuses the exchange and computes ``rows`` once.
    """
    salt = _deterministic_salt(rows)
    salted = rows.repartition(key_hash(*group_cols, value, salt)).withColumn(
        "salt", salt
    )
    bitmap_words = (
        f"bit_or(if(salt DIV 64 = {n}, 1L << salt % 64, 0))" for n in range(_SALT_WORDS)
    )
    levels = aggregate_value_levels(
        salted,
        group_cols,
        F.expr(f"array({', '.join(bitmap_words)}) AS salts"),
        value=value,
    )
    if k is not None:
        levels = levels.filter(F.col(rank_col) <= k)
    ranks = (
        levels.selectExpr("*", "posexplode(salts) AS (word, bits)")
        .filter("bits != 0")
        .withColumn("salt", F.expr("explode(sequence(word * 64, word * 64 + 63))"))
        .filter("getbit(bits, salt % 64) = 1")
        .select(*group_cols, value, "salt", F.col(rank_col).cast("int").alias(name))
    )
    return join_null_safe(salted, ranks, [*group_cols, value, "salt"]).drop("salt")


def _deterministic_salt(rows: DataFrame) -> Column:
    """Hash all columns into a salt, so that task retries send each row to the same partition."""
    return F.pmod(F.xxhash64(*rows.columns), F.lit(_NUM_SALTS)).cast("int")
