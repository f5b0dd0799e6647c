"""Null-safe and skew-resistant joins."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
LOOKUP_SALTS = 16
ROWS_PER_SALT = 250_000

_ESTIMATED_BYTES_PER_FIELD = 32
_MAX_BLOOM_WORDS = 1 << 21


def key_hash(*keys: Column | str) -> Column:
    """Return the shuffle key of ``join_null_safe``. Inputs partitioned by it are not reshuffled."""
    return F.xxhash64(*keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the keys from ``left``.

    Spark would sort both sides by two expressions per null-safe key. This sorts them by a single
    hash, which is far cheaper, and compares keys only between rows with the same hash.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"the keys {list(keys)} need the same types on both sides")
    right_aliases = {key: f"right_{key}" for key in keys}
    same_hash = key_hash(*right_aliases) == key_hash(*right_aliases.values())
    # Combining these comparisons with AND would turn them back into sort keys.
    same_keys = F.least(
        F.lit(True), *(F.equal_null(*pair) for pair in right_aliases.items())
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), same_hash & same_keys, how
    )
    return joined.drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join potentially skewed data to a much smaller lookup table (inner, left, semi or anti).

    ``lookup`` is scanned first to estimate its size, so it should be cheap to read. Up to
    ``BROADCAST_BYTES`` it is broadcast. Otherwise it is replicated once per salt, and ``df`` is
    salted by partition ID, which also distributes exact duplicates.

    In a semi or anti join, rows ruled out by a Bloom filter skip the shuffle; the anti join reads
    ``df`` twice to achieve this.
    """
    join = join_null_safe if null_safe else type(df).join
    if fits_broadcast(lookup):
        return join(df, F.broadcast(lookup), list(keys), how)
    num_salts = max(
        LOOKUP_SALTS, math.isqrt(df.sparkSession.sparkContext.defaultParallelism)
    )
    replicated = lookup.withColumn(
        "task_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )

    def join_salted(left: DataFrame) -> DataFrame:
        salted = left.withColumn("task_salt", F.spark_partition_id() % num_salts)
        # Force a sort-merge join: Spark's estimate uses compressed size and ignores replication.
        return join(salted, replicated.hint("merge"), [*keys, "task_salt"], how).drop(
            "task_salt"
        )

    key_types_match = df.select(*keys).dtypes == lookup.select(*keys).dtypes
    if how not in ("left_semi", "left_anti") or not key_types_match:
        return join_salted(df)
    candidates, non_matches = split_by_bloom_filter(df, lookup, keys)
    joined = join_salted(candidates)
    return joined if how == "left_semi" else joined.unionByName(non_matches)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated in-memory size is at most ``BROADCAST_BYTES``.

    Nested values are estimated at eight times their JSON length.
    """
    string_sizes = [
        F.octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    nested_sizes = [
        8 * F.octet_length(F.to_json(name))
        for name, dtype in table.dtypes
        if "<" in dtype
    ]
    row_bytes = sum(
        map(F.zeroifnull, string_sizes + nested_sizes),
        F.lit(_ESTIMATED_BYTES_PER_FIELD * len(table.columns)),
    )
    return table.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def join_spread(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to a materialized, possibly large table with one row per key.

    The ``size`` column of ``groups`` holds each key's row count in ``df``. Hot keys are salted in
    proportion to that count, and no other keys are replicated.
    """
    num_salts = F.greatest(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(1))
    hot_keys = groups.filter(F.col(size) > ROWS_PER_SALT).select(
        *keys, num_salts.alias("key_salt")
    )
    if hot_keys.isEmpty():
        return df.join(groups, list(keys), how)
    salted = join_lookup(df, hot_keys, keys, "left").withColumn(
        "key_salt", F.zeroifnull(F.spark_partition_id() % F.col("key_salt"))
    )
    replicated = groups.withColumn(
        "key_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "key_salt"], how).drop("key_salt")


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup`` and rows that definitely do not.

    The filter is a broadcast table of at most ``_MAX_BLOOM_WORDS`` 64-bit words. Each key sets
    three bits in one word. With 20 million keys, the false positive rate is still below 10%.
    """
    digest = key_hash(*keys)
    word_index = F.pmod(digest, F.lit(_MAX_BLOOM_WORDS))
    bit_positions = (
        F.shiftrightunsigned(digest, shift).cast("int") for shift in (40, 46, 52)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("bloom_word"), "left"
    )
    may_match = F.col("bloom_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(predicate).drop(*bloom_filter.columns)
        for predicate in (may_match, ~may_match)
    )
