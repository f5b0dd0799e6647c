"""Arrow and NumPy helpers for vectorized text processing in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hitparade.storage import ship_library

SLICE_BYTES = 1 << 21

_BYTES_PER_ROW = 256
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_text_fields(
    df: DataFrame, text_col: str, func: Callable[[pa.Array], Iterable], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to each slice of texts.

    Only the text column is sent to Python workers, and no shuffle is needed.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_slice(texts):
        columns = [
            pa.array(column, field.type) for column, field in zip(func(texts), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def process_batch(texts):
        return pa.concat_arrays(
            [process_slice(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    result = F.arrow_udf(process_batch, result_type).asNondeterministic()(
        sanitize_text(text_col)
    )
    struct_col = result_type.names[0]
    output_cols = {name: F.col(struct_col)[name] for name in result_type.names}
    return df.withColumn(struct_col, result).withColumns(output_cols)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. An oversized element gets its own slice."""
    prefix_sums = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_size, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts up to ``SLICE_BYTES``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return bounded_slices(sizes + _BYTES_PER_ROW, SLICE_BYTES)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into smaller ones by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element in consecutive runs of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    output_offsets = offsets(sizes)
    return np.repeat(starts - output_offsets[:-1], sizes) + np.arange(
        output_offsets[-1]
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and each index where any column differs from the previous row."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded bijective hash (SplitMix64) to unsigned 64-bit integers."""
    mixed = values + np.uint64(int(_GOLDEN) * (seed + 1) % 2**64)
    for shift, multiplier in ((30, _MIX_A), (27, _MIX_B)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_uint64(hashes[:-step] * _GOLDEN + hashes[step:])
        current_width += step
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A flattened array of tokens from multiple texts, with the token count of each text."""

    flat: pa.Array
    sizes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace: space and the control characters from tab to carriage return."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_nonempty),
            np.diff(offsets(is_nonempty)[tokens.offsets]),
        )

    def hashes(self) -> np.ndarray:
        encoded = self.flat.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def string_bytes(strings: pa.StringArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated UTF-8 bytes of the strings."""
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings) or data_buffer is None:
        return np.empty(0, np.uint8)
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data_buffer, np.uint8)[byte_offsets[0] : byte_offsets[-1]]
