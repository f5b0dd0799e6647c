"""Corpus-wide line and paragraph deduplication that keeps the first occurrence of each.

A *unit* is a line or a paragraph, compared by its lowercased words. Since a duplicate passage can
also start mid-line, shingles of ``RUN_WORDS`` words are units too, sampled at content-defined
positions (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Each unit is hashed to a 64-bit
digest, and only digests and offsets are shuffled to find duplicates.

The selected shingles cover a duplicate passage except for a few words at its boundaries. A second
pass groups the passages that cross those boundaries, making the removed spans exact to the word.
All offsets are word offsets until the spans are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.batches import (
    TokenizedTexts,
    hash_strings,
    list_array,
    map_batches,
    offsets,
    run_ids,
    concat_ranges,
    sanitize_text,
    run_starts,
    hash_uint64,
    small_batches,
    string_bytes,
    window_hashes,
)
from hitparade.operators.joins import join_lookup
from hitparade.storage import materialize

RUN_WORDS = 32
UNITS_PER_TASK = 500_000

_LINE_FEEDS_BETWEEN = {"line": 1, "paragraph": 2}
_ORDER_COLUMNS = ["rank", "doc_id", "version", "start"]
_DOCUMENT_KEYS = ["doc_id", "version"]
_UNIT_SCHEMA = "rank BIGINT, doc_id BIGINT, version BIGINT, digest BIGINT, start INT, end INT, beaten BOOLEAN"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_EDGES_TYPE = "ARRAY<STRUCT<digest: BIGINT, nearest: BIGINT, farthest: BIGINT>>"


def deduplicate_text_units(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = 50,
    rank: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed`` spans and ``removed_chars``.

    Among equal units, the first is kept, ordered by the integer ``rank``, then id, then offset,
    with nulls last. Every line or paragraph with at least ``min_words`` words is a unit. Duplicate
    passages of ``passage_words`` words or more are removed in full wherever they start, and shorter
    ones of at least ``RUN_WORDS`` words may be removed; ``None`` disables passage deduplication.
    A unit is removed with its trailing whitespace. Spans are sorted, disjoint, end-exclusive ranges
    of code points in the original text.

    A null text stays null. Rows with the same id and text are one document and get the same result.
    Other columns are ignored.
    """
    if unit not in _LINE_FEEDS_BETWEEN or (passage_words or RUN_WORDS) < RUN_WORDS:
        raise ValueError(
            f"need 'line' or 'paragraph', and passages of {RUN_WORDS} words or more"
        )
    # The version distinguishes texts that share an id. Null ids can be very common, so they get
    # a 64-bit hash.
    texts = documents.select(
        (F.lit(0) if rank is None else rank).cast("long").alias("rank"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.nvl2(id_column, F.hash(text_column), F.xxhash64(text_column)).alias(
            "version"
        ),
        F.when(F.col(text_column).isNotNull(), sanitize_text(text_column)).alias(
            "text"
        ),
    )
    extract_batch = partial(
        _extract_batch_units,
        line_feeds=_LINE_FEEDS_BETWEEN[unit],
        min_words=min_words,
        width=passage_words,
    )
    units = _extract_units(texts.filter("text IS NOT NULL"), extract_batch)
    if passage_words:
        duplicates = _find_extended_duplicate_spans(texts, units, passage_words)
    else:
        duplicates = _find_duplicate_units(units)
    return map_batches(
        _join_on_document_keys(texts.drop("rank"), _collect_spans(duplicates)).select(
            "doc_id", "text", "spans"
        ),
        lambda batches: map(_remove_spans, small_batches(batches)),
        f"doc_id BIGINT, text STRING, removed {_SPANS_TYPE}",
    ).selectExpr(
        "*", "aggregate(removed, 0L, (n, s) -> n + s.end - s.start) AS removed_chars"
    )


def _extract_units(
    texts: DataFrame, extract_batch: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in small_batches(batches):
            buffer.append(extract_batch(batch))
            if sum(map(len, buffer)) > UNITS_PER_TASK:
                yield _flag_local_duplicates(buffer)
                buffer = []
        if buffer:
            yield _flag_local_duplicates(buffer)

    return map_batches(texts, extract_partition, _UNIT_SCHEMA)


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all units except the first occurrence of each digest."""
    # Each task has already flagged its local duplicates as "beaten". Salt those to avoid skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.col("beaten"), F.hash(*_ORDER_COLUMNS))
    )
    occurrence_rank = F.rank().over(
        digest_window.orderBy(*map(F.asc_nulls_last, _ORDER_COLUMNS))
    )
    return units.withColumn("place", occurrence_rank).filter("beaten OR place > 1")


def _collect_spans(duplicates: DataFrame, *extra_columns: str) -> DataFrame:
    span = F.struct("start", "end", *extra_columns)
    return duplicates.groupBy(*_DOCUMENT_KEYS).agg(F.collect_set(span).alias("spans"))


def _find_extended_duplicate_spans(
    texts: DataFrame, units: DataFrame, width: int
) -> DataFrame:
    """Return the spans of duplicate units and of duplicate ``width``-word passages extending them.

    Identical passages select the same shingle, so every copy of a passage contains an occurrence of
    that shingle. The join with the texts reuses the same shuffle as the final span removal.
    """
    units = materialize(units, "units")
    merged_spans = map_batches(
        _collect_spans(_find_duplicate_units(units), "digest"),
        lambda batches: (_find_edges(batch, width) for batch in batches),
        f"doc_id BIGINT, version BIGINT, spans {_SPANS_TYPE}, edges {_EDGES_TYPE}",
    )
    merged_spans = materialize(merged_spans, "cuts")
    edges_by_digest = merged_spans.select(F.inline("edges")).groupBy("digest")
    edges = edges_by_digest.agg(
        F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")
    )
    edges = materialize(edges, "edge-runs")
    candidate_starts = (
        join_lookup(
            join_lookup(units, edges, ["digest"], "left_semi"), edges, ["digest"]
        )
        .groupBy("rank", *_DOCUMENT_KEYS)
        .agg(
            F.expr(
                "collect_set((start - farthest AS low, start - nearest AS high)) AS starts"
            )
        )
    )
    candidate_starts = _join_on_document_keys(
        candidate_starts, merged_spans.drop("edges")
    )
    candidate_texts = _join_on_document_keys(
        texts.drop("rank"), candidate_starts, "inner"
    )
    passages = _extract_units(candidate_texts, partial(_extract_passages, width=width))
    passage_spans = _find_duplicate_units(
        passages.filter("start < end OR NOT beaten")
    ).filter("start < end")
    unit_spans = merged_spans.select(*_DOCUMENT_KEYS, F.inline("spans"))
    return unit_spans.union(passage_spans.select(*unit_spans.columns))


def _join_on_document_keys(
    left: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    right = right.withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
    join_condition = F.expr("doc_id <=> found_id AND version = found_version")
    return left.join(right.hint("merge"), join_condition, how).drop(
        "found_id", "found_version"
    )


class _HashedWords:
    """Hashes of a batch's lowercased words. ``text`` holds the row index of each word."""

    def __init__(self, batch: pa.RecordBatch):
        words = TokenizedTexts.split(batch["text"])
        encoded = words.flat.dictionary_encode()
        self.hashes = hash_strings(pc.utf8_lower(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        self.text = run_ids(words.sizes)
        self.bounds = offsets(words.sizes)
        self._documents = batch.select(_ORDER_COLUMNS[:3])

    def units(
        self, first_words: np.ndarray, sizes: np.ndarray, digests: np.ndarray
    ) -> pa.RecordBatch:
        """Build one row per unit from its first word index, word count and digest."""
        rows = self.text[first_words]
        documents = self._documents.take(rows)
        starts = first_words - self.bounds[rows]
        columns = [
            *documents.columns,
            digests.view(np.int64),
            *np.int32([starts, starts + sizes]),
        ]
        return pa.record_batch(
            columns, [*documents.column_names, "digest", "start", "end"]
        )


class _MergedSpans:
    """Each row's spans, merged and sorted, as parallel ``row``, ``start`` and ``end`` arrays."""

    def __init__(self, spans: pa.ListArray):
        rows, starts, ends = _flatten(spans, "start", "end")
        starts = np.sort((rows << 32) + starts)
        ends = np.sort((rows << 32) + ends)
        is_new_span = starts > np.append(-1, ends)[:-1]
        self._start_keys = starts[is_new_span]
        self._end_keys = ends[np.roll(is_new_span, -1)]
        self.row, self.start = np.divmod(self._start_keys, 1 << 32)
        self.end = self._end_keys % (1 << 32)

    def last_from(self, rows: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the batch's last span starting at or before each word, or -1."""
        return (
            np.searchsorted(self._start_keys, (rows << 32) + word_offsets, "right") - 1
        )

    def cover(
        self, rows: np.ndarray, word_offsets: np.ndarray, size: int
    ) -> np.ndarray:
        return (
            np.append(self._end_keys, -1)[self.last_from(rows, word_offsets)]
            >= (rows << 32) + word_offsets + size
        )


def _flatten(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten lists of structs into an array of row indices followed by one array per field."""
    rows = run_ids(lists.value_lengths().fill_null(0).to_numpy())
    elements = lists.flatten()
    return [rows, *(elements.field(name).to_numpy() for name in fields)]


def _nest(rows: np.ndarray, n_rows: int, **fields: np.ndarray) -> pa.ListArray:
    elements = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(elements, np.bincount(rows, minlength=n_rows))


def _extract_batch_units(
    batch: pa.RecordBatch, line_feeds: int, min_words: int, width: int | None
) -> pa.RecordBatch:
    """Extract lines or paragraphs, plus the minimizer shingles of ``width``-word passages."""
    words, (data, byte_offsets) = _HashedWords(batch), _word_bytes(batch["text"])
    words_after_newlines = np.searchsorted(
        byte_offsets, np.flatnonzero(data == ord("\n"))
    )
    newlines_before = np.bincount(words_after_newlines, minlength=len(byte_offsets))[
        : len(byte_offsets)
    ]
    first_words = run_starts(words.text, np.cumsum(newlines_before >= line_feeds))
    sizes = np.diff(first_words, append=len(byte_offsets))
    positions = (np.arange(len(byte_offsets)) - first_words.repeat(sizes)).astype(
        np.uint64
    )
    digests = np.add.reduceat(
        hash_uint64(words.hashes + hash_uint64(positions)), first_words
    )
    lines = words.units(
        *(column[sizes >= min_words] for column in (first_words, sizes, digests))
    )
    if not width:
        return lines
    first_words, digests = _select_minimizers(
        words.hashes, words.text, width - RUN_WORDS + 1
    )
    return pa.concat_batches(
        [lines, words.units(first_words, np.full_like(first_words, RUN_WORDS), digests)]
    )


def _find_edges(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Merge each document's spans and find the shingles whose passages could extend past them.

    Such passages start between ``nearest`` and ``farthest`` words before the shingle.
    """
    merged = _MergedSpans(batch["spans"])
    units = _flatten(batch["spans"], "start", "end", "digest")
    rows, starts, ends, digests = units
    span_indices = merged.last_from(rows, starts)
    max_lookback = np.minimum(starts, np.int64(width - RUN_WORDS))
    covered_before = starts - merged.start[span_indices]
    covered_after = merged.end[span_indices] - starts
    nearest = np.where(covered_after < width, 0, covered_before + 1)
    farthest = np.where(
        covered_before < max_lookback,
        max_lookback,
        np.minimum(max_lookback, width - covered_after - 1),
    )
    is_edge = (ends - starts == RUN_WORDS) & (nearest <= farthest)
    fields = {
        "digest": digests[is_edge],
        "nearest": nearest[is_edge],
        "farthest": farthest[is_edge],
    }
    spans = _nest(
        merged.row, len(batch), start=np.int32(merged.start), end=np.int32(merged.end)
    )
    result = batch.select(_DOCUMENT_KEYS).append_column("spans", spans)
    return result.append_column("edges", _nest(rows[is_edge], len(batch), **fields))


def _extract_passages(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Extract the passages at each text's ``starts``. Those already covered get an empty span."""
    words = _HashedWords(batch)
    rows, low, high = _flatten(batch["starts"], "low", "high")
    low = np.maximum(low, 0)
    high = np.minimum(high, np.diff(words.bounds)[rows] - width)
    first_words = np.sort(
        concat_ranges(words.bounds[rows] + low, np.maximum(0, high - low + 1))
    )
    digests = window_hashes(words.hashes, width)
    first_words = _is_disjoint_from_first_occurrence(
        first_words[run_starts(first_words)], digests, words.text, width
    )
    passage_rows = words.text[first_words]
    is_covered = _MergedSpans(batch["spans"]).cover(
        passage_rows, first_words - words.bounds[passage_rows], width
    )
    return words.units(
        first_words, np.where(is_covered, 0, width), digests[first_words]
    )


def _word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the space-prefixed texts and each word's byte offset."""
    data = string_bytes(pc.binary_join_element_wise(" ", texts.cast(pa.string()), ""))
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    return data, np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1


def _select_minimizers(
    hashes: np.ndarray, word_rows: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and digest of each shingle that is a sliding window's minimum."""
    digests = window_hashes(hashes, RUN_WORDS)
    if len(digests) < window_size:
        return np.empty(0, np.int64), digests[:0]
    windows = np.lib.stride_tricks.sliding_window_view(digests, window_size)
    minimizers = windows.argmin(axis=1) + np.arange(len(windows))
    minimizers = minimizers[
        word_rows[: len(windows)] == word_rows[RUN_WORDS + window_size - 2 :]
    ]
    first_words = _is_disjoint_from_first_occurrence(
        minimizers[run_starts(minimizers)], digests, word_rows, RUN_WORDS
    )
    return first_words, digests[first_words]


def _is_disjoint_from_first_occurrence(
    first_words: np.ndarray, digests: np.ndarray, word_rows: np.ndarray, size: int
) -> np.ndarray:
    """Return ``first_words`` without the duplicates that overlap their own first occurrence.

    Such overlaps occur in periodic text, where the first occurrence must stay intact.
    """
    first_words = first_words[
        np.lexsort([digests[first_words], word_rows[first_words]])
    ]
    group_starts = run_starts(digests[first_words], word_rows[first_words])
    distances = first_words - first_words[group_starts].repeat(
        np.diff(group_starts, append=len(first_words))
    )
    return first_words[(distances == 0) | (distances >= size)]


def _flag_local_duplicates(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    units = pa.concat_batches(batches)
    columns = units.select(["digest", *_ORDER_COLUMNS]).columns
    sort_keys = [
        column.cast(pa.int64()).fill_null(2**63 - 1).to_numpy() for column in columns
    ]
    order = np.lexsort(sort_keys[::-1])
    is_duplicate = np.zeros(len(units), bool)
    group_starts = run_starts(sort_keys[0][order])
    first_occurrences = order[group_starts].repeat(
        np.diff(group_starts, append=len(order))
    )
    for key in sort_keys[1:]:
        is_duplicate[order] |= key[order] != key[first_occurrences]
    return units.append_column("beaten", pa.array(is_duplicate))


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    has_spans = batch["spans"].is_valid()
    texts = batch["text"].filter(has_spans)
    merged = _MergedSpans(batch["spans"].filter(has_spans))
    starts, ends = _word_char_offsets(
        texts, merged.row, np.array([merged.start, merged.end])
    )
    removed = _nest(
        np.flatnonzero(has_spans)[merged.row], len(batch), start=starts, end=ends
    )
    deduplicated = []
    for text, spans in zip(texts.to_pylist(), removed.filter(has_spans).to_pylist()):
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        deduplicated.append(
            "".join(text[low:high] for low, high in zip(bounds[::2], bounds[1::2]))
        )
    deduplicated = pc.replace_with_mask(
        batch["text"], has_spans, pa.array(deduplicated, texts.type)
    )
    return pa.record_batch(
        [batch["doc_id"], deduplicated, removed], ["doc_id", "text", "removed"]
    )


def _word_char_offsets(
    texts: pa.Array, rows: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Convert word offsets to code point offsets. One past the last word gives the text length."""
    data, byte_offsets = _word_bytes(texts)
    bounds = offsets(pc.binary_length(texts).to_numpy() + 1)
    text_starts = bounds[rows] + 1
    word_starts = np.append(byte_offsets, len(data))[
        np.searchsorted(byte_offsets, text_starts) + word_offsets
    ]
    word_starts = np.minimum(word_starts, bounds[rows + 1])
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    n_continuation_bytes = np.searchsorted(
        continuations, word_starts
    ) - np.searchsorted(continuations, text_starts)
    return np.int32(word_starts - text_starts - n_continuation_bytes)
