"""Detect benchmark items in training text with per-passage BM25 retrieval and n-gram overlap.

Items are indexed in chunks of up to ``PASSAGE_WORDS`` words. Questions and answers are also indexed
separately, since either can leak on its own. Passages are twice the maximum chunk length and
overlap by half, so any chunk that occurs in a document is fully contained in one of its passages.
Matching ignores case, punctuation and differences in Unicode normalization form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from hitparade.llm.batches import (
    TokenizedTexts,
    map_batches,
    offsets,
    run_ids,
    concat_ranges,
    sanitize_text,
    small_batches,
)
from hitparade.llm.bm25 import Bm25Index
from hitparade.operators.joins import join_lookup
from hitparade.storage import materialize

PASSAGE_WORDS = 64

_PHRASE_WORDS = 4
_MIN_ITEM_WORDS = 5
_ROUNDING_TOLERANCE = 1e-6
_METRICS_SCHEMA = "bm25_share DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"
_SEPARATORS = r"[^\pL\pN\pM]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A passage retrieves an item if it scores at least ``min_bm25_share`` of what an exact copy of
    the item, its question or its answer would score. This threshold is lowered where a qualifying
    excerpt would score less. The overlap of a question or answer is the fraction of its words
    covered by 4-grams found around that passage. At least one overlap must reach ``min_overlap``,
    and either ``min_words`` words or the whole item must match.
    """

    min_bm25_share: float = 0.35
    min_overlap: float = 0.5
    min_words: int = 10

    def __post_init__(self):
        if not (0 < self.min_bm25_share < 1 and 0 < self.min_overlap <= 1):
            raise ValueError("need 0 < min_bm25_share < 1 and 0 < min_overlap <= 1")


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    question_column: str = "text",
    answer_column: str | None = None,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return both ids, the normalized BM25 score and both overlaps per (document row, item) match.

    Without ``answer_column``, the last third of an item is treated as its answer. A missing
    question or answer has an overlap of 0. Null and empty texts never match, and items under five
    words are skipped as too short to indicate a leak. Items are deduplicated, ids may be null, and
    other columns are ignored.

    The corpus is scanned without a shuffle. Each broadcast index covers about ``index_bytes`` of
    items; larger benchmarks are sharded and take one scan per shard.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    items = items.select(
        F.col(item_id_column).alias("item_id"),
        sanitize_text(question_column).alias("question"),
        (sanitize_text(answer_column) if answer_column else F.lit("")).alias("answer"),
    ).distinct()
    id_fields = (texts.schema["doc_id"], items.schema["item_id"])
    fields = [
        *(StructField(field.name, field.dataType) for field in id_fields),
        *StructType.fromDDL(_METRICS_SCHEMA),
    ]
    schema = StructType(fields)
    arrow_schema = to_arrow_schema(schema)

    def find_shard_leaks(shard: DataFrame) -> DataFrame:
        broadcast_index = spark.sparkContext.broadcast(
            _BenchmarkIndex(shard.toArrow(), not answer_column, rule)
        )

        def search_batches(batches):
            for batch in small_batches(batches):
                yield pa.record_batch(
                    broadcast_index.value.leaks(batch, rule), schema=arrow_schema
                )

        return map_batches(texts, search_batches, schema)

    total_bytes = F.sum(F.octet_length("question") + F.octet_length("answer") + 32)
    n_shards = (items.agg(total_bytes).first()[0] or 0) // index_bytes + 1
    shard_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_shards))
    shard_leaks = (
        find_shard_leaks(items.where(shard_id == i)) for i in range(n_shards)
    )
    return reduce(lambda acc, df: acc.unionByName(df), shard_leaks)


def flag_contaminated(
    documents: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and each metric's maximum per row.

    Rows with the same id, including a null id, get the same result.
    """
    metric_columns = StructType.fromDDL(_METRICS_SCHEMA).names
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in metric_columns),
    )
    doc_ids = documents.select(F.col(id_column).alias("doc_id"))
    return join_lookup(
        doc_ids, materialize(leaks_by_doc, "leaks"), ["doc_id"], "left", null_safe=True
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.zeroifnull(name).alias(name) for name in metric_columns),
    )


def drop_contaminated(
    documents: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_ids = materialize(
        leaks.select(F.col("doc_id").alias(id_column)).distinct(), "leaks"
    )
    return join_lookup(
        documents, contaminated_ids, [id_column], "left_anti", null_safe=True
    )


class _BenchmarkIndex:
    """Benchmark items encoded as term ids, indexed both whole and by question and answer."""

    def __init__(self, items: pa.Table, ends_with_answer: bool, rule: LeakRule):
        self.ids = items["item_id"].combine_chunks()
        parts = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("question", "answer")]
        )
        interleaved_indices = np.arange(len(parts)).reshape(2, -1).T.ravel()
        vocabulary, codes, part_lengths = _tokenize(parts.take(interleaved_indices))
        encoded = vocabulary.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.terms = encoded.indices.to_numpy()[codes]
        lengths = part_lengths[0::2] + part_lengths[1::2]
        self.bounds = offsets(lengths)
        self.question_lengths = (
            lengths - lengths // 3 if ends_with_answer else part_lengths[0::2]
        )

        is_eligible = lengths >= _MIN_ITEM_WORDS
        self.indexes = []
        self._add_index(np.arange(len(lengths)), lengths, is_eligible)
        item_indices = np.arange(len(lengths)).repeat(2)
        part_lengths = np.column_stack(
            [self.question_lengths, lengths - self.question_lengths]
        ).ravel()
        self._add_index(
            item_indices,
            part_lengths,
            is_eligible[item_indices] & (part_lengths >= rule.min_words),
            rule,
        )

    def _add_index(
        self,
        item_indices: np.ndarray,
        lengths: np.ndarray,
        is_eligible: np.ndarray,
        rule: LeakRule | None = None,
    ):
        """Split the terms into segments of ``lengths``, then chunk and index the eligible ones.

        If ``rule`` is given, boost each chunk so that its lowest-scoring qualifying excerpt is
        still retrieved.
        """
        chunk_counts = np.where(is_eligible, -(-lengths // PASSAGE_WORDS), 0)
        segment_ids = run_ids(lengths)
        positions = np.arange(len(segment_ids)) - offsets(lengths)[segment_ids]
        chunk_ids = (
            offsets(chunk_counts)[segment_ids]
            + positions * chunk_counts[segment_ids] // lengths[segment_ids]
        )
        if not (is_indexed := chunk_counts[segment_ids] > 0).any():
            return
        chunk_ids = chunk_ids[is_indexed]
        terms = self.terms[is_indexed]
        boosts = np.ones(chunk_counts.sum())
        index = Bm25Index(chunk_ids, terms, len(self.vocabulary))
        if rule:
            min_words = np.where(
                chunk_counts[run_ids(chunk_counts)] == 1, rule.min_words, 1
            )
            window_sizes = np.maximum(
                min_words, (rule.min_overlap * np.bincount(chunk_ids)).astype(np.int64)
            )
            min_scores = index.weakest_scores(chunk_ids, terms, window_sizes) * (
                1 - _ROUNDING_TOLERANCE
            )
            boosts = np.maximum(1, rule.min_bm25_share / min_scores)
            index = Bm25Index(chunk_ids, terms, len(self.vocabulary), boosts)
        self.indexes.append((index, item_indices[run_ids(chunk_counts)], boosts))

    def leaks(self, documents: pa.RecordBatch, rule: LeakRule) -> list:
        """Return the ``find_leaks`` output columns for a batch of documents.

        If an item occurs more than once in a document, keep the match with the most words.
        """
        best_matches = {}
        for row, item, score, context in self._retrieve(
            documents["text"], rule.min_bm25_share
        ):
            words = self.terms[self.bounds[item] : self.bounds[item + 1]].tolist()
            parts = (
                words[: self.question_lengths[item]],
                words[self.question_lengths[item] :],
            )
            match_counts = [_count_matched_words(part, context) for part in parts]
            overlaps = [
                count / max(1, len(part)) for count, part in zip(match_counts, parts)
            ]
            if max(overlaps) >= rule.min_overlap and sum(match_counts) >= min(
                rule.min_words, len(words)
            ):
                best_matches[row, item] = max(
                    best_matches.get((row, item), ()),
                    (sum(match_counts), score, *overlaps),
                )
        rows, items = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        _, *metrics = np.array(list(best_matches.values())).reshape(-1, 4).T
        return [
            documents["doc_id"].take(rows),
            self.ids.take(items),
            *np.minimum(metrics, 1),
        ]

    def _retrieve(self, texts: pa.Array, threshold: float) -> Iterator[tuple]:
        """Yield ``(row, item, score, context)`` for each BM25 hit.

        The context is the passage's terms, extended on both sides by the item's length.
        """
        if not self.indexes:
            return
        vocabulary, codes, lengths = _tokenize(texts)
        terms = pc.index_in(vocabulary, self.vocabulary).fill_null(-1).to_numpy()[codes]
        text_offsets = offsets(lengths)
        in_vocab_positions = np.flatnonzero(terms >= 0)
        passage_counts = np.maximum(1, -(-lengths // PASSAGE_WORDS) - 1)
        passage_offsets = offsets(passage_counts)
        passage_to_row = run_ids(passage_counts)
        token_rows = run_ids(lengths)[in_vocab_positions]
        stride_indices = (
            in_vocab_positions - text_offsets[token_rows]
        ) // PASSAGE_WORDS
        token_passages = [
            np.maximum(stride_indices - 1, 0),
            np.minimum(stride_indices, passage_counts[token_rows] - 1),
        ]
        query_ids = np.concatenate(
            [passage_offsets[token_rows] + passage for passage in token_passages]
        )
        query_terms = np.tile(terms[in_vocab_positions], 2)
        hits = {}
        for index, chunk_to_item, boosts in self.indexes:
            for passage, chunk_id, score in index.search(
                query_ids, query_terms, threshold
            ):
                key = passage, chunk_to_item[chunk_id]
                hits[key] = max(hits.get(key, 0), score / boosts[chunk_id])
        for (passage, item), score in hits.items():
            row = passage_to_row[passage]
            start = (passage - passage_offsets[row]) * PASSAGE_WORDS
            item_length = self.bounds[item + 1] - self.bounds[item]
            doc_terms = terms[text_offsets[row] : text_offsets[row + 1]]
            context = doc_terms[
                max(0, start - item_length) : start + 2 * PASSAGE_WORDS + item_length
            ]
            yield row, item, score, context.tolist()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a vocabulary, each token's index into it, and the token count of each text.

    Only distinct words are normalized, and each may produce zero or more terms.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    encoded = pc.ascii_trim(words.flat, ".,").dictionary_encode()
    casefolded = pc.utf8_lower(
        pc.utf8_upper(pc.utf8_normalize(encoded.dictionary, "NFKD"))
    )
    normalized = pc.replace_substring(
        casefolded, "\N{LATIN SMALL LETTER SHARP S}", "ss"
    )
    normalized = pc.replace_substring_regex(normalized, _SEPARATORS, " ")
    terms = TokenizedTexts.split(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    )
    word_ids = encoded.indices.to_numpy()
    terms_per_word = terms.sizes[word_ids]
    lengths = np.diff(offsets(terms_per_word)[offsets(words.sizes)])
    return (
        terms.flat,
        concat_ranges(offsets(terms.sizes)[word_ids], terms_per_word),
        lengths,
    )


def _count_matched_words(part: list[int], context: list[int]) -> int:
    ngram_size = min(_PHRASE_WORDS, len(part))

    def iter_ngrams(words):
        return zip(*(words[shift:] for shift in range(ngram_size)))

    context_ngrams = set(iter_ngrams(context))
    starts = [
        start
        for start, ngram in enumerate(iter_ngrams(part))
        if ngram in context_ngrams
    ]
    return len({start + shift for start in starts for shift in range(ngram_size)})
