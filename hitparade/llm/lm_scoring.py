"""Document scoring by code length under a context-tree model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by one end token. The model predicts the
bytes of these words, joined by single spaces and terminated by a line feed. A word unigram model
serves as the baseline.

The first scan counts byte n-grams and words in a shared 64-bit key space: an n-gram's key is its
packed bytes and a word's key is a negative hash. The second scan looks up the most frequent keys in
a size-limited broadcast table. The remaining keys are joined, and are too rare to cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.api.extensions import take
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import (
    TokenizedTexts,
    list_array,
    map_batches,
    offsets,
    concat_ranges,
    sanitize_text,
    run_starts,
    small_batches,
    string_bytes,
)
from hitparade.llm.context_tree import (
    BRANCH_DEPTH,
    MAX_DEPTH,
    compute_ngram_log_probabilities,
)
from hitparade.storage import materialize

SMOOTHING = 0.1
KEYS_PER_TASK = 1 << 21

_END_KEY = -1
_CONTEXT_PADDING = "\n" * 7
_SUM_COLUMNS = ("score", "base_score", "n_known")


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    depth: int = 5,
    broadcast_keys: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every row with a model trained on the rows where ``held_out`` is not true.

    Returns ``doc_id``, ``held_out`` and:

    - ``n_tokens``, of which ``n_known`` occur in the training data of ``train_tokens`` tokens;
    - ``base_score``, the log10 probability under the add-``SMOOTHING`` unigram model;
    - ``score``, the log10 probability under the context tree, using up to ``depth`` context bytes;
    - ``n_bytes`` and ``bits_per_byte``, the corresponding code length.

    A null or wordless text consists of just the end token. Each row is counted and scored
    separately, even if its id is null or duplicated. With no training data, each byte costs eight
    bits. Other columns are ignored. ``broadcast_keys`` affects the query plan but not the results.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {BRANCH_DEPTH} to {MAX_DEPTH}")
    texts = documents.select(
        F.col(id_column).alias("doc_id"),
        (F.lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
        sanitize_text(text_column).alias("text"),
    )
    key_counts = materialize(_count_keys(texts, depth), "key-counts")
    word_counts = key_counts.where("key < 0")
    totals = word_counts.agg(
        F.zeroifnull(F.sum("trained")), F.count_if(F.col("trained") > 0)
    )
    train_tokens, vocab_size = totals.first()
    log10_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    word_model = word_counts.select(
        "key",
        "seen",
        (F.log10(F.col("trained") + SMOOTHING) - log10_total).alias("log10_p"),
        (F.col("trained") > 0).alias("known"),
    )
    byte_model = compute_ngram_log_probabilities(key_counts.where("key >= 0"), depth)
    model = materialize(
        word_model.union(byte_model.select("*", F.lit(False))), "language-model"
    )

    frequent_scores = _score_frequent_keys(
        texts, _select_frequent_keys(model, broadcast_keys), depth
    )
    frequent_scores = materialize(
        frequent_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_scores = (
        frequent_scores.select(
            "row", F.explode(F.concat("rare_grams", "rare_words")).alias("key")
        )
        .join(model, "key")
        .groupBy("row")
        .agg(
            F.expr("sum(if(key >= 0, log10_p, 0)) AS rare_score"),
            F.expr("sum(if(key < 0, log10_p, 0)) AS rare_base_score"),
            F.expr("count_if(known) AS rare_n_known"),
        )
    )
    return (
        frequent_scores.join(rare_scores, "row", "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "n_bytes",
            (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def _extract_keys(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys and the number of keys per text, first for byte n-grams, then for tokens."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    normalized_texts = pc.binary_join(list_array(words.flat, words.sizes), " ")
    n_bytes = pc.binary_length(normalized_texts).to_numpy().astype(np.int64) + 1
    data = string_bytes(
        pc.binary_join_element_wise(_CONTEXT_PADDING, normalized_texts, "\n", "")
    )
    byte_windows = np.ndarray(
        len(data) - len(_CONTEXT_PADDING), ">i8", data, strides=(1,)
    )
    starts = offsets(n_bytes + len(_CONTEXT_PADDING))[:-1]
    yield byte_windows[concat_ranges(starts, n_bytes)].astype(np.int64) & 256 ** (
        depth + 1
    ) - 1, n_bytes
    token_keys = ~(words.hashes() >> 2).view(np.int64)
    yield np.insert(token_keys, offsets(words.sizes)[1:], _END_KEY), words.sizes + 1


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    """Count each ``key`` in all texts (``seen``) and in the training texts (``trained``)."""

    def merge_counts(partial_counts: list) -> tuple[np.ndarray, ...]:
        keys, *counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        group_starts = run_starts(keys[order])
        return keys[order[group_starts]], *(
            np.add.reduceat(n[order], group_starts) for n in counts
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, column_names = [], ["key", "trained", "seen"]
        for batch in small_batches(batches):
            is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for keys, sizes in _extract_keys(batch["text"], depth):
                flagged_keys, counts = np.unique(
                    keys * 2 + is_training.repeat(sizes), return_counts=True
                )
                partial_counts.append(
                    (flagged_keys >> 1, counts * (flagged_keys & 1), counts)
                )
            if sum(len(chunk[0]) for chunk in partial_counts) > KEYS_PER_TASK:
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > KEYS_PER_TASK * 2 // 3:
                    yield pa.record_batch(list(partial_counts.pop()), column_names)
        if partial_counts:
            yield pa.record_batch(list(merge_counts(partial_counts)), column_names)

    partial_counts = map_batches(
        texts.drop("doc_id"), count_partition, "key BIGINT, trained BIGINT, seen BIGINT"
    )
    # Counts are pre-aggregated per task, so repartition first to skip Spark's map-side aggregation.
    sums = (F.sum(name).alias(name) for name in ("trained", "seen"))
    return partial_counts.repartition("key").groupBy("key").agg(*sums)


def _select_frequent_keys(model: DataFrame, limit: int) -> pd.DataFrame:
    """Collect all model rows above a frequency cutoff chosen to yield at most ``limit`` rows."""
    histogram = model.groupBy(F.floor(F.log2("seen") * 8)).agg(
        F.max("seen"), F.count("*")
    )
    frequency_cutoff = 0
    for _, max_frequency, n_keys in sorted(histogram.collect(), reverse=True):
        limit -= n_keys
        if limit < 0:
            frequency_cutoff = max_frequency
            break
    frequent_keys = model.where(F.col("seen") > frequency_cutoff).select(
        "key", "log10_p", "known"
    )
    return frequent_keys.toArrow().to_pandas().set_index("key")


def _score_frequent_keys(
    texts: DataFrame, frequent_keys: pd.DataFrame, depth: int
) -> DataFrame:
    """Return each text's partial scores over the frequent keys, and its remaining rare keys."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(frequent_keys)

    def lookup_and_sum(
        keys: np.ndarray, sizes: np.ndarray, *value_columns: str
    ) -> list:
        indices = broadcast_model.value.index.get_indexer(keys)
        starts = offsets(sizes)[:-1]
        is_rare = indices < 0
        rare_keys = list_array(
            keys[is_rare], np.add.reduceat(is_rare, starts, dtype=np.int64)
        )
        tables = (broadcast_model.value[column].to_numpy() for column in value_columns)
        values = (
            take(t, indices, allow_fill=True, fill_value=t.dtype.type(0))
            for t in tables
        )
        return [sizes, rare_keys, *(np.add.reduceat(value, starts) for value in values)]

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ngrams, tokens = _extract_keys(batch["text"], depth)
            results = [
                *lookup_and_sum(*ngrams, "log10_p"),
                *lookup_and_sum(*tokens, "log10_p", "known"),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["held_out"], *results], list(output_schema)
            )

    output_schema = {
        "doc_id": texts.schema["doc_id"].dataType.simpleString(),
        "held_out": "BOOLEAN",
        "n_bytes": "BIGINT",
        "rare_grams": "ARRAY<BIGINT>",
        "score": "DOUBLE",
        "n_tokens": "BIGINT",
        "rare_words": "ARRAY<BIGINT>",
        "base_score": "DOUBLE",
        "n_known": "BIGINT",
    }
    return map_batches(
        texts, score_partition, ", ".join(map(" ".join, output_schema.items()))
    )
