"""A document quality classifier that learns passage attention from document-level labels."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.attention import VOCAB_SIZE, Bags, GatedAttention
from hitparade.llm.batches import (
    TokenizedTexts,
    list_array,
    map_batches,
    offsets,
    run_ids,
    sanitize_text,
    hash_uint64,
    small_batches,
    string_bytes,
    window_hashes,
    with_text_fields,
)
from hitparade.storage import materialize

PASSAGE_WORDS = 64

# Character classes for the byte histogram. An extra class covers all other bytes, e.g. non-ASCII.
_BYTE_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars)
        for b in range(256)
    ]
)
_WORD_LENGTH_BINS = (1, 2, 3, 4, 6, 9, 14, 24)
_NUM_FEATURES = (len(_BYTE_CLASSES) + 1) + (len(_WORD_LENGTH_BINS) + 1) + 5
_SCORE_SCHEMA = "score DOUBLE, attention ARRAY<FLOAT>"


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text using only the attention-weighted encodings of all its passages."""

    network: GatedAttention
    training_documents: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_documents: int = 10_000,
        max_passages: int = 80_000,
        steps: int = 1000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on a seeded sample of the documents labelled 0 or 1 in ``labels``.

        The sample contains at most ``max_documents`` whole documents and ``max_passages`` passages.
        Documents larger than a tenth of ``max_passages`` are excluded. Null ids and null labels are
        skipped, and multiple labels for an id are averaged. With no labels, every text scores 0.5.
        """
        doc_id = F.col(id_column).alias("doc_id")
        texts = documents.select(doc_id, sanitize_text(text_column).alias("text"))
        sample = (
            labels.select(doc_id, F.col(label_column).cast("double").alias("label"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .join(texts.select("doc_id"), "doc_id", "left_semi")
            .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
            .orderBy("draw")
            .limit(max_documents)
        )
        grouped_sample = texts.join(F.broadcast(sample), "doc_id").groupBy(
            "draw", "label"
        )
        bags = materialize(
            _featurize_sample(grouped_sample.agg(F.max("text").alias("text"))),
            "training-bags",
        )
        bags = bags.where(F.col("passages") * 10 <= max_passages)

        sizes = bags.select("draw", "passages").toArrow().sort_by("draw")
        exceeds_limit = np.cumsum(sizes["passages"].to_numpy()) > max_passages
        if exceeds_limit.any():
            bags = bags.where(
                F.col("draw") < sizes["draw"][int(exceeds_limit.argmax())].as_py()
            )
        table = bags.toArrow().sort_by("draw")
        training_bags = Bags(
            pc.list_flatten(table["measures"]).to_numpy().reshape(-1, _NUM_FEATURES),
            pc.list_flatten(table["word_ids"]).to_numpy().reshape(-1, PASSAGE_WORDS),
            table["passages"].to_numpy(),
        )
        return cls(
            GatedAttention.fit(training_bags, table["label"].to_numpy(), steps, seed),
            len(table),
        )

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and per-passage ``attention`` weights.

        Text that is null or has no words is treated as one empty passage. Rows are scored
        independently, so duplicate rows get the same score. Existing ``score`` and ``attention``
        columns are overwritten; all others are preserved.
        """

        def score_batch(texts: pa.Array) -> list:
            bags = extract_passage_features(texts)
            result = self.network.forward(bags)
            return [
                result.score,
                list_array(result.share.astype(np.float32), bags.sizes),
            ]

        return with_text_fields(documents, text_column, score_batch, _SCORE_SCHEMA)


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and featurize them.

    Each passage gets zero-padded hashed word ids, plus character class, word length and repetition
    features.
    """
    words = TokenizedTexts.split(texts)
    passage_counts = np.maximum(1, -(-words.sizes // PASSAGE_WORDS))
    text_ids = run_ids(words.sizes)
    n_passages = int(passage_counts.sum())
    position = np.arange(len(text_ids)) - offsets(words.sizes)[text_ids]
    passage_ids = (
        offsets(passage_counts)[text_ids]
        + position * passage_counts[text_ids] // words.sizes[text_ids]
    )
    n_words = np.bincount(passage_ids, minlength=n_passages)

    def compute_histogram(row_ids, bin_ids, n_bins):
        counts = np.bincount(
            row_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    def compute_word_fraction(mask):
        return np.bincount(passage_ids[mask], minlength=n_passages) / np.maximum(
            1, n_words
        )

    def flag_duplicates(keys, group_ids):
        return pd.Index(keys + hash_uint64(group_ids.astype(np.uint64))).duplicated(
            keep=False
        )

    hashes = words.hashes()
    lengths = pc.binary_length(words.flat).to_numpy()
    byte_classes = _CLASS_OF_BYTE[string_bytes(words.flat)]
    # The last two words of a text cannot start a trigram, so they get keys that never match.
    trigram_keys = position.astype(np.uint64)
    trigram_starts = np.flatnonzero(position + 3 <= words.sizes[text_ids])
    trigram_keys[trigram_starts] = window_hashes(hashes, 3)[trigram_starts]
    newline_ratio = pc.count_substring(texts, "\n").to_numpy() / np.maximum(
        1, words.sizes
    )
    features = np.column_stack(
        [
            compute_histogram(
                np.repeat(passage_ids, lengths), byte_classes, len(_BYTE_CLASSES) + 1
            ),
            compute_histogram(
                passage_ids,
                np.searchsorted(_WORD_LENGTH_BINS, lengths),
                len(_WORD_LENGTH_BINS) + 1,
            ),
            compute_word_fraction(flag_duplicates(hashes, passage_ids)),
            compute_word_fraction(flag_duplicates(trigram_keys, text_ids)),
            compute_word_fraction((hashes == np.roll(hashes, 1)) & (position > 0)),
            np.repeat(np.minimum(1, newline_ratio), passage_counts),
            n_words / PASSAGE_WORDS,
        ]
    )
    word_ids = np.zeros((n_passages, PASSAGE_WORDS), np.int16)
    word_ids[np.arange(PASSAGE_WORDS) < n_words[:, None]] = 1 + hashes % (
        VOCAB_SIZE - 1
    )
    return Bags(features.astype(np.float32), word_ids, passage_counts)


def _featurize_sample(sample: DataFrame) -> DataFrame:
    def featurize_batches(batches):
        for batch in small_batches(batches):
            *matrices, passage_counts = extract_passage_features(batch["text"])
            feature_columns = [
                list_array(matrix.reshape(-1), passage_counts * matrix.shape[1])
                for matrix in matrices
            ]
            names = ["draw", "label", "passages", "measures", "word_ids"]
            yield pa.record_batch(
                [batch["draw"], batch["label"], passage_counts, *feature_columns], names
            )

    feature_schema = "measures ARRAY<FLOAT>, word_ids ARRAY<SMALLINT>"
    return map_batches(
        sample,
        featurize_batches,
        f"draw LONG, label DOUBLE, passages LONG, {feature_schema}",
    )
