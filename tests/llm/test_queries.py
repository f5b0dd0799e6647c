"""Test corpus queries on the sample tables against brute-force results and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitparade.llm import queries, recipe
from hitparade.llm.lm_scoring import score_documents
from tests.llm.corpus import brute_force_components, tokenize
from tests.llm.test_line_dedup import (
    find_duplicate_word_positions,
    get_removed_word_positions,
)
from tests.llm.test_near_dedup import is_near_duplicate, shingles
from tests.llm.test_pii import find_regex_spans


@pytest.fixture(scope="module")
def column(sample_dir):
    def read_column_by_id(table_name, column_name):
        arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def test_context_tree_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir, texts
):
    held_out_rows = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out_rows} == {
        n for n in texts if zlib.crc32(b"%d" % n) % 10 == 0
    }
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_model_trained_on_prose_assigns_more_bits_per_byte_to_junk(
    spark, sample_dir, column
):
    documents_df, labels_df = (
        recipe.table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.expr("quality = 0 OR doc_id % 4 = 0")
    held_out_rows = (
        score_documents(documents_df.join(labels_df, "doc_id"), is_held_out)
        .filter("held_out")
        .collect()
    )
    quality = column("labels", "quality")
    junk_median, prose_median = (
        np.median(
            [row.bits_per_byte for row in held_out_rows if quality[row.doc_id] == label]
        )
        for label in (0, 1)
    )
    assert prose_median < 2.5 < junk_median


def test_benchmark_leaks_match_substring_search(spark, sample_dir, column, texts):
    items = {n: text.upper() for n, text in column("benchmark", "text").items()}
    expected = {
        n: [i for i in items if items[i] in text.upper()] for n, text in texts.items()
    }
    result = queries.benchmark_leaks(spark, sample_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.item_ids for row in result} == expected
    )


def test_embedding_duplicates_match_pairwise_cosine_similarity(
    spark, sample_dir, column
):
    labels = column("embeddings", "label")
    vectors = np.array(list(column("embeddings", "embedding").values()))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(
        *[list(labels.values())] * 2
    )
    result = queries.embedding_duplicates(spark, sample_dir).collect()
    assert dict(row[:2] for row in result) == dict(
        zip(labels, adjacency.sum(axis=1) - 1)
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    shingle_sets = {n: set(map(hash, shingles(text, 4))) for n, text in texts.items()}
    expected = brute_force_components(
        shingle_sets, lambda a, b: is_near_duplicate(shingle_sets[a], shingle_sets[b])
    )
    result = queries.near_duplicates(spark, sample_dir).collect()
    assert {row.doc_id: row.component_id for row in result} == expected


def test_page_texts_match_article_elements(spark, sample_dir, column):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = {
        n: extract_article_text(page) for n, page in column("pages", "html").items()
    }
    result = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)


def test_source_mix_matches_domain_weights(spark, sample_dir):
    token_counts = Counter()
    for row in queries.source_mix(spark, sample_dir).collect():
        token_counts[row.source] += len(tokenize(row.text))
    for domain, sources in recipe.DOMAINS.items():
        share = sum(token_counts[source] for source in sources) / token_counts.total()
        assert share == pytest.approx(recipe.DOMAIN_WEIGHTS[domain], abs=0.03)


def test_removes_duplicate_lines(spark, sample_dir, texts):
    def find_duplicate_lines(corpus):
        line_counts = Counter(line for text in corpus for line in text.split("\n"))
        return {
            line
            for line, count in line_counts.items()
            if count > 1 and len(line.split()) >= 5
        }

    deduplicated = [
        row.text for row in queries.deduplicated_texts(spark, sample_dir).collect()
    ]
    assert len(deduplicated) == len(texts) and find_duplicate_lines(texts.values())
    assert not find_duplicate_lines(deduplicated) & find_duplicate_lines(texts.values())


def test_removes_all_words_of_duplicate_passages(spark, sample_dir, texts):
    rows = sorted(texts.items())
    duplicate_positions = find_duplicate_word_positions(rows, 50)
    assert duplicate_positions
    assert duplicate_positions <= get_removed_word_positions(
        rows, queries.deduplicated_texts(spark, sample_dir)
    )


def test_quality_predictions_match_held_out_labels(spark, sample_dir, column):
    quality = column("labels", "quality")
    result = queries.quality_scores(spark, sample_dir)
    held_out_rows = [
        row for row in result.collect() if row.held_out and row.doc_id in quality
    ]
    assert all(zlib.crc32(b"%d" % row.doc_id) % 4 == 2 for row in held_out_rows)
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in held_out_rows]) >= 0.97
    )


def test_pii_counts_and_digests_match_regex_reference(spark, sample_dir, texts):
    for row in queries.personal_data(spark, sample_dir).collect():
        spans = find_regex_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_urls_without_a_rule_are_blocked_only_on_spam_hosts(spark, sample_dir, column):
    result = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in result) == sorted(column("pages", "url"))
    template_blocked_hosts = {
        row.host for row in result if row.rule is None and row.verdict == "block"
    }
    assert all(
        set(re.split("[.-]", host)) & set(recipe.SPAM_WORDS)
        for host in template_blocked_hosts
    )
