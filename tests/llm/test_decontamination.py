"""Tests for BM25 retrieval against exhaustive scoring and leak detection in synthetic documents."""

import numpy as np
import pytest

from hitparade.llm.bm25 import Bm25Index
from hitparade.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import as_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_text,
    generate_text,
    table,
)

BENCHMARK_ITEMS = {n: generate_text(1000 + n, 15 + n) for n in range(40)}
BENCHMARK_ITEMS |= {
    40: generate_text(1040, 500),
    41: "Straße: " + generate_text(1041, 9),
    42: "这是一道为测试编造的题目吗",
}
DEGENERATE_ITEMS = [(50, None), (51, ""), (52, "ka lo")]


def make_contaminated_text(seed, text, before=70):
    return f"{generate_text(seed, before)} {text} {generate_text(-seed, 90)}"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.9])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    terms = rng.zipf(1.2, size=(150, 25)) % 900
    index = Bm25Index(np.repeat(np.arange(150), 25), terms.ravel(), 900)
    queries = np.vstack([rng.zipf(1.2, size=(100, 25)) % 900, terms[::5]])
    impacts = np.zeros((900, 150))
    impacts[np.repeat(np.arange(900), np.diff(index.term_bounds)), index.entries] = (
        index.impacts
    )
    scores = np.array([impacts[np.unique(query)].sum(axis=0) for query in queries])

    hits = index.search(
        np.repeat(np.arange(len(queries)), 25), queries.ravel(), threshold
    )
    expected = {
        (q, entry): scores[q, entry] for q, entry in np.argwhere(scores >= threshold)
    }
    assert len(expected) >= 30
    assert {(q, entry): score for q, entry, score in hits} == pytest.approx(expected)


def test_bm25_score_matches_manual_calculation():
    index = Bm25Index(np.array([0, 0, 0, 1]), np.array([0, 0, 1, 1]), 2)
    rare_term_score = np.log(2) * 4.4 / 3.65
    common_term_score = np.log(1.2) * 2.2 / 2.65
    expected_share = rare_term_score / (rare_term_score + common_term_score)
    assert list(index.search(np.array([0]), np.array([0]), 0.1)) == [
        (0, 0, pytest.approx(expected_share))
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 6000])
def test_detects_benchmark_items_at_any_position(spark, index_bytes):
    contaminated_cases = [
        (make_contaminated_text(n + 1, BENCHMARK_ITEMS[n % 40], before=n), [n % 40])
        for n in range(140)
    ]
    contaminated_cases += [
        (make_contaminated_text(200, BENCHMARK_ITEMS[40]), [40]),
        (
            make_contaminated_text(
                201, BENCHMARK_ITEMS[41].upper().replace(" ", "!!\n")
            ),
            [41],
        ),
        (f"前面的文字{BENCHMARK_ITEMS[42]}？后面", [42]),
        (make_contaminated_text(202, mutate_text(BENCHMARK_ITEMS[30], 1, 4)), [30]),
        (f"{BENCHMARK_ITEMS[1]}/{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}", [1, 2]),
        (f"{generate_text(203, 400_000)} {BENCHMARK_ITEMS[3]}", [3]),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        make_contaminated_text(204, " ".join(sorted(BENCHMARK_ITEMS[20].split()))),
        make_contaminated_text(205, "ka lo"),
    ]
    cases = [*contaminated_cases, *((text, []) for text in clean_texts)]
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    items = [*BENCHMARK_ITEMS.items(), (1, BENCHMARK_ITEMS[1]), *DEGENERATE_ITEMS]
    items = table(spark, "item_id BIGINT, text STRING", items)

    result_df = flag_contaminated(
        docs_df, find_leaks(docs_df, items, index_bytes=index_bytes)
    )
    actual = [
        (row.contaminated, row.item_ids)
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [(bool(item_ids), item_ids) for _, item_ids in cases]


def test_scores_question_and_answer_separately(spark):
    question = generate_text(1, 20)
    answer = generate_text(2, 20)
    items_df = table(
        spark, "name STRING, q STRING, a STRING", [("x", question, answer)]
    )
    docs = [
        (1, make_contaminated_text(3, f"Q: {question} A: {answer}")),
        (2, question),
        (None, answer),
    ]
    docs = create_documents_df(
        spark,
        [
            *docs,
            (2, question),
            (4, None),
            (5, generate_text(4, 50)),
            (5, generate_text(4, 50)),
        ],
    )
    leaks_df = find_leaks(
        docs, items_df, item_id_column="name", question_column="q", answer_column="a"
    )
    expected = [(1, "x", 1, 1), (2, "x", 1, 0), (2, "x", 1, 0), (None, "x", 0, 1)]
    assert as_multiset(leaks_df.drop("bm25_share")) == as_multiset(expected)
    assert as_multiset(drop_contaminated(docs, leaks_df)) == as_multiset(
        docs.filter("doc_id >= 4")
    )


def test_detects_last_third_of_item_as_answer_leak(spark):
    words_by_item = {n: BENCHMARK_ITEMS[n].split() for n in range(41)}
    answers = {n: words[-(len(words) // 3) :] for n, words in words_by_item.items()}
    padding = ["filler"] * 100
    docs_df = create_documents_df(
        spark, [(n, " ".join(padding + answers[n] + padding)) for n in answers]
    )
    leaks_df = find_leaks(
        docs_df, table(spark, "item_id BIGINT, text STRING", BENCHMARK_ITEMS.items())
    )
    expected = [(n, n, 0, 1) for n, answer in answers.items() if len(answer) >= 10]
    assert as_multiset(leaks_df.drop("bm25_share")) == as_multiset(expected)


def test_detects_half_of_answer_despite_low_bm25_score(spark):
    common_words = [f"common{n}" for n in range(9)]
    answer = [*common_words, *(f"rare{n}" for n in range(11))]
    other_answer = [*common_words[::-1], "end"]
    items = [
        (n, generate_text(n, 40), " ".join(other_answer if n else answer))
        for n in range(20)
    ]
    items = table(spark, "item_id BIGINT, text STRING, answer STRING", items)
    docs_df = create_documents_df(
        spark, [(1, " ".join(answer[:10])), (2, " ".join(answer[1:10]))]
    )
    leaks_df = find_leaks(docs_df, items, answer_column="answer")
    assert as_multiset(leaks_df) == as_multiset(leaks_df.filter("bm25_share < 0.1"))
    assert as_multiset(leaks_df.drop("bm25_share")) == as_multiset([(1, 0, 0, 0.5)])


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS.items()), ([(1, "a")], []), ([], [])]
)
def test_empty_tables(spark, rows, items):
    docs_df = create_documents_df(spark, rows)
    leaks_df = find_leaks(docs_df, table(spark, "item_id BIGINT, text STRING", items))
    assert [row[:3] for row in flag_contaminated(docs_df, leaks_df).collect()] == [
        (doc_id, False, []) for doc_id, _ in rows
    ]
