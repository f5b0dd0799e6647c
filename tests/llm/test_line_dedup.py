"""Tests for line, paragraph and passage deduplication against sequential reference versions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hitparade.llm.line_dedup import RUN_WORDS, deduplicate_text_units
from tests.helpers import as_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize,
)

UNIT_START_PATTERNS = {
    "line": r"(^\s*|\n\s*)(?=\S)",
    "paragraph": r"(^\s*|\n\s*\n\s*)(?=\S)",
}


def reference_dedup(rows, unit):
    seen = set()
    for doc_id, text in rows:
        starts = [
            match.end()
            for match in re.finditer(UNIT_START_PATTERNS[unit], text or "", re.ASCII)
        ]
        deduped_text = text[: starts[0]] if starts else text
        for start, end in zip(starts, [*starts[1:], None]):
            words = tuple(tokenize(text[start:end].lower()))
            deduped_text += "" if words in seen and len(words) >= 5 else text[start:end]
            seen.add(words)
        yield doc_id, deduped_text


def find_duplicate_word_positions(rows, width):
    """Return ``(doc_id, position)`` for every word in a duplicate passage of ``width`` words.

    A passage is a duplicate only if an earlier occurrence ends before it starts.
    """
    first_occurrence_ends = {}
    duplicate_positions = set()
    for doc_id, text in rows:
        words = tokenize(text)
        for start in range(len(words) - width + 1):
            passage = tuple(words[start : start + width])
            if first_occurrence_ends.setdefault(passage, (doc_id, start + width)) <= (
                doc_id,
                start,
            ):
                duplicate_positions |= {
                    (doc_id, position) for position in range(start, start + width)
                }
    return duplicate_positions


def get_removed_word_positions(rows, result_df):
    texts = dict(rows)
    return {
        (doc_id, position)
        for doc_id, removed_spans in result_df.select("doc_id", "removed").collect()
        for position, word in enumerate(re.finditer(r"\S+", texts[doc_id], re.ASCII))
        if any(start <= word.start() < end for start, end in removed_spans)
    }


@pytest.mark.parametrize("unit", UNIT_START_PATTERNS)
def test_keeps_top_ranked_occurrence_and_reports_original_offsets(spark, unit):
    rng = random.Random(0)
    lines = [generate_text(n, n % 9) + " 😀" * (n % 2) for n in range(40)]
    lines += [f"  {line.upper().replace(' ', chr(9))} " for line in lines]
    texts = [
        "".join(
            rng.choice(lines) + rng.choice(["\n", "\r\n", "\n \n"])
            for _ in range(n % 7)
        )
        + rng.choice(lines)
        for n in range(120)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    newest_first = -F.col("doc_id")
    result_rows = deduplicate_text_units(
        create_documents_df(spark, rows), unit, 5, None, newest_first
    ).collect()
    assert as_multiset(row[:2] for row in result_rows) == as_multiset(
        reference_dedup(rows[::-1], unit)
    )
    for row in filter(lambda row: row.removed, result_rows):
        removed_offsets = [
            offset for start, end in row.removed for offset in range(start, end)
        ]
        original_text = rows[row.doc_id][1]
        assert row.text == "".join(
            c for offset, c in enumerate(original_text) if offset not in removed_offsets
        )
        assert removed_offsets == sorted(
            set(removed_offsets)
        ) and row.removed_chars == len(removed_offsets)


@pytest.mark.parametrize("unit, gap", [("line", "\n"), ("paragraph", "\n\n")])
def test_deduplicates_short_units_and_short_documents(spark, unit, gap):
    # The copyright notice is synthetic test data.
    first_text = f"{generate_text(1, 9)}{gap}All rights reserved.{gap}Top"
    cases = [
        (1, first_text, first_text),
        (
            2,
            f"ALL rights  reserved.{gap}top{gap}{generate_text(2, 9)}",
            generate_text(2, 9),
        ),
        (3, f"Two words{gap}Two words{gap}Two", f"Two words{gap}Two"),
        (4, "Tiny text", "Tiny text"),
        (5, "Tiny text", ""),
    ]
    result_df = deduplicate_text_units(
        create_documents_df(spark, [case[:2] for case in cases]), unit
    )
    assert as_multiset(result_df.select("doc_id", "text")) == as_multiset(
        case[::2] for case in cases
    )


def test_removes_duplicate_passages_within_distinct_lines(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n)} {generate_text(n // 2, 50)} {generate_text(99 + n, 9)}",
        )
        for n in range(60, 120)
    ]
    duplicate_positions = find_duplicate_word_positions(rows, 50)
    assert {doc_id for doc_id, _ in duplicate_positions} == set(range(61, 120, 2))
    for row in deduplicate_text_units(create_documents_df(spark, rows)).collect():
        original_words = enumerate(dict(rows)[row.doc_id].split())
        assert row.text.split() == [
            word
            for n, word in original_words
            if (row.doc_id, n) not in duplicate_positions
        ]


@pytest.mark.parametrize("width", [RUN_WORDS, 50, 90])
def test_fully_removes_overlapping_duplicate_passages(spark, width):
    rng = random.Random(1)
    source_words = f"{generate_text(0, 900)} é😀 {generate_text(1, 900)}".split()

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randrange(20, 200)])

    rows = [
        (
            n,
            f"{generate_text(n, n % 3)} {sample_excerpt()} {generate_text(-n, 9)} {sample_excerpt()}",
        )
        for n in range(2, 80)
    ]
    rows += [(100 + doc_id, text) for doc_id, text in rows[:10]]
    removed_positions = get_removed_word_positions(
        rows,
        deduplicate_text_units(create_documents_df(spark, rows), passage_words=width),
    )
    assert (
        find_duplicate_word_positions(rows, width)
        <= removed_positions
        <= find_duplicate_word_positions(rows, RUN_WORDS)
    )


def test_handles_duplicate_rows_and_long_or_periodic_texts(spark):
    line = "one two three four five\n"
    long_text = generate_text(1, 400_000) + "\n"
    cases = [
        (1, line, line),
        (1, line, line),
        (2, long_text + line, long_text),
        (3, line + "rest", "rest"),
        (3, line + "rest", "rest"),
        (3, "other\n" + line, "other\n"),
        (4, "la " * 500, "la " * RUN_WORDS),
        (None, line, ""),
    ]
    result_df = deduplicate_text_units(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    assert as_multiset(result_df.select("doc_id", "text")) == as_multiset(
        case[::2] for case in cases
    )
    assert deduplicate_text_units(create_documents_df(spark, [])).collect() == []
