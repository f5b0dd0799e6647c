"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import as_multiset
from tests.llm.corpus import mutate_text, generate_text, table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT",
    "benchmark": "item_id BIGINT, text STRING",
}
BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(60)} | {
    60: generate_text(60, 350_000),
    None: generate_text(61, 150),
}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 150).replace(" ", "### ") for n in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: mutate_text(CLEAN_DOCS[1], 1, 1)}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 80)} {BENCHMARK_ITEM}"}
PII_DOCS = {400: f"{generate_text(400, 150)} nobody@example.com"}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, schema, rows_by_table.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input documents and each stage's output, chaining the stages through Parquet."""
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | PII_DOCS
        | {500: None, 501: ""}
    )
    rows = [
        (n, texts[n], "en" if n else None, f"src{n}" if n else None, -1) for n in texts
    ]
    labels = [(n, int(n not in LOW_QUALITY_DOCS)) for n in texts if n and n % 3]
    data_dir = tmp_path_factory.mktemp("corpus")
    write_tables(
        spark,
        data_dir,
        documents=rows + rows[5:6],
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    results = {
        "documents": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{data_dir}/{name}")
    return results


@pytest.mark.parametrize(
    "before, after, dropped",
    [
        ("documents", "quality", LOW_QUALITY_DOCS),
        ("quality", "near_dedup", [*DUPLICATE_DOCS, 5]),
        ("near_dedup", "decontamination", CONTAMINATED_DOCS),
    ],
)
def test_filter_stage_drops_expected_documents_and_preserves_others(
    outputs, before, after, dropped
):
    assert outputs[after].schema == outputs["documents"].schema
    assert outputs[after].exceptAll(outputs[before]).isEmpty()
    removed_rows = outputs[before].exceptAll(outputs[after]).collect()
    assert sorted(row.doc_id for row in removed_rows) == sorted(dropped)


def test_redaction_changes_only_documents_with_pii(outputs):
    expected_text = f"{generate_text(400, 150)} [EMAIL]"
    changed_rows = outputs["pii"].exceptAll(outputs["decontamination"]).collect()
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (400, expected_text, len(expected_text))
    ]
    assert outputs["pii"].schema == outputs["documents"].schema


def test_mixing_upsamples_small_sources_and_drops_empty_texts(outputs):
    epochs_df = (
        outputs["mixing"].filter("doc_id IN (3, 500, 501)").select("doc_id", "epoch")
    )
    assert as_multiset(epochs_df) == as_multiset([(3, 0), (3, 1)])
    assert outputs["mixing"].filter(F.col("text").contains("@")).isEmpty()


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
