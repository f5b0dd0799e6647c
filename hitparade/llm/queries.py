"""Queries that run each corpus operator on its full input table with production settings.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding,
label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import recipe
from hitparade.llm.decontamination import find_leaks, flag_contaminated
from hitparade.llm.embedding_dedup import find_near_duplicate_vectors
from hitparade.llm.html_extraction import extract_main_text
from hitparade.llm.line_dedup import deduplicate_text_units
from hitparade.llm.lm_scoring import score_documents
from hitparade.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from hitparade.llm.pii import BASE_KINDS, redact_personal_data
from hitparade.llm.quality import QualityClassifier
from hitparade.llm.recipe import in_fold, table
from hitparade.llm.url_filter import classify_urls, url_path
from hitparade.operators.joins import join_null_safe


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's code length under a context tree trained on 90% of the documents."""
    return score_documents(table(spark, data_dir, "documents"), held_out=in_fold(0, 10))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each document with the benchmark items it contains."""
    documents = table(spark, data_dir, "documents")
    return flag_contaminated(
        documents, find_leaks(documents, table(spark, data_dir, "benchmark"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and group among embeddings with the same label."""
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled document and epoch."""
    return recipe.build_training_mix(table(spark, data_dir, "documents"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and long passages that occurred earlier in the corpus from each document."""
    return deduplicate_text_units(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 25% of them from training."""
    documents = table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    classifier = QualityClassifier.fit(
        documents, table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, all spans and the redacted text."""
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return redact_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        F.col("redacted").alias("text"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to its host's path templates.

    A URL is labelled bad if it contains a spam word. Otherwise it inherits the quality label, if
    any, of the document whose id is the last number in its path.
    """
    path_doc_id = F.regexp_extract(url_path("url"), r"/([0-9]++)[^0-9]*+$", 1).try_cast(
        "long"
    )
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", path_doc_id.alias("doc_id")
    )
    labels_by_id = table(spark, data_dir, "labels").groupBy(
        F.expr("bigint(doc_id) AS doc_id")
    )
    labels = labels_by_id.agg(F.min("quality").alias("good"))
    is_spam = F.col("url").rlike(rf"(?i)\b({'|'.join(recipe.SPAM_WORDS)})\b")
    labelled_pages = join_null_safe(pages, labels.dropna(), ["doc_id"], "left")
    return classify_urls(
        labelled_pages, is_spam | (F.col("good") == 0), recipe.URL_RULES
    )
