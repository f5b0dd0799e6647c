"""Build a training mix from raw documents in five stages, materializing each as Parquet.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
other input tables. Every stage except the last preserves the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import recipe
from hitparade.llm.decontamination import drop_contaminated, find_leaks
from hitparade.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from hitparade.llm.pii import redact_personal_data
from hitparade.llm.quality import QualityClassifier
from hitparade.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    If no document is labeled, there is no training data and the input is returned unchanged.
    """
    classifier = QualityClassifier.fit(docs, recipe.table(spark, sf_dir, "labels"))
    if not classifier.training_documents:
        return docs
    scored = classifier.score(docs.select(F.struct("*").alias("document"), "text"))
    return scored.filter(F.col("score") >= recipe.MIN_QUALITY).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per cluster and all documents with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Rows with null text are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, recipe.table(spark, sf_dir, "benchmark"))
    )


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged."""
    redacted = redact_personal_data(
        docs.select(F.struct("*").alias("document"), "text")
    )
    n_chars = F.length("redacted").cast("long")
    updated = (
        F.col("document")
        .withField("text", F.col("redacted"))
        .withField("n_chars", n_chars)
    )
    document = F.when(F.size("spans") > 0, updated).otherwise(F.col("document"))
    return redacted.select(document.alias("document")).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build the training mix, one row per document and epoch, excluding documents with no words."""
    return recipe.build_training_mix(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_documents),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result under ``spark.checkpoint.dir``."""
    docs = recipe.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
