"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.mixing import MixLevel, mix_sources
from hitparade.llm.url_filter import Rule

MIN_QUALITY = 0.7

# Sources by domain. Unlisted sources fall into the "other" domain.
DOMAINS = {
    "web": [f"src{i}" for i in range(0, 10)],
    "news": [f"src{i}" for i in range(10, 15)],
    "books": [f"src{i}" for i in range(15, 18)],
    "science": [f"src{i}" for i in range(18, 20)],
}
DOMAIN_WEIGHTS = {"web": 0.4, "news": 0.2, "books": 0.2, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
UNLISTED_WEIGHT = 0.02
CORPUS_SHARE = 0.8
MAX_EPOCHS = 2

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# A URL is labelled bad if it contains any of these as a whole word.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` is in ``fold``. Uses CRC32 so other tools can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def build_training_mix(documents: DataFrame) -> DataFrame:
    """Mix documents by domain and language, weighting sources equally within each group."""
    source_domains = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    domain_map = F.create_map(
        *(F.lit(name) for pair in source_domains.items() for name in pair)
    )
    levels = [
        MixLevel(
            F.try_element_at(domain_map, "source"), DOMAIN_WEIGHTS, UNLISTED_WEIGHT
        ),
        MixLevel("lang", LANGUAGE_WEIGHTS, UNLISTED_WEIGHT),
        MixLevel("source", dict.fromkeys(source_domains, 1.0), other=1.0),
    ]
    return mix_sources(
        documents, levels, corpus_share=CORPUS_SHARE, max_epochs=MAX_EPOCHS
    )
