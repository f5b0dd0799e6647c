"""Score pages by their similarity to blocklisted pages."""

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.domains import is_mobile, language_code, site
from hitparade.models.logistic import train_and_score
from hitparade.operators.joins import join_lookup, join_spread
from hitparade.operators.pages import (
    drop_null_page_keys,
    flag_blocklisted,
    filter_positive_views,
)
from hitparade.schemas import PAGE_KEYS
from hitparade.storage import materialize

# Pseudo-count added to observed and expected blocked counts to shrink a token's lift towards zero.
BLOCKED_PRIOR_COUNT = 3

_NUMERIC_FEATURES = [
    "ln(row_count)",
    "ln(count_views / row_count)",
    "peak_views / count_views",
    "double(is_mobile)",
    "ln(title_rows / title_pages / row_count)",
    "ln(title_pages)",
    "double(title_pages = 1)",
    "double(blocked_elsewhere > 0)",
    "blocked_elsewhere / title_pages",
]

# Tokenize the lowercased title into words and symbols, normalizing every number to 0.
_TITLE_TOKENS_SQL = r"""
    regexp_extract_all(
        regexp_replace(lower(page_title), '[0-9]+', '0'), r'\p{L}+|[^\p{L}_ ]', 0)
"""


def suggest_entries(
    counts: DataFrame, blocklist: DataFrame, num_folds: int = 2
) -> DataFrame:
    """Return every viewed page with ``is_blocked`` and a ``block_score`` between 0 and 1.

    Features cover the title's tokens, the page's domain, language, site, platform and traffic, and
    whether the title is blocked in other domains. Titles are hashed into folds, and each fold is
    scored by a model trained on the others. All pages with the same title share a fold, so a page's
    label cannot leak into its own score, even through the features of those other pages.
    """
    pages = materialize(
        _build_page_features(counts, blocklist, num_folds), "page-traits"
    )
    scored_folds = []
    for fold in range(num_folds):
        features = F.concat(
            "measures", F.col("title_lifts")[fold], F.col("place_lifts")[fold]
        )
        examples = pages.withColumn("features", array_to_vector(features))
        train_df = examples.filter(f"fold != {fold}")
        test_df = examples.filter(f"fold = {fold}")
        scored_folds.append(
            train_and_score(train_df, test_df, "is_blocked", "block_score")
        )
    scored = reduce(DataFrame.unionByName, scored_folds)
    return scored.select(*PAGE_KEYS, "count_views", "is_blocked", "block_score")


def _build_page_features(
    counts: DataFrame, blocklist: DataFrame, num_folds: int
) -> DataFrame:
    traffic = (
        drop_null_page_keys(filter_positive_views(counts))
        .groupBy(*PAGE_KEYS)
        .agg(
            F.sum("count_views").alias("count_views"),
            F.max("count_views").alias("peak_views"),
            F.count("*").alias("row_count"),
        )
        .withColumn("fold", F.pmod(F.xxhash64("page_title"), F.lit(num_folds)))
    )
    pages = materialize(flag_blocklisted(traffic, blocklist), "labelled-pages")
    blocked_share = F.avg(F.col("is_blocked").cast("int")).alias("blocked_share")
    title_stats = pages.groupBy("page_title", "fold").agg(
        F.count("*").alias("title_pages"),
        F.count_if("is_blocked").alias("title_blocks"),
        F.sum("row_count").alias("title_rows"),
        F.lit(1).alias("cases"),
        F.lit(1).alias("own_cases"),
        blocked_share,
    )
    group_keys = ["domain_code", "fold", "is_blocked"]
    domain_stats = pages.groupBy(*group_keys).agg(
        F.count("*").alias("cases"), F.lit(0).alias("own_cases"), blocked_share
    )
    fields = {
        "domain": F.col("domain_code"),
        "language": language_code(),
        "site": site(),
    }
    domain_tokens = F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in fields.items())
    )
    domain_stats = materialize(
        _add_token_lift_features(domain_stats, domain_tokens, num_folds, "place_lifts"),
        "places",
    )
    title_stats = _add_token_lift_features(
        title_stats, F.expr(_TITLE_TOKENS_SQL), num_folds, "title_lifts"
    ).drop("fold")
    return (
        join_lookup(pages, domain_stats, group_keys)
        .join(title_stats, "page_title")
        .withColumn("is_mobile", is_mobile())
        .withColumn("blocked_elsewhere", F.expr("title_blocks - int(is_blocked)"))
        .withColumn("measures", F.array(*map(F.expr, _NUMERIC_FEATURES)))
        .select(
            *group_keys,
            "page_title",
            "count_views",
            "measures",
            "title_lifts",
            "place_lifts",
        )
    )


def _add_token_lift_features(
    df: DataFrame, tokens: Column, num_folds: int, output_column: str
) -> DataFrame:
    """Add, for each fold, the sum and maximum of the out-of-fold lifts of a row's tokens.

    Each row represents ``cases`` observations, of which ``blocked_share`` are blocked. A token's
    lift is the log ratio of its observed to expected blocked count. Counts are exact, so even rare
    tokens contribute while the model needs only about a dozen weights. A row's ``own_cases`` are
    excluded, since a token unique to one title would otherwise leak that title's label.
    """
    df = materialize(df, "token-owners")
    occurrences = df.withColumn("token", F.explode_outer(F.array_distinct(tokens)))
    out_of_fold_sums = [
        F.expr(f"sum(if(fold != {fold}, {value}, 0)) AS {metric}_{fold}")
        for fold in range(num_folds)
        for metric, value in (("cases", "cases"), ("blocks", "cases * blocked_share"))
    ]
    totals = df.agg(*out_of_fold_sums).first()
    token_stats = occurrences.groupBy("token").agg(
        F.count("*").alias("owners"), *out_of_fold_sums
    )

    def aggregate_lifts(fold: int) -> Column:
        own_cases = F.expr(f"if(fold != {fold}, own_cases, 0)")
        base_rate = (totals[f"blocks_{fold}"] or 0) / (totals[f"cases_{fold}"] or 1)
        observed = F.col(f"blocks_{fold}") - own_cases * F.col("blocked_share")
        expected = (F.col(f"cases_{fold}") - own_cases) * base_rate
        lift = F.zeroifnull(
            F.ln((observed + BLOCKED_PRIOR_COUNT) / (expected + BLOCKED_PRIOR_COUNT))
        )
        return F.array(F.sum(lift), F.max(lift))

    return (
        join_spread(
            occurrences, materialize(token_stats, "tokens"), ["token"], "owners", "left"
        )
        .groupBy(*df.drop("cases", "own_cases", "blocked_share").columns)
        .agg(F.array(*map(aggregate_lifts, range(num_folds))).alias(output_column))
    )
