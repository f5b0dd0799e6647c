"""Domain-level traffic rollups by language, site and platform, and clustering by title overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions import domains
from hitparade.functions.aggregates import sum_or_zero
from hitparade.functions.clock import view_date
from hitparade.operators.components import connected_components
from hitparade.operators.overlap import find_overlapping_pairs
from hitparade.operators.pages import drop_null_page_keys, filter_positive_views
from hitparade.plans.top_pages import top_pages
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.storage import materialize


def traffic_rollup(counts: DataFrame) -> DataFrame:
    """Roll up daily views, bytes and distinct pages by language, site and platform, with subtotals.

    ``detail_level`` is the number of these dimensions a row is grouped by. Each page belongs to one
    domain, so distinct page counts are computed once per domain and then summed.
    """
    dimensions = {
        "language_code": domains.language_code(),
        "site": domains.site(),
        "platform": domains.platform(),
    }
    per_domain = (
        counts.filter("domain_code IS NOT NULL")
        .groupBy(view_date(), "domain_code")
        .agg(
            F.sum("count_views").alias("views"),
            F.sum("total_response_size").alias("bytes"),
            F.count_distinct("page_title").alias("pages"),
        )
        .withColumns(dimensions)
    )
    subtotals = per_domain.rollup("view_date", *dimensions).agg(
        F.expr(f"{len(dimensions)} - bit_count(grouping_id()) AS detail_level"),
        sum_or_zero("views").alias("total_views"),
        sum_or_zero("bytes").alias("total_bytes"),
        F.sum("pages").alias("page_count"),
    )
    return subtotals.filter("detail_level >= 0").select(
        "view_date",
        "detail_level",
        *dimensions,
        "total_views",
        "total_bytes",
        "page_count",
    )


def cluster_domains(
    counts: DataFrame,
    blocklist: DataFrame,
    k: int = DEFAULT_TOP_RANK,
    min_shared: int = 5,
) -> DataFrame:
    """Cluster domains whose top ``k`` titles overlap, directly or transitively.

    Return each domain with its cluster's lowest domain code, cluster size and direct link count.
    """
    rankings = top_pages(
        drop_null_page_keys(filter_positive_views(counts)), blocklist, k=k, ties="break"
    )
    domain_sets = materialize(
        _group_identical_title_sets(materialize(rankings, "top-lists")), "domain-lists"
    )
    thresholds = dict.fromkeys(
        ["min_shared", "min_shared_as_smaller"], F.lit(min_shared)
    )
    distinct_sets = domain_sets.filter("domain_code = set_id").withColumns(thresholds)
    edges = materialize(
        find_overlapping_pairs(distinct_sets).select("id_a", "id_b"), "domain-links"
    )

    neighbour_counts = (
        edges.selectExpr("stack(2, id_a, id_b, id_b, id_a) AS (set_id, other)")
        .join(distinct_sets.selectExpr("set_id AS other", "copies"), "other")
        .groupBy("set_id")
        .agg(F.sum("copies").alias("neighbours"))
    )
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    assignments = (
        domain_sets.join(neighbour_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .withColumn("can_link", F.size("items") >= min_shared)
        .selectExpr(
            "domain_code",
            "if(can_link, coalesce(component, set_id), domain_code) AS family_code",
            "if(can_link, copies - 1 + zeroifnull(neighbours), 0) AS linked_domains",
        )
    )
    cluster_sizes = assignments.groupBy("family_code").agg(
        F.count("*").alias("family_size")
    )
    return assignments.join(cluster_sizes, "family_code").select(
        "domain_code", "family_code", "family_size", "linked_domains"
    )


def _group_identical_title_sets(rankings: DataFrame) -> DataFrame:
    """Collect the titles each domain shares with at least one other domain into ``items``.

    Domains with identical sets use their lowest domain code as ``set_id`` and are compared as a
    single set, so duplicate rankings do not produce a quadratic number of pairs.
    """
    title_frequencies = rankings.groupBy("page_title").agg(
        F.count("*").alias("holders")
    )
    shared_titles = (
        rankings.join(title_frequencies, "page_title")
        .groupBy("domain_code")
        .agg(
            F.expr(
                "sort_array(collect_list(page_title) FILTER (WHERE holders > 1)) AS items"
            )
        )
    )
    distinct_sets = shared_titles.groupBy("items").agg(
        F.min("domain_code").alias("set_id"), F.count("*").alias("copies")
    )
    return shared_titles.join(distinct_sets, "items")
