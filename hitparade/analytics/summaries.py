"""Analytics based on compact per-domain sketches and histograms instead of page-level data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.functions.clock import calendar_periods, view_date
from hitparade.operators.heavy_hitters import heavy_hitters
from hitparade.operators.joins import fits_broadcast
from hitparade.operators.overlap import find_overlapping_pairs
from hitparade.operators.pages import (
    drop_null_page_keys,
    exclude_blocklisted_totals,
    sum_unblocked_views,
    filter_positive_views,
)
from hitparade.operators.ranking import top_k_exact
from hitparade.schemas import PAGE_KEYS
from hitparade.settings import DEFAULT_TOP_RANK
from hitparade.sinks.tables import PartitionedTable
from hitparade.storage import materialize

QUANTILES_PER_MILLE = {"p50": 500, "p90": 900, "p99": 990, "p999": 999}


def estimate_top_pages(
    counts: DataFrame,
    blocklist: DataFrame,
    k: int = DEFAULT_TOP_RANK,
    num_counters: int = 2000,
) -> DataFrame:
    """Estimate up to ``k`` top pages per domain using a heavy-hitters sketch.

    Each page is undercounted by at most 1/``num_counters`` of its domain's views. Raw rows are
    never shuffled: a blocklist too large to broadcast is joined to the aggregated page totals.
    """
    rows = drop_null_page_keys(filter_positive_views(counts))
    if fits_broadcast(blocklist):
        rows = exclude_blocklisted_totals(rows, F.broadcast(blocklist))
    else:
        rows = sum_unblocked_views(rows, blocklist)
    estimates = heavy_hitters(rows, *PAGE_KEYS, "count_views", num_counters)
    top_estimates = top_k_exact(estimates, ["domain_code"], k)
    return top_estimates.selectExpr(*PAGE_KEYS, "count_views AS estimated_views")


class DistinctPageSketches:
    """A table with one HyperLogLog sketch of titles per day and domain, partitioned by date.

    Each sketch uses at most 16 KB and has a relative error of about 0.8%. Merging sketches adds no
    error, so monthly and yearly estimates do not require rescanning the counts.
    """

    LOG2_REGISTERS = 14

    def __init__(self, spark: SparkSession, path: str):
        schema = "view_date DATE, domain_code STRING, titles BINARY"
        self._table = PartitionedTable(spark, path, schema, ["view_date"])

    def store(self, counts: DataFrame) -> None:
        """Overwrite the sketch partitions for the dates present in ``counts``."""
        # Hash the titles first because the sketch ignores empty strings.
        title_sketch = F.hll_sketch_agg(
            F.xxhash64("page_title"), self.LOG2_REGISTERS
        ).alias("titles")
        self._table.replace(
            drop_null_page_keys(counts)
            .groupBy(view_date(), "domain_code")
            .agg(title_sketch)
        )

    def estimates(self) -> DataFrame:
        """Estimate each domain's distinct title count per day, month and year."""
        return (
            self._table.read()
            .select("*", calendar_periods("view_date", "day", "month", "year"))
            .groupBy("grain", "period_start", "domain_code")
            .agg(
                F.hll_sketch_estimate(F.hll_union_agg("titles")).alias(
                    "estimated_pages"
                )
            )
        )


def view_quantiles(counts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Compute the median and upper quantiles of unblocked pages' hourly view counts per domain.

    Counts are small integers, so a histogram is exact, mergeable and about as compact as a quantile
    sketch. Titles are shuffled only when the blocklist is too large to broadcast.
    """
    values = counts.filter("count_views IS NOT NULL")
    if fits_broadcast(blocklist):
        values = exclude_blocklisted_totals(
            values.withColumn("count", F.lit(1)), F.broadcast(blocklist)
        )
    else:
        values = exclude_blocklisted_totals(
            values.groupBy(*PAGE_KEYS, "count_views").count(), blocklist
        )
    histogram = values.groupBy("domain_code", "count_views").agg(
        F.sum("count").alias("count")
    )
    domain_window = Window.partitionBy("domain_code")
    cumulative = histogram.withColumns(
        {
            "value_count": F.sum("count").over(domain_window),
            "up_to": F.sum("count").over(domain_window.orderBy("count_views")),
        }
    )
    quantiles = (
        F.expr(
            f"min(count_views) FILTER (WHERE up_to * 1000 >= value_count * {per_mille}) AS {name}"
        )
        for name, per_mille in QUANTILES_PER_MILLE.items()
    )
    return cumulative.groupBy("domain_code", "value_count").agg(*quantiles)


def estimate_domain_overlap(
    counts: DataFrame, min_overlap: float = 0.2, sketch_size: int = 1000
) -> DataFrame:
    """Find domain pairs whose title sets have an estimated Jaccard similarity >= ``min_overlap``.

    Each domain's sketch holds its ``sketch_size`` largest title hashes. The largest hashes of two
    merged sketches are a random sample of the union (Broder, 1997), so the standard error is at
    most ``0.5 / sqrt(sketch_size)``. The result is exact when the union fits in the sketch.
    """
    hashes = drop_null_page_keys(counts).select(
        "domain_code", F.xxhash64("page_title").alias("hash")
    )
    sketches = (
        top_k_exact(
            hashes.distinct(), ["domain_code"], sketch_size, "hash", tie_break=()
        )
        .groupBy(F.col("domain_code").alias("set_id"))
        .agg(F.collect_list("hash").alias("items"))
    )

    def compute_min_shared(min_sample_size: Column) -> Column:
        return F.greatest(F.ceil(min_sample_size * min_overlap - 1e-9), F.lit(1))

    # If the other set is at least as large, the union at the threshold is nearly twice this set.
    min_union_size = F.size("items") * 2 / (1 + min_overlap)
    thresholds = {
        "min_shared": compute_min_shared(F.size("items")),
        "min_shared_as_smaller": compute_min_shared(
            F.least(min_union_size, F.lit(sketch_size))
        ),
    }
    sample = F.slice(F.sort_array("all_items", asc=False), 1, sketch_size)
    return (
        find_overlapping_pairs(
            materialize(sketches.withColumns(thresholds), "title-sketches")
        )
        .withColumn("sample", sample)
        .selectExpr(
            "id_a AS domain_a",
            "id_b AS domain_b",
            "size(array_intersect(sample, shared)) / size(sample) AS estimated_overlap",
        )
        .filter(F.col("estimated_overlap") >= min_overlap)
    )
