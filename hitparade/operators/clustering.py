"""K-means from given initial assignments, run on many independent groups of points at once."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.vectors import squared_distance

log = logging.getLogger(__name__)


def refine_clusters(
    points: DataFrame, group_col: str, dimensions: int, max_iterations: int = 300
) -> DataFrame:
    """Refine ``cluster_id`` within each group by assigning each ``vector`` to its nearest centroid.

    No iteration increases the sum of squared distances, so the result is at least as good as the
    initial assignment, which MLlib's randomly initialized k-means cannot guarantee. Iterates until
    the centroids converge. ``max_iterations`` is only a safeguard, and reaching it logs a warning.

    ``points`` is read once per iteration and should be materialized. Only the centroids are
    collected to the driver, one per group and initial cluster, so the caller must bound both.
    """
    # Round away floating-point summation error so that identical clusters have equal centroids.
    means_sql = ", ".join(
        f"round(avg(vector[{index}]), 12)" for index in range(dimensions)
    )
    distances_sql = f"transform(centres, c -> ({squared_distance('vector', 'c.centre')}, c.cluster_id))"
    unassigned = points.drop("cluster_id")
    previous_centroids = None
    for _ in range(max_iterations):
        group_centroids = (
            points.groupBy(group_col, "cluster_id")
            .agg(F.expr(f"array({means_sql}) AS centre"))
            .groupBy(group_col)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(cluster_id, centre))) AS centres"
                )
            )
        )
        centroids = group_centroids.toArrow().sort_by(group_col)
        if centroids.num_rows == 0 or centroids == previous_centroids:
            return points
        centroids_df = points.sparkSession.createDataFrame(
            centroids, group_centroids.schema
        )
        points = (
            unassigned.join(F.broadcast(centroids_df), group_col)
            .withColumn("cluster_id", F.expr(f"array_min({distances_sql}).cluster_id"))
            .drop("centres")
        )
        previous_centroids = centroids
    log.warning("clusters were still moving after %d passes", max_iterations)
    return points
