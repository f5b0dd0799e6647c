"""Connected components of a graph of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.operators.joins import ROWS_PER_SALT, join_lookup
from hitparade.storage import materialize


def connected_components(
    input_edges: DataFrame, edges_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``id_a``-``id_b`` with its ``component``.

    A component is identified by its smallest node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shorten paths geometrically and never increase the edge
    count. Each iteration is materialized to truncate the lineage. A hub, a node with more than
    ``edges_per_salt`` edges, is salted across tasks in proportion to its degree.
    """
    edges = (
        input_edges.selectExpr(
            "greatest(id_a, id_b) AS high", "least(id_a, id_b) AS low"
        )
        .filter("high > low")
        .distinct()
    )
    while True:
        node_stats = _compute_node_stats(edges, edges_per_salt)
        has_inner_nodes, max_salts = node_stats.agg(
            F.bool_or("is_inner"), F.max("salts")
        ).first()
        if not has_inner_nodes:
            members = edges.selectExpr(
                "explode(array(high, low)) AS node", "low AS component"
            )
            return members.distinct()
        hubs = (
            materialize(node_stats.filter("salts > 1"), "hubs")
            if max_salts > 1
            else None
        )
        edges = materialize(
            _small_star(_large_star(edges, hubs), hubs), "component-edges"
        )


def _compute_node_stats(edges: DataFrame, edges_per_salt: int) -> DataFrame:
    """Compute each node's salt count and ``is_inner`` (has a smaller neighbor and degree > 1)."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner"),
        F.ceil(F.count("*") / edges_per_salt).alias("salts"),
    )


def _large_star(edges: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return _add_min_neighbor(edges, "low", hubs).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return (
        _add_min_neighbor(edges, "high", hubs)
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _add_min_neighbor(
    edges: DataFrame, endpoint_col: str, hubs: DataFrame | None
) -> DataFrame:
    """Add ``lowest``, the minimum neighbor of ``endpoint_col``, or null if it has no smaller one."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", endpoint_col)
    )
    if hubs is None:
        return edges.join(min_neighbors, endpoint_col, "left")
    salt_counts = hubs.select(F.col("node").alias(endpoint_col), "salts")
    # Include the partition ID in the salt, since large-star can make all of a hub's edges identical.
    salted = join_lookup(edges, salt_counts, [endpoint_col], "left").selectExpr(
        "high",
        "low",
        "pmod(xxhash64(high, low, spark_partition_id()), nvl(salts, 1)) AS salt",
    )
    replicated = join_lookup(
        min_neighbors, salt_counts, [endpoint_col], "left"
    ).selectExpr(
        endpoint_col, "lowest", "explode(sequence(0, nvl(salts, 1) - 1)) AS salt"
    )
    return salted.join(replicated, [endpoint_col, "salt"], "left").drop("salt")
