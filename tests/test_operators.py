"""Test general-purpose operators against brute-force reference results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitparade.operators import joins
from hitparade.operators.clustering import refine_clusters
from hitparade.operators.components import connected_components
from hitparade.operators.heavy_hitters import heavy_hitters
from hitparade.operators.numbering import add_global_row_number
from hitparade.operators.overlap import generate_candidate_pairs, find_overlapping_pairs
from tests.helpers import as_multiset, configured, create_df

SETS_SCHEMA = "set_id INT, items ARRAY<INT>, min_shared INT, min_shared_as_smaller INT"
TEXTS_SCHEMA = "part STRING, text STRING"


def test_null_keys_match_only_in_the_same_column(spark):
    colliding_keys = [("a", None), (None, "a")]
    left_df = create_df(
        spark, TEXTS_SCHEMA, [*colliding_keys, (None, None), ("", None)]
    )
    right_df = create_df(spark, TEXTS_SCHEMA, [colliding_keys[0], (None, None)])
    assert as_multiset(
        joins.join_null_safe(left_df, right_df, ["part", "text"])
    ) == as_multiset(right_df)
    unmatched_df = joins.join_null_safe(
        left_df, right_df, ["part", "text"], "left_anti"
    )
    assert as_multiset(unmatched_df) == as_multiset([colliding_keys[1], ("", None)])
    with pytest.raises(TypeError):
        joins.join_null_safe(left_df, create_df(spark, "part INT", []), ["part"])


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, monkeypatch, how, null_safe
):
    df = create_df(
        spark, TEXTS_SCHEMA, [("x", "a"), ("x", "a"), ("y", "b"), (None, "c")] * 5
    )
    lookup_df = create_df(
        spark, "part STRING, value INT", [("x", 1), ("x", 2), (None, 3), ("z", 4)]
    )
    reference_join = joins.join_null_safe if null_safe else type(df).join
    expected = as_multiset(reference_join(df, lookup_df, ["part"], how))
    assert (
        as_multiset(joins.join_lookup(df, lookup_df, ["part"], how, null_safe))
        == expected
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert (
        as_multiset(joins.join_lookup(df, lookup_df, ["part"], how, null_safe))
        == expected
    )


def test_duplicate_rows_are_salted_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    duplicates_df = spark.range(0, 16_000, 1, 16).selectExpr("id DIV 16000 AS key")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_lookup(
            duplicates_df, spark.range(3).toDF("key"), ["key"]
        )
        partition_sizes = as_multiset(joined_df.select(F.spark_partition_id())).values()
        joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) <= 5000


def test_unmatched_rows_skip_shuffle_in_large_lookup_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(0, 20_000, 1, 1)
    unmatched_df = joins.join_lookup(df, spark.range(0, 20_000, 2), ["id"], "left_anti")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = as_multiset(
            unmatched_df.select(F.spark_partition_id())
        ).values()
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) > 9990


def test_only_hot_keys_are_salted_based_on_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)
    df = spark.range(0, 16_000, 1, 16).selectExpr("if(id < 3, id, 9) AS key")
    key_counts_df = create_df(spark, "key BIGINT, size INT", [(9, 15_997), (1, 1)])
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, conf):
        joined_df = joins.join_spread(df, key_counts_df, ["key"], "size", "left")
        assert as_multiset(joined_df) == as_multiset(
            df.join(key_counts_df, "key", "left")
        )
        assert (
            max(as_multiset(joined_df.select(F.spark_partition_id())).values()) <= 5000
        )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_finds_all_overlapping_pairs_despite_items_common_to_all_sets(spark):
    rng = random.Random(4)
    sets = [
        (n, [-1, -2, *rng.sample(range(25), rng.randrange(10))], rng.randint(1, 6))
        for n in range(60)
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(sets, 2)
        if len({*a[1]} & {*b[1]}) >= max(a[2], b[2])
    ]
    pairs_df = find_overlapping_pairs(
        create_df(spark, SETS_SCHEMA, [(*row, row[2]) for row in sets])
    )
    assert as_multiset(pairs_df.select("id_a", "id_b")) == as_multiset(expected)


def test_items_common_to_all_sets_generate_no_candidate_pairs(spark):
    sets = [(n, [-1, -2, -3, *range(n * 9, n * 9 + 9)], 3, 4) for n in range(3000)]
    sets.append((-1, [*sets[7][1], -4], 3, 5))
    assert as_multiset(
        generate_candidate_pairs(create_df(spark, SETS_SCHEMA, sets))
    ) == as_multiset([(7, -1)])


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, n) for n in range(200, 250))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300)]
    result = connected_components(create_df(spark, "id_a INT, id_b INT", edges))
    nodes = {node for edge in edges for node in edge}
    assert as_multiset(result) == as_multiset(
        (node, node // 100 * 100) for node in nodes
    )


def test_connected_components_handles_salted_hubs_in_any_id_order(spark):
    edges = [(hub, hub // 100 * 100 + n) for hub in (0, 150, 299) for n in range(100)]
    edges += [(99, 399), (399, 398)]
    result = connected_components(
        create_df(spark, "id_a INT, id_b INT", edges), edges_per_salt=8
    )
    star_components = [(node, node // 100 * 100) for node in range(300)]
    assert as_multiset(result) == as_multiset([*star_components, (398, 0), (399, 0)])


def test_heavy_hitters_stay_within_error_bounds_when_most_items_are_evicted(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice("xxy"), str(int(rng.paretovariate(0.4))), rng.choice([1, 1, 9]))
        for _ in range(20_000)
    ]
    df = create_df(spark, f"{TEXTS_SCHEMA}, weight BIGINT", rows).repartition(2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        result = heavy_hitters(
            df, "part", "text", "weight", counters=30, buffer_rows=900
        )
        estimates = {(row.part, row.text): row.weight for row in result.collect()}
    totals, group_totals = Counter(), Counter()
    for part, text, weight in rows:
        totals[part, text] += weight
        group_totals[part] += weight
    assert len(estimates) <= 2 * 2 * 30 < len(totals) / 5
    for key, total in totals.items():
        assert 0 <= total - estimates.get(key, 0) <= group_totals[key[0]] / 31


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(7).sample(range(5000), 5000)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_df(spark, "value INT", [(value,) for value in values])
        numbered_df = add_global_row_number(df, F.desc("value"), name="place")
    assert as_multiset(numbered_df) == as_multiset(
        (5000 - value, value) for value in values
    )


def test_clusters_converge_to_blobs_within_each_group(spark):
    noise = np.random.default_rng(8).integers(-5, 5, 80).tolist()
    rows = [
        (part, n % 2, offset + 100 * (n % 2) + noise[n], n % 2 if n > 20 else 0)
        for part, offset in (("x", 0), ("y", 100))
        for n in range(80)
    ]
    points_df = create_df(spark, "part STRING, blob INT, x INT, cluster_id INT", rows)
    result = refine_clusters(
        points_df.withColumn("vector", F.expr("array(double(x))")), "part", 1, 5
    )
    assert as_multiset(result.select("blob", "cluster_id")) == {(0, 0): 80, (1, 1): 80}
