"""Set similarity join for small sets that avoids an all-pairs comparison.

The input has a unique ``set_id``, an array of distinct ``items`` and two overlap thresholds:
``min_shared`` applies against any other set, and ``min_shared_as_smaller`` against a larger one.
They must satisfy ``1 <= min_shared <= min_shared_as_smaller``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_overlapping_pairs(sets: DataFrame) -> DataFrame:
    """Return the pairs of sets that meet both sets' overlap thresholds.

    The result has ``id_a`` < ``id_b``, the intersection ``shared`` and the union ``all_items``.
    """
    smaller = sets.selectExpr(
        "set_id AS smaller", "items AS few", "min_shared_as_smaller"
    )
    larger = sets.selectExpr("set_id AS larger", "items AS many", "min_shared")
    return (
        generate_candidate_pairs(sets)
        .join(smaller, "smaller")
        .join(larger, "larger")
        .withColumn("shared", F.array_intersect("few", "many"))
        .filter("size(shared) >= greatest(min_shared, min_shared_as_smaller)")
        .selectExpr(
            "least(smaller, larger) AS id_a",
            "greatest(smaller, larger) AS id_b",
            "shared",
            "array_union(few, many) AS all_items",
        )
    )


def generate_candidate_pairs(sets: DataFrame) -> DataFrame:
    """Return candidate ID pairs as ``smaller`` and ``larger``, compared by set size and then ID.

    If two sets share ``n`` items, the rarest of them is not among the ``n - 1`` most frequent of
    either (the prefix filter of Chaudhuri et al., 2006, and Xiao et al., 2008). Those are excluded
    from the join, so items present in nearly every set do not cause a join explosion.
    """
    set_items = sets.withColumns(
        {"size": F.size("items"), "item": F.explode("items")}
    ).drop("items")
    item_counts = set_items.groupBy("item").agg(F.count("*").alias("holders"))
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("holders"), "item")
    ranked_items = (
        set_items.join(item_counts.filter("holders > 1"), "item")
        .withColumn("place", F.row_number().over(frequency_window))
        .withColumn("set", F.struct("size", "set_id"))
    )
    return (
        ranked_items.filter("place >= min_shared_as_smaller")
        .selectExpr("item", "set AS a")
        .join(
            ranked_items.filter("place >= min_shared").selectExpr("item", "set AS b"),
            "item",
        )
        .filter("a < b")
        .selectExpr("a.set_id AS smaller", "b.set_id AS larger")
        .distinct()
    )
