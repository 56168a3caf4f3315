"""Connected components of an edge table, without collecting any node's edges or any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from flowprofile.llm.joins import aggregate_for_skew_join
from flowprofile.runtime import iterate_until_converged


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each ``node`` with the smallest node it can reach, as ``component``.

    The smallest node of each component is omitted.

    Each iteration hooks every node to its minimum neighbour and moves both endpoints of every edge to their hooks.
    This preserves the components and halves long paths, so the iteration count is logarithmic in the longest path.
    """
    edges = pairs.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    star_edges = iterate_until_converged(
        _with_min_neighbours(edges),
        _contract_edges,
        "high_hook != low OR low_hook != low",
        "components",
    )
    return star_edges.select(col("high").alias("node"), col("low").alias("component"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    endpoints = array("high", greatest("high_hook", "low_hook"))
    return _with_min_neighbours(
        edges.select(
            explode(endpoints).alias("high"),
            least("high_hook", "low_hook").alias("low"),
        )
    )


def _with_min_neighbours(edges: DataFrame) -> DataFrame:
    edges = edges.where("high != low")
    min_neighbours = aggregate_for_skew_join(edges, ["high"], F.min("low"))
    return (
        edges.distinct()
        .join(min_neighbours.toDF("high", "high_hook"), "high")
        .join(min_neighbours.toDF("low", "low_hook"), "low", "left")
        .withColumn("low_hook", coalesce("low_hook", "low"))
    )
