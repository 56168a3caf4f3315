"""Number the nodes of reply trees in depth-first order, using only DataFrame operations.

A node's position is the sum of the offsets along its path from the root, where each node's offset from its parent
accounts for the subtrees of its earlier siblings. Subtree sizes and path sums are both computed by pointer
doubling in O(log depth) iterations. A conversation never has to be collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from flowprofile.operators.relational import add_running_totals
from flowprofile.runtime import iterate_until_converged

_HAS_ANCESTOR = "up IS NOT NULL"


def with_depth_first_order(edges_df: DataFrame) -> DataFrame:
    """Add the zero-based ``position`` within the conversation and ``depth`` to rows of ``node`` and ``parent``.

    Nodes are structs with a ``conv_id`` field. A root has a null parent. Roots and siblings are
    ordered by ``node``.
    """
    sizes_df = _subtree_sizes(edges_df).select("node", "parent", "size", "node.conv_id")
    cumulative_df = add_running_totals(
        sizes_df, ["conv_id", "parent"], ["node"], {"through": col("size")}
    )
    is_reply = isnotnull("parent").cast("long")
    offset = col("through") - col("size") + is_reply
    return _path_sums(
        cumulative_df.select(
            "node", "parent", offset.alias("position"), is_reply.alias("depth")
        )
    )


def _subtree_sizes(edges_df: DataFrame) -> DataFrame:
    """Compute each node's subtree size by pointer doubling.

    After ``k`` iterations, ``up`` is the ancestor ``2 ** k`` levels above, and ``size`` counts the node and its
    descendants fewer than ``2 ** k`` levels below.
    """

    def double_pointers(state_df: DataFrame) -> DataFrame:
        active_df = state_df.where(_HAS_ANCESTOR)
        ancestors_df = active_df.join(
            active_df.select("node", "up").toDF("up", "higher"), "up"
        )
        partials_df = (
            state_df.drop("up")
            .unionByName(
                active_df.select(col("up").alias("node"), "size"),
                allowMissingColumns=True,
            )
            .unionByName(
                ancestors_df.select("node", col("higher").alias("up")),
                allowMissingColumns=True,
            )
        )
        agg_exprs = (
            F.max("parent").alias("parent"),
            F.max("up").alias("up"),
            F.sum("size").alias("size"),
        )
        return partials_df.groupBy("node").agg(*agg_exprs)

    return iterate_until_converged(
        edges_df.selectExpr("node", "parent", "parent AS up", "1L AS size"),
        double_pointers,
        _HAS_ANCESTOR,
        "subtrees",
    )


def _path_sums(offsets_df: DataFrame) -> DataFrame:
    """Sum ``position`` and ``depth`` over each node and its ancestors. Partial sums cover the path below ``up``."""

    def double_pointers(state_df: DataFrame) -> DataFrame:
        ancestors_df = state_df.select(
            col("node").alias("up"), struct("position", "depth", "up").alias("above")
        )
        sum_exprs = {
            name: col(name) + col("above")[name] for name in ("position", "depth")
        }
        updated_df = (
            state_df.where(_HAS_ANCESTOR)
            .join(ancestors_df, "up")
            .withColumns({**sum_exprs, "up": col("above.up")})
        )
        return state_df.where("up IS NULL").unionByName(updated_df.drop("above"))

    return iterate_until_converged(
        offsets_df.withColumn("up", col("parent")),
        double_pointers,
        _HAS_ANCESTOR,
        "paths",
    ).drop("up")
