"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and the number of iterations is polylogarithmic in the component size, even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.operators.skew import skew_join
from griya.runtime import Scratch, TableSize, checkpointed, checkpoint_and_measure


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return one row per connected `node`, with its `component` (the minimum node ID) and the component's `size`."""
    edges, size = compute_star_edges(input_edges, src_col, dst_col)
    roots = edges.groupBy("low").agg(F.expr("count(*) + 1 AS size"))
    members = skew_join(edges, roots, ["low"], "inner", size).selectExpr(
        "high AS node", "low AS component", "size"
    )
    return members.union(roots.selectExpr("low", "low", "size"))


def compute_star_edges(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, TableSize]:
    """Return the edges from each non-root node (`high`) to its component's minimum node (`low`), and their table size."""
    edges = input_edges.where(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    with Scratch(input_edges.sparkSession) as scratch:
        while True:
            edges, size = checkpoint_and_measure(edges.distinct(), scratch.table)
            scratch.release(keep_last=1)
            unconverged_nodes, unconverged_size = checkpoint_and_measure(
                _find_unconverged_nodes(edges)
            )
            if not unconverged_size.rows:
                return checkpointed(edges), size
            edges = _small_star(
                _large_star(edges, unconverged_nodes, unconverged_size), size
            )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star, each with its minimum neighbour."""
    return (
        edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr("min(neighbour) AS lowest"), F.expr("count(*) AS degree"))
        .where("lowest < node AND degree > 1")
        .drop("degree")
    )


def _large_star(
    edges: DataFrame, unconverged_nodes: DataFrame, size: TableSize
) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges, unconverged_nodes.withColumnRenamed("node", "low"), ["low"], within=size
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, size: TableSize) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum among them."""
    multi_parent_nodes = (
        edges.groupBy("high")
        .agg(F.expr("min(low) AS lowest"), F.expr("max(low) AS highest"))
        .where("lowest < highest")
        .drop("highest")
    )
    joined_df = skew_join(edges, multi_parent_nodes, ["high"], within=size)
    return joined_df.selectExpr(
        "IF(lowest < low, low, high) AS high", "coalesce(lowest, low) AS low"
    )
