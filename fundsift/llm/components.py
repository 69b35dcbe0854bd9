"""Connected components of a graph with numeric node IDs."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, greatest, least, lit

from fundsift.operators.skew import HotKeys
from fundsift.sources.scratch import IterationState


def _with_parents(edges: DataFrame, edge_count: int) -> DataFrame:
    """Add the parent of each edge endpoint: its smallest target, or itself if it has none."""
    parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
    joined = edges
    for join_key, other_key in (("node", "target"), ("target", "node")):
        lookup = parents.selectExpr(
            f"node AS {join_key}", f"parent AS {join_key}_parent"
        )
        joined = HotKeys.find(edges, [join_key], edge_count).join(
            joined, lookup, [other_key]
        )
    return joined.withColumn("target_parent", coalesce("target_parent", "target"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges are directed from the larger node to the smaller one. Each iteration replaces every edge
    with one between its endpoints' parents and points every node at its grandparent (pointer
    jumping), halving path lengths until every component is a star. High-degree nodes are spread
    across tasks to avoid skew.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("target")
    )
    edges = edges.withColumn("moved", lit(True))
    state = IterationState()
    while True:
        grouped = edges.filter("node != target").groupBy("node", "target")
        observation = Observation()
        metrics = (count("*").alias("edges"), count_if("moved").alias("moved"))
        edges = state.advance(
            grouped.agg(F.max("moved").alias("moved")).observe(observation, *metrics)
        )
        if not observation.get["moved"]:
            return edges.selectExpr("node", "target AS root")
        edges = _with_parents(edges, observation.get["edges"]).selectExpr(
            """stack(2,
                greatest(node_parent, target_parent), least(node_parent, target_parent),
                if(target = node_parent, node, NULL), target_parent
            ) AS (node, target)""",
            "node_parent != target_parent AS moved",
        )
