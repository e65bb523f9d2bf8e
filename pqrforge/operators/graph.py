"""Connected components of per-topology bond graphs, as Spark joins.

Each round propagates the smallest label across every edge and then lets
each node jump twice to its label's label (pointer jumping), which shortens
long chains geometrically.  A round is a few joins and aggregations over all
topologies at once; rounds stop when no label changes.  Labels are
checkpointed every round so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, group: str, node: str) -> DataFrame:
    """Label every (group, node) with the smallest node of its component.

    ``nodes`` has (group, node); ``edges`` has (group, a, b) and is taken as
    undirected.  Returns (group, node, component).
    """
    e = edges.select(group, F.col("a").alias("src"), F.col("b").alias("dst"))
    e = e.unionByName(e.select(group, F.col("dst").alias("src"), F.col("src").alias("dst")))
    e = e.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select(group, F.col(node).alias("v"), F.col(node).alias("c")).distinct() \
        .checkpoint(eager=True)
    while True:  # labels only ever fall, so the rounds end
        offered = e.join(labels.withColumnRenamed("v", "src"), [group, "src"]) \
            .select(group, F.col("dst").alias("v"), "c")
        spread = labels.unionByName(offered).groupBy(group, "v").agg(F.min("c").alias("c"))
        jumped = _jump(_jump(spread, group), group).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("c", "old"), [group, "v"]) \
            .filter(F.col("c") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select(group, F.col("v").alias(node), F.col("c").alias("component"))


def _jump(labels: DataFrame, group: str) -> DataFrame:
    """Replace each node's label by its label's label when that is smaller."""
    parent = labels.select(group, F.col("v").alias("c"), F.col("c").alias("cc"))
    return labels.join(parent, [group, "c"], "left").select(
        group, "v", F.least(F.col("c"), F.coalesce(F.col("cc"), F.col("c"))).alias("c"))


def bond_graph_components(top_atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    nodes = top_atoms.filter(F.col("atomnr").isNotNull()).select("topology_id", "atomnr").distinct()
    n = nodes.select("topology_id", F.col("atomnr").alias("_nr"))
    edges = bonds.select("topology_id", F.col("ai").alias("a"), F.col("aj").alias("b"))
    edges = edges.join(n.withColumnRenamed("_nr", "a"), ["topology_id", "a"], "left_semi") \
        .join(n.withColumnRenamed("_nr", "b"), ["topology_id", "b"], "left_semi")
    comp = connected_components(nodes, edges, "topology_id", "atomnr")
    sizes = comp.groupBy("topology_id", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, ["topology_id", "component"]).select(
        "topology_id", "atomnr", "component", "component_size")
