"""Connected components of a graph given as an edge DataFrame.

Used to find clients linked by shared account numbers and users linked by
shared trading logins.  Edges come from grouping: every member of a group is
linked to the group's smallest member (a star per group), so a group of
``k`` members yields ``k - 1`` edges, never ``k * k`` pairs.

Labels are found by iterative minimum-label propagation with pointer
jumping: each round a node takes the smallest label among itself and its
neighbours, then the label of its label.  Labels only ever decrease and stay
inside the component, and the loop stops when a round changes nothing, at
which point every node carries its component's smallest id.  Pointer jumping
keeps the number of rounds near the logarithm of the component diameter.
Each round's labels are checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import work_root


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Undirected edges ``(src, dst)`` linking each group's members to its smallest member."""
    m = memberships.select(F.col(group).alias("g"), F.col(member).alias("v")).filter(
        F.col("g").isNotNull() & F.col("v").isNotNull()).distinct()
    hub = m.groupBy("g").agg(F.min("v").alias("hub"))
    edges = m.join(hub, "g").filter(F.col("v") != F.col("hub")).select(
        F.col("v").alias("src"), F.col("hub").alias("dst"))
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node touching an edge; the label is the component's smallest node id."""
    spark = edges.sparkSession
    work_root(spark)
    edges = edges.select("src", "dst").checkpoint()
    labels = (edges.groupBy(F.col("src").alias("node"))
              .agg(F.least(F.min("dst"), F.col("src")).alias("label"))
              .checkpoint())
    while True:
        # Smallest label among the node's own and its neighbours'.
        via_neighbours = (edges.join(labels.withColumnRenamed("node", "dst")
                                     .withColumnRenamed("label", "nl"), "dst")
                          .groupBy(F.col("src").alias("node")).agg(F.min("nl").alias("nl")))
        stepped = (labels.join(via_neighbours, "node", "left")
                   .select("node", F.col("label").alias("before"),
                           F.least("label", F.coalesce("nl", "label")).alias("label")))
        # Pointer jumping: adopt the label of the current label.
        jumped = (stepped.join(stepped.select(F.col("node").alias("label"), F.col("label").alias("ll")),
                               "label", "left")
                  .select("node", "before", F.least("label", F.coalesce("ll", "label")).alias("label"))
                  .checkpoint())
        labels = jumped.select("node", "label")
        if jumped.filter("label != before").isEmpty():
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component_id, component_size)`` for every node touching an edge.

    ``component_id`` is the smallest node id of the component.
    """
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component_id"), F.col("component_size").cast("long"))
