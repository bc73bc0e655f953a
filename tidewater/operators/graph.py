"""Connected components of an undirected graph held as an edge frame.

Min-label propagation with pointer jumping: every node starts with its own
id as label; each round a node takes the smallest label among itself and
its neighbours, then jumps to its label's label. Rounds are joins and
``min`` aggregations (combined map-side, so a hub with a huge degree costs
one partial row per task). Lineage is cut every round by checkpointing into
the session's shared checkpoint folder, so a lost executor recomputes at
most one round. The loop ends when no label changes; the number of rounds
grows with the logarithm of the component diameter thanks to the jumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has columns ``src`` and ``dst`` (either direction); ``nodes``
    (column ``id``) adds isolated nodes. Returns (id, component).
    """
    shared_dir(spark)
    und = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    ids = und.select(F.col("src").alias("id"))
    if nodes is not None:
        ids = ids.union(nodes.select("id"))
    labels = ids.distinct().select("id", F.col("id").alias("label")).checkpoint()
    changed = 1
    while changed:
        neighbour = (und.join(labels, und["src"] == labels["id"])
                     .select(F.col("dst").alias("id"), F.col("label")))
        best = labels.union(neighbour).groupBy("id").agg(F.min("label").alias("label"))
        hop = best.select(F.col("id").alias("hop_id"), F.col("label").alias("hop_label"))
        jumped = (best.join(hop, F.col("label") == F.col("hop_id"), "left")
                  .select("id", F.least(F.col("label"), F.coalesce(F.col("hop_label"), F.col("label")))
                          .alias("label")))
        jumped = jumped.checkpoint()
        old = labels.select("id", F.col("label").alias("old_label"))
        changed = (jumped.join(old, "id").where(F.col("label") != F.col("old_label")).limit(1).count())
        labels = jumped
    return labels.select("id", F.col("label").alias("component"))


def families(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Contract families from (contract_number, related_number) links.

    Every non-NULL contract number is a node, every non-NULL pair an edge
    (its related number becomes a node too). Returns one row per node:
    contract_number, family_id (smallest number in the family, byte
    order), family_size.
    """
    nodes = links.where(F.col("contract_number").isNotNull()).select(F.col("contract_number").alias("id")).union(
        links.where(F.col("contract_number").isNotNull() & F.col("related_number").isNotNull())
        .select(F.col("related_number").alias("id")))
    edges = links.where(F.col("contract_number").isNotNull() & F.col("related_number").isNotNull()).select(
        F.col("contract_number").alias("src"), F.col("related_number").alias("dst"))
    comp = connected_components(spark, edges, nodes)
    sizes = comp.groupBy("component").agg(F.count("*").alias("family_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("contract_number"), F.col("component").alias("family_id"), "family_size")
