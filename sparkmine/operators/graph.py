"""Connected components of an undirected graph by iterated minimum labels.

Each node starts with its own id as label and repeatedly takes the smallest
label among itself and its neighbours; after each round it also takes the
label of its label (pointer jumping), which shortens long chains, so the
number of rounds grows with the logarithm of the diameter rather than the
diameter.  Labels are always ids of nodes in the same component, so the
fixed point is each component's smallest id.  Every round is checkpointed
so lineage stays short and a lost executor recomputes one round, not the
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest node id in the node's component.

    ``nodes`` has column id; ``edges`` has columns src and dst.  Runs one
    small job per round to test for convergence.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["src"] == labels["id"]).select(F.col("dst").alias("id"), "label")
        spread = labels.union(offered).groupBy("id").agg(F.min("label").alias("label"))
        hop = spread.alias("n").join(spread.alias("p"), F.col("n.label") == F.col("p.id"), "left").select(
            F.col("n.id").alias("id"), F.least(F.col("n.label"), F.coalesce(F.col("p.label"), F.col("n.label"))).alias("label")
        )
        new = hop.checkpoint(eager=True)
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), "id")
            .filter(F.col("label") < F.col("_old")).limit(1).count()
        )
        labels = new
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))
