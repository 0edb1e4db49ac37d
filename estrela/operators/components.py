"""Connected components of a bipartite graph between keys and the values they share.

Each key starts labelled with itself. A round sends every key's label to the values it touches, takes
the least label per value, sends it back to the keys, and then lets every key jump to its label's
label (pointer jumping), which shortens long chains quickly. Rounds repeat until no label changes;
the fixed point labels every key with the least key of its component.

All work is joins and grouped minimums, so it spreads over the cluster: a value shared by very many
keys is reduced by partial aggregation before its shuffle. Each round's labels are checkpointed to
the session's checkpoint folder, so lineage stays short and lost executors recompute one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.operators.joins import hot_keys, hot_keys_by_column, skew_safe_join
from estrela.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", via: str = "via") -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has one column ``node``; ``edges`` links a ``node`` to a shared value ``via``. Two nodes
    are connected when they share a value, transitively. Labels only ever get smaller, so the rounds end.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).where(
        F.col("n").isNotNull() & F.col("v").isNotNull()
    ).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct().select(
        "n", F.col("n").alias("label")
    ).checkpoint()
    # Nodes with very many values, and values shared by very many nodes, do not change between rounds.
    hot = hot_keys_by_column(links, ["n", "v"])
    hot_nodes, hot_values = hot["n"], hot["v"]
    while True:
        by_value = skew_safe_join(links, labels, "n", "inner", hot=hot_nodes).groupBy("v").agg(
            F.min("label").alias("vl")
        )
        offered = skew_safe_join(links, by_value, "v", "inner", hot=hot_values).groupBy("n").agg(
            F.min("vl").alias("offer")
        )
        moved = labels.join(offered, "n", "left").select(
            "n", F.least("label", F.coalesce("offer", "label")).alias("label")
        ).checkpoint()  # both sides of the next join read it
        # A large component gives many nodes the same label: that label is a hot key here. Hot
        # labels are read from the stored labels of the previous round, which is a cheap scan; the
        # join is right for any list, and a label that just became hot is caught a round later.
        parent = moved.select(F.col("n").alias("label"), F.col("label").alias("parent_label"))
        jumped = skew_safe_join(moved, parent, "label", "left", hot=hot_keys(labels, "label")).select(
            "n", F.least("label", F.coalesce("parent_label", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "before"), "n").where(
            F.col("label") != F.col("before")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("cluster"))
