"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    In every round a node takes the smallest label among its neighbours and then the label of
    that label, so the number of rounds grows with the logarithm of the longest chain. Labels
    are minima, aggregated before they are exchanged, and each round is written to the shared
    folder; no node's neighbours are ever gathered.
    """
    spark = links.sparkSession
    ends = links.select(links[a].alias("node"), links[b].alias("other")).where("node <> other")
    both = materialize(spark, ends.union(ends.select("other", "node")).distinct(), "component-links")
    labels = materialize(spark, both.groupBy("node").agg(F.min("other").alias("least"))
                         .select("node", F.least("node", "least").alias("component")), "component-labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        hooked = materialize(spark, labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")), "component-hooks")
        root = hooked.select(F.col("node").alias("component"), F.col("component").alias("root"))
        jumped = materialize(spark, hooked.join(root, "component").select(
            "node", "old", F.least("component", "root").alias("component")), "component-labels")
        if jumped.where("component <> old").isEmpty():
            return jumped.select("node", "component")
        labels = jumped.select("node", "component")
