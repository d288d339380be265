"""Connected components of a graph that is kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainscope.session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for the ends of ``edges``
    (``a``, ``b``).

    Each turn gives every node the smallest label around it, then that label's own label, so
    the turns grow with the logarithm of the longest path. Every turn is written to the shared
    folder; labels are the only state, and none of it comes to the driver.
    """
    both = reliable_checkpoint(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                               .where("a <> b").distinct(), "edges")
    labels = reliable_checkpoint(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        moved = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("up"))
        ends = labels.select(F.col("node").alias("up"), F.col("component").alias("end"))
        moved = reliable_checkpoint(moved.join(ends, "up", "left").select(
            "node", "old", F.least("up", "end").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
