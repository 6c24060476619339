"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node in ``links`` (columns ``a`` and ``b``).

    ``root`` is the smallest node of the component. Each round takes the smallest root
    among the neighbours and then jumps to that root's own root, so the number of
    rounds grows with the logarithm of the longest path. Rounds are checkpointed to
    shared storage.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = roots.select("node", F.least("node", "root").alias("root")).checkpoint()
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("root")
        )
        lower = lower.checkpoint()
        if lower.where("root <> before").isEmpty():
            return lower.select("node", "root")
        jump = lower.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = lower.join(jump, "root").select("node", F.col("above").alias("root")).checkpoint()
