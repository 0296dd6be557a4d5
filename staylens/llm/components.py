"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each linked node: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b`` (same type), one row per undirected link.  Each
    round takes the smallest label among neighbours and then follows labels one step further,
    so long chains need few rounds.  Links and labels stay distributed; each round is written
    as a table in the shared checkpoint folder.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")))
    labels = written(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        nearer = (both.join(labels, both.b == labels.node).groupBy("a")
                  .agg(F.min("component").alias("near")))
        own = (labels.join(nearer, labels.node == nearer.a)
               .select("node", F.col("component").alias("before"),
                       F.least("component", "near").alias("component")))
        own = written(own)
        ahead = own.select(F.col("node").alias("via"), F.col("component").alias("further"))
        stepped = written(own.join(ahead, own.component == ahead.via)
                              .select("node", "before", F.least("component", "further").alias("component")))
        labels = stepped.select("node", "component")
        if stepped.where("component != before").isEmpty():
            return labels
