"""Connected components of a graph given as a table of links.

Every round points each node at the smallest neighbour it can see, first to the neighbours above
it, then to those below it, which halves the length of chains; a few rounds suffice even for
graphs with long paths. Each round is aggregated before it is shuffled and saved under the shared
folder, so a node with very many links is never gathered in one task and the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.session import save_and_reload


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    above = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    above = above.unionByName(lowest.filter("low < a").select("a", F.col("low").alias("b"))).distinct()
    floor = above.groupBy("a").agg(F.min("b").alias("low"))
    below = above.join(floor, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.unionByName(floor.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    The two columns must have one type that can be ordered. Links with a null end and links of a
    node to itself say nothing and are left out; repeated links count once.
    """
    x, y = F.col(a), F.col(b)
    edges = (links.filter(x.isNotNull() & y.isNotNull() & (x != y))
             .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    edges = save_and_reload(edges, "links")
    while True:
        # Done when each node has one link, and that to a node without a link of its own.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        open_ = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                 .filter("up > 1 or (up = 1 and down = 1)"))
        if open_.isEmpty():
            break
        edges = save_and_reload(_towards_smallest(edges), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
