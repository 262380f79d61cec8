"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcycles.llm.lineage import saved


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links ``a``-``b``; the root is the smallest node that can be reached.

    Nodes are integers.  Each round hangs all neighbours of a node onto the smallest one, first those above the node,
    then those below it, until every node hangs on its root; rounds grow with the logarithm of the longest path.
    A node's neighbours are reduced to their minimum before they are shuffled, and never gathered in one place.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(lower.union(least).distinct())
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            break
        state = new
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
