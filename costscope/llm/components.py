"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each id in ``links`` (a, b); a component is named by its smallest id.

    Each round pulls the neighbours of every node to the smallest one among them, first
    those above the node, then those below it. The number of rounds grows with the
    logarithm of the graph's size. It ends when every node is linked to its component's
    smallest id alone. A link of an id to itself, or to null, is left out.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("lowest"))
        raised = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        raised = raised.distinct()
        lowest = raised.groupBy("node").agg(F.min("low").alias("lowest"))
        lowered = raised.join(lowest, "node").where("low <> lowest").select(F.col("low").alias("node"), "lowest")
        stars = stored(lowest.unionByName(lowered).distinct().withColumnRenamed("lowest", "low"))
    roots = stars.select(F.col("low").alias("node")).distinct()
    return stars.unionByName(roots.select("node", F.col("node").alias("low"))).withColumnRenamed("low", "component")


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
