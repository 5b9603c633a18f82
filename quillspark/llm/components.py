"""Connected components of a link table, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Join each ``a`` of a link table to the smallest node among itself and its partners (column m)."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and component (the smallest node of the component).

    ``links`` has columns a and b. Alternately, larger partners of a node are
    linked to its smallest partner, then smaller partners are; after a number
    of passes that grows with the logarithm of the longest chain, every node is
    linked to its component's smallest node alone. Each pass is a stored table.
    """
    links = links.select("a", "b").where("a != b")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        joined = _to_smallest(large.where("a != b").distinct())
        links = stored(joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                       .where("a != b").distinct(), "components")
        ends = links.select("a").union(links.select("b").distinct())
        if ends.groupBy("a").count().where("count > 1").isEmpty():
            break  # every node has one link, to a node that has none
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
