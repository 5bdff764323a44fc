"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), long numbers; the component is its smallest node.

    Each pass moves every node onto its smallest neighbour and rewrites the
    links accordingly, so the links shrink until none is left. "Smallest" goes
    by a hash while links are followed: in the order of the nodes themselves
    a chain of rising numbers would lose one link a pass, in random order it
    loses a fixed share. The hash of one long number is reversible, so no two
    nodes meet in one. Nothing is gathered on the driver.
    """
    def hashed(name: str) -> Column:
        return F.xxhash64(F.col(name).cast("long")).alias(name)

    links = links.filter("a <> b")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = stored(nodes.select("node", hashed("node").alias("place")), "labels")
    links = stored(links.select(hashed("a"), hashed("b")).distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        onto = stored(both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("from"), F.least("a", "least").alias("to")), "steps")
        labels = stored(labels.join(onto, labels["place"] == onto["from"], "left").select(
            "node", F.coalesce("to", "place").alias("place")), "labels")
        moved = links.join(onto, links["a"] == onto["from"]).select(F.col("to").alias("a"), "b")
        moved = moved.join(onto, moved["b"] == onto["from"]).select("a", F.col("to").alias("b"))
        links = stored(moved.filter("a <> b").distinct(), "links")
    least = labels.groupBy("place").agg(F.min("node").alias("component"))
    return stored(labels.join(least, "place").select("node", "component"), "components")
