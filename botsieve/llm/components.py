"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.session import cut_lineage


def _hung_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them (or on the node, if it is smaller).

    With ``larger_only``, neighbours above the node move; otherwise the node and those below it.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a"), F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a and b): node, component (its smallest node).

    Alternates two steps that hang neighbours on smaller nodes until every component is
    a star, which takes a logarithmic number of passes. Each pass combines before its
    shuffle and is written to the checkpoint folder. Links of a node to itself and rows
    with a null end add nothing.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, seen = cut_lineage(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = cut_lineage(_hung_on_smallest(_hung_on_smallest(links, True), False), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
