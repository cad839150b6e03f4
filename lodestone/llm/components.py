"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each node of ``a`` with the least of itself and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return least.select("a", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its least node.

    Two steps alternate until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the least node it knows. Chains shorten by half or more each time.
    Links to itself and null ends are ignored; no link gives no row. Each pass is
    checkpointed, so a lost executor costs one pass at most.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (
            both.join(_least_neighbour(both), "a")
            .where("b > a and b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = _least_neighbour(down)
        links = (
            down.join(least, "a")
            .where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least)
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
