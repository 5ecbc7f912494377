"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them: the larger ones, or the node and the smaller ones."""
    if large:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
    joined = near.join(least, F.col("a") == F.col("of"))
    moved = joined.where("b > a" if large else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    # A node's own link to the smallest is made from the node's side.
    own = least.where("of != least").select(F.col("of").alias("a"), F.col("least").alias("b"))
    return moved.union(own).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for links ``a`` - ``b`` of longs.

    Nodes in no link don't appear. Alternates two steps that hang nodes on smaller ones
    until every component is a star, which takes few rounds even for long chains. Each
    step shuffles small rows only, sums up by node before joining, and is checkpointed.
    """
    now = links.select("a", "b").where("a != b").distinct().checkpoint()
    shape = None
    while True:
        now = _star(_star(now, large=True), large=False).checkpoint()
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == shape:
            break
        shape = after
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
