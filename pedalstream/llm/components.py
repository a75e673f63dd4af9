"""Connected components of links between ids, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.tables import written


def connected_components(links: DataFrame, limit: int = 60) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable from it, for links (``a``, ``b``).

    Every round merges each id into the neighbour (or itself) that comes first
    in a random order and keeps the links between what is left.  A random order
    shortens chains by a constant factor a round, so the number of rounds grows
    with the logarithm of the longest one.  Links are never collected.
    """
    links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    merges = []
    while not links.isEmpty():
        if len(merges) == limit:
            raise RuntimeError(f"links did not merge in {limit} rounds")
        place = F.lit(len(merges))
        both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("other", place).alias("place"), F.col("other").alias("id")))
        own = F.struct(F.xxhash64("id", place).alias("place"), F.col("id").alias("id"))
        merged = written(both.groupBy("id").agg(first.alias("first")).select("id", F.least("first", own)["id"].alias("into")), "merged")
        merges.append(merged)
        left = links.join(merged.toDF("a", "into_a"), "a").join(merged.toDF("b", "into_b"), "b").where("into_a <> into_b")
        links = written(
            left.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(), "links"
        )
    if not merges:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = merges[-1]
    for merged in reversed(merges[:-1]):
        later = roots.toDF("into", "root")
        roots = merged.join(later, "into", "left").select("id", F.coalesce("root", "into").alias("into"))
    smallest = roots.groupBy("into").agg(F.min(F.least("id", "into")).alias("component"))
    return roots.join(smallest, "into").select("id", "component")
