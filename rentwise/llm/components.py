"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.sources.storage import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links(a, b)``: ``node`` and ``component``, the smallest node it reaches.

    Each step folds every node into the neighbour (or itself) whose hash is
    smallest and keeps only links between what is left.  Hashes stand in no
    relation to the graph's shape, so the links shrink by a constant share per
    step, for chains and stars alike.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = materialize(both.filter("a <> b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        rank = F.least(F.struct(F.xxhash64("a"), F.col("a").alias("id")), F.struct(F.xxhash64("b"), F.col("b").alias("id")))
        fold = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min(rank)["id"].alias("into")), "folds")
        steps.append(fold)
        left = links.join(fold, F.col("a") == F.col("node")).select(F.col("into").alias("a"), "b")
        left = left.join(fold, F.col("b") == F.col("node")).select("a", F.col("into").alias("b"))
        links = materialize(left.filter("a <> b").distinct(), "links")
    if not steps:
        return both.select(F.col("a").alias("node"), F.col("b").alias("component")).filter("false")
    found = steps[0]
    for fold in steps[1:]:
        later = fold.select(F.col("node").alias("into"), F.col("into").alias("next"))
        found = found.join(later, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    least = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(least, "into").select("node", "component")
