"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows read from the shared checkpoint folder: nothing before them is computed again."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node it is connected to.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    node known nearby.  Rounds grow with the logarithm of a component's size; the table never
    holds more rows than there are links.  Links of a node to itself or to null are ignored.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                  .distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()) != before:
        before = now
        nearest = (edges.select(F.col("node").alias("hub"), F.col("component").alias("near"))
                   .union(edges.select("component", "component")).groupBy("hub").agg(F.min("near").alias("least")))
        wide = (edges.join(nearest, F.col("component") == F.col("hub"))
                .select("node", F.col("least").alias("component")).distinct())
        least = wide.groupBy(F.col("node").alias("hub")).agg(F.min("component").alias("least"))
        joined = wide.join(least, F.col("node") == F.col("hub"))
        pairs = F.array(F.struct(F.col("node").alias("node"), F.col("least").alias("component")),
                        F.struct(F.col("component").alias("node"), F.col("least").alias("component")))
        edges = saved(joined.select(F.inline(pairs)).where("node <> component").distinct())
    return edges
