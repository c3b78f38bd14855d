"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stage


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (``a``, ``b``) with the smallest node it is connected to.

    Returns ``a`` (node) and ``b`` (label), without the smallest nodes themselves. Each round ties a node's
    larger neighbours to its smallest one, then its smaller neighbours; chains shrink by half or more per
    round, and no node's neighbours are gathered in one place. Each round is written to shared storage.
    """
    edges = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-edges",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(lowest.withColumnRenamed("low", "b").unionByName(smaller).distinct(), "component-edges")
    return edges
