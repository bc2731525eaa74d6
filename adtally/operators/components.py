"""Connected components of an edge table by repeated star contraction."""

from pyspark.sql import DataFrame, functions as F

from adtally.session import cut_lineage


def _hub(edges: DataFrame) -> DataFrame:
    """Per node, its least neighbour."""
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (u, v); the component is its least node.

    Each turn links larger neighbours, then smaller ones, to the least node around, and stops when no
    edge changes.  Joins go by node with partial minima first, so a hub's edges are never gathered in one
    group.  Null ends and self-loops are ignored; an empty table gives an empty one.
    """
    edges = cut_lineage(edges.select("u", "v").where("u <> v").distinct())
    state = None
    while True:
        around = _both_ways(edges)
        least = _hub(around).withColumn("least", F.least("least", "u"))
        large = (
            around.where("v > u").join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        )
        # every edge now runs from a node to a smaller one
        hubs = _hub(large)
        small = (
            large.join(hubs, "u")
            .select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
        )
        edges = cut_lineage(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.countDistinct("u")).first()
        if now == state or now[0] == now[2] and not edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
