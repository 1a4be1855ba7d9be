"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored


def _node(name: str):
    """Nodes are ordered by the hash of their id, so that numbered chains shrink fast too."""
    return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id")).alias(name)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (a, b: long); component is the smallest id in it.

    In each round every node merges into its first neighbour, and that one into
    its own, and the edges are carried over to the merged nodes; the nodes left
    shrink by a constant factor a round. Edges with a null end are ignored.
    """
    edges = stored(edges.filter("a <> b").select(_node("a"), _node("b")).distinct(), "edges")
    members = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = members.select("node", F.col("node").alias("top"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("up")), "parents")
        second = up.select(F.col("node").alias("up"), F.col("up").alias("higher"))
        up = stored(up.join(second, "up").select("node", "higher"), "parents")
        lifted = members.join(up.withColumnRenamed("node", "top"), "top", "left")
        members = stored(lifted.select("node", F.coalesce("higher", "top").alias("top")), "members")
        for end in ("a", "b"):
            edges = edges.join(up.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("higher", end)
        edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    first = members.groupBy("top").agg(F.min("node.id").alias("component"))
    return members.join(first, "top").select("node.id", "component")
