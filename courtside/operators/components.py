"""Connected components of a distributed link table, whatever its size or shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges cut from their lineage, and a summary that equals only for equal sets."""
    edges = edges.checkpoint()
    mark = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.sum(mark)).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every node that has a link to another node.

    ``component`` is the smallest node reachable.  Nodes may have any type that
    can be ordered, structs included; links with a null end are ignored.

    Every round hangs a node's greater neighbours below its smallest one and
    then its smaller neighbours below the smallest of them, until each group is
    a star around its least node.  Long chains halve with every round, and a
    node with very many links is only ever the key of a join that adaptive
    execution can split.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
    edges, mark = _written(ends.where((F.col(left).isNotNull()) & (F.col(right).isNotNull())
                                      & (F.col("hi") != F.col("lo"))).distinct())
    while mark[0]:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        root = both.groupBy("node").agg(F.min("other").alias("root")).select(
            "node", F.least("node", "root").alias("root"))
        hung = (both.where(F.col("other") > F.col("node")).join(root, "node")
                .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())
        least = hung.groupBy("hi").agg(F.min("lo").alias("root"))
        moved = (hung.join(least, "hi").where(F.col("lo") != F.col("root"))
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
        before = mark
        edges, mark = _written(moved.union(least.select("hi", F.col("root").alias("lo"))).distinct())
        if mark == before:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
