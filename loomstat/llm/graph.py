"""Connected components of an edge table, without bringing edges to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.session import materialize


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Each (u, v) with the least neighbour of u, u itself included."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _size(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the least node reachable.

    Alternates two star operations: each node's larger neighbours, then its
    smaller ones, are attached to the least neighbour, until nothing changes.
    The number of edges never grows and the rounds grow with the logarithm of
    a component's size.  Each round is written once to the shared folder, so a
    lost executor costs one round at most.  Loops and NULL ends are ignored.
    """
    now = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where((F.col(a) != F.col(b))).distinct(), "edges")
    before = _size(now)
    while before[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        small = _with_minimum(large)
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        now = materialize(small, "components")
        after = _size(now)
        if after == before:
            break
        before = after
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
