"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach: columns node, component.

    ``links`` has long columns a and b. Alternating star contraction: each
    round hangs a node's larger neighbours, then all its smaller ones, on the
    smallest neighbour, until every component is one star. The number of
    rounds grows with the logarithm of the graph, the links never grow, and a
    node's links are never gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = _state(stored(edges, "links"))
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hung(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _hung(large).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        before = state
        edges, state = _state(stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links"))
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _hung(edges: DataFrame) -> DataFrame:
    """Each link with the smallest node among its node a and that node's neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return edges.join(lowest, F.col("a") == F.col("node")).drop("node")


def _state(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The links with their number and a checksum that tells whether a round changed them."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges, (row[0], row[1])
