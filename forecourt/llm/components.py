"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.common import materialise


def _towards_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node on its smallest neighbour, itself included."""
    if larger:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(lowest, "a")
    moved = (joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")) if larger
             else joined.select("b", "low").unionAll(joined.select(F.col("a").alias("b"), "low"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of an edge can reach.

    ``edges`` has two long columns, ``a`` and ``b``. The edges are rewritten
    by alternating large-star and small-star steps until every component is a
    star around its smallest node, which takes a number of rounds that grows
    with the logarithm of the graph. Each step is a grouped minimum, which
    combines before the shuffle, and a join that adaptive execution can
    split, so a node with very many edges does not fill one task. An empty
    table gives an empty result; self-loops and repeated edges are ignored.
    """
    edges = materialise(edges.toDF("a", "b").where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        edges = materialise(_towards_minimum(_towards_minimum(edges, larger=True), larger=False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
