"""Connected components of a link table, with links and labels kept distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two integer columns ``a`` and ``b``; direction, order and repeats mean nothing, and
    links of an id to itself or to null are ignored. Returns ``id`` and ``root`` for each id but the
    roots themselves.

    Large-star and small-star steps in turn hang every id on a smaller one until each component is one
    star. A step is one aggregation and one join, whatever the shape of the graph.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")).checkpoint()
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.dropDuplicates(["a", "b"])


def _digest(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each id move to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each id and its smaller neighbours move to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.unionByName(least.select("a", F.col("m").alias("b"))))
