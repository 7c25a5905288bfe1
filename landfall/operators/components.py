"""Connected components over ids of any orderable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_members(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Smallest member that shared groups connect to each member, over chains of any length.

    Returns ``(member, root)`` with one row for each distinct non-null member. Members of one group are
    tied to its smallest one only, so a group costs one link for each of its members, however large it is.
    """
    known = memberships.select(F.col(member).alias("a"), F.col(group).alias("g")).filter("a is not null").distinct()
    first = known.filter("g is not null").groupBy("g").agg(F.min("a").alias("b"))
    links = known.join(first, "g").filter("a <> b").select("a", "b")
    roots = smallest_reachable(links)
    members = known.select("a").distinct()
    return members.join(roots, "a", "left").select(F.col("a").alias(member), F.coalesce("b", "a").alias("root"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(a, b)``: for each linked id but the smallest of its component, that smallest id.

    Every round hangs the neighbours of an id onto the smallest among them, first the larger and then the
    smaller ones. A component becomes a star around its smallest id after a number of rounds that
    grows with the logarithm of its size. Minima combine before the shuffle, and adaptive execution
    splits the join of an id with very many neighbours.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while state != (state := links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("n")).select("a", F.least("a", "n").alias("n"))
        hung = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("n").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("n"))
        lower = hung.join(lowest, "a").filter("b > n").select(F.col("b").alias("a"), F.col("n").alias("b"))
        links = lower.union(lowest).distinct().checkpoint()
    return links
