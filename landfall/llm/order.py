"""Places of rows in one order over a whole table, found without gathering the table in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A window of the directory below never holds more than two to the power of this many rows.
DIRECTORY_BITS = 20


def running_totals(counts: DataFrame, bits: int) -> DataFrame:
    """For each row of ``counts`` (tree, node, n; nodes of ``bits`` bits, signed) the rows ``before`` it in its
    tree and the ``total`` of the tree.

    Counts add up over blocks of nodes first and then within each block, so that no window holds a whole tree.
    """
    if bits <= DIRECTORY_BITS:
        tree = Window.partitionBy("tree")
        earlier = tree.orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
        return counts.select("tree", "node", before.alias("before"), F.sum("n").over(tree).alias("total"))
    within = counts.withColumn("block", F.shiftright("node", DIRECTORY_BITS))
    blocks = within.groupBy("tree", F.col("block").alias("node")).agg(F.sum("n").alias("n"))
    above = running_totals(blocks, bits - DIRECTORY_BITS).withColumnsRenamed({"node": "block", "before": "above"})
    earlier = Window.partitionBy("tree", "block").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    within = within.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return within.join(above, ["tree", "block"]).select(
        "tree", "node", (F.col("above") + F.col("inside")).alias("before"), "total"
    )


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in ascending order of ``column``, nulls first, and the ``total``."""
    spot = F.monotonically_increasing_id()  # number of the sorted part in the high bits, row within it in the low 33
    placed = rows.orderBy(column).withColumn("_spot", spot).checkpoint()
    placed = placed.withColumn("node", F.shiftright("_spot", 33))
    sizes = placed.groupBy(F.lit(0).alias("tree"), "node").agg(F.count(F.lit(1)).alias("n"))
    parts = F.broadcast(running_totals(sizes, DIRECTORY_BITS))  # one row for each sorted part
    position = F.col("before") + F.col("_spot").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(parts, "node").select(*rows.columns, position.alias("position"), "total")
