"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

A tree is the list of all vectors' 64-bit hash strings in order; each bit tells on which side of a random
plane a vector lies. A query first goes down each tree to the vectors that share its longest prefix. From
there it goes up in all trees together to those that share less.

How far up is settled for each query by itself. Two vectors lie on one side of a random plane with a
probability that their angle gives. So the worst of the neighbours already found tells how many leading
bits any nearer vector shares with the query in at least one tree, at the recall asked for.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.vectors import matrix, unit, usable_vectors, vector_lengths

TREES = 24
BITS = 64
RECALL = 0.97
CLOSEST = 16
"""Vectors met on each side of a query's place in a tree on the way down."""
BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096
_FOUND = "query_id long, vec_id long, score double"


def hash_strings(vectors: np.ndarray, trees: int = TREES, seed: int = 6) -> np.ndarray:
    """One 64-bit string per vector and tree."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
    sides = np.packbits(vectors @ planes > 0, axis=1)
    return sides.reshape(len(vectors), trees, BITS // 8).view(">u8")[..., 0].astype(np.uint64)


def shared_bits(cosines: np.ndarray, recall: float) -> np.ndarray:
    """Leading bits that vectors of at least these cosines share in some tree with probability ``recall``."""
    one_side = np.clip(1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi, 1e-12, 1 - 1e-12)
    in_one_tree = 1 - (1 - recall) ** (1 / TREES)
    return np.minimum(np.log(in_one_tree) / np.log(one_side), BITS).astype(np.uint64)


class Forest:
    """Sorted hash strings of a block of vectors. Queries get a start and an end in each tree's order."""

    def __init__(self, strings: np.ndarray) -> None:
        self.order = np.argsort(strings.T, axis=1)
        self.sorted = np.take_along_axis(strings.T, self.order, axis=1)

    def _places(self, strings: np.ndarray, side: str) -> np.ndarray:
        return np.stack([np.searchsorted(tree, s, side) for tree, s in zip(self.sorted, strings.T, strict=True)], axis=1)

    def closest(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows beside each query's place, which share its longest prefixes."""
        places = self._places(queries, "left")
        return np.maximum(places - width, 0), places + width

    def sharing(self, queries: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that share as many leading bits with each query as ``bits`` says."""
        rest = np.where(bits > 0, (np.uint64(1) << (BITS - np.maximum(bits, 1))) - np.uint64(1), ~np.uint64(0))[:, None]
        return self._places(queries & ~rest, "left"), self._places(queries | rest, "right")

    def rows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rows between one query's starts and ends in any tree."""
        met = np.zeros(self.order.shape[1], bool)
        for order, a, b in zip(self.order, starts, ends, strict=True):
            met[order[a:b]] = True
        return np.flatnonzero(met)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, itself left out.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the cosine in double precision; ties go to the smaller id. Each true neighbour of each query
    is met with at least the probability ``recall``, however the other queries lie. Rows without a direction
    (see ``usable_vectors``) take no part, repeated rows count once, and a query with fewer than ``k`` other
    vectors of its length gets them all.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    size = F.size("embedding")
    parts = [_nearest(rows.where(size == n), asked.where(size == n), k, recall) for n in vector_lengths(asked)]
    nothing = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, parts or [nothing])


def _nearest(rows: DataFrame, asked: DataFrame, k: int, recall: float) -> DataFrame:
    """The answers to queries whose vectors have the length of ``rows``."""
    blocks, parts = rows.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    # Both sides need block and part as the same type: Spark deals equal ints and longs to different tasks.
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    rows = rows.select("*", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and asked.num_rows:
            ids, units = rows.column("vec_id").to_numpy(), unit(matrix(rows.column("embedding")))
            forest = Forest(hash_strings(units))
            wanted = unit(matrix(asked.column("embedding")))
            strings = hash_strings(wanted)
            if "worst" in asked.column_names:
                spans = forest.sharing(strings, shared_bits(asked.column("worst").to_numpy(), recall))
            else:
                spans = forest.closest(strings, max(CLOSEST, k + 1))
            for query, own, starts, ends in zip(asked.column("vec_id").to_numpy(), wanted, *spans, strict=True):
                met = forest.rows(starts, ends)
                met = met[ids[met] != query]
                # Summed row by row: a matrix product may round equal vectors differently and so break ties.
                scores = np.einsum("ij,j->i", units[met], own)
                top = np.lexsort((ids[met], -scores))[:k]
                out.append((np.full(len(top), query), ids[met][top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    def found(asked: DataFrame) -> DataFrame:
        asked = asked.select("*", own).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return rows.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, _FOUND)

    down = _ranked(found(asked), k).drop("rank").checkpoint()
    worst = down.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("worst"))
    up = found(asked.join(worst, "vec_id", "left").withColumn("worst", F.coalesce("worst", F.lit(-1.0))))
    both = down.unionByName(up).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _ranked(both, k).select("query_id", "rank", "vec_id", "score")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(table, table.where("vec_id % 50 = 0"))
