"""Merkle manifest of a document set: one hash tree for each source, and one over the sources.

Who holds the root can check any document with the hashes beside its way up, without the other documents. Leaves
stand in order of their ids. Where one stands follows from bitmaps: each source has one 64-bit word for every 64
neighbouring ids that occur in it, and the set bits before an id, counted with the help of running totals, are its
place. No tree is sorted. Up to 2,187 neighbouring nodes then meet in one task, which puts them into an array by
their place and reduces seven levels at once.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from landfall.llm.order import numbered, running_totals

ARITY = 3
LEVELS = 7
GROUP = ARITY**LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
WORD_BITS = 6


def leaf_hash(text: Column | None = None) -> Column:
    """Hash of a document's columns, with ``text`` in place of its text; lengths keep neighbours apart."""
    values = [text if name == "text" and text is not None else F.col(name) for name in LEAF_COLUMNS]
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The rows of ``leaves`` (doc_id, source, leaf and any others) with ``subroot``, ``root`` and ``proof``.

    A proof lists, for every level from the leaf to the root, the hashes left of the way up, ``*``, those right of it,
    and ``/``. Null sources form a tree of their own, the first. Rows without an id come first in theirs. Rows that
    share an id stand side by side, ordered by leaf; only such rows, and their up to 63 neighbours, are sorted. An
    empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.struct(*leaves.columns).alias("row")).checkpoint()
    levels, tops = _reduce(_placed(rows).withColumn("hash", F.col("row.leaf")))
    sources = numbered(tops.select(F.col("tree").alias("source_tree"), F.col("hash").alias("subroot")), "source_tree")
    sources = sources.select(
        F.lit("").alias("tree"), "position", "total", F.struct("source_tree", "subroot").alias("row"),
        F.col("subroot").alias("hash"),
    )
    source_levels, root = _reduce(sources)
    root = root.select("tree", F.col("hash").alias("root"), F.lit("").alias("proof"))
    above = _prove(source_levels, root).select(
        F.col("row.source_tree").alias("tree"), F.struct("root", "row.subroot").alias("root"), "proof"
    )
    return _prove(levels, above).select("row.*", "root.subroot", "root.root", "proof")


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``position`` in their tree and its ``total``, by the ids in ``row.doc_id``."""
    slot = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-(2**63)))
    rows = rows.withColumn("slot", slot).withColumn("node", F.shiftright("slot", WORD_BITS))
    bit = F.col("slot").bitwiseAND(F.lit(2**WORD_BITS - 1)).cast("int")
    words = rows.groupBy("tree", "node").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("word"), F.count(F.lit(1)).alias("n")
    )
    directory = running_totals(words.select("tree", "node", "n"), 64 - WORD_BITS)
    found = rows.join(words.join(directory, ["tree", "node"]), ["tree", "node"]).checkpoint()
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    plain = F.col("n") == F.bit_count("word")
    by_id = Window.partitionBy("tree", "node").orderBy("slot", F.col("row.doc_id").isNotNull(), "row.leaf")
    single = found.where(plain).withColumn("within", F.bit_count(F.col("word").bitwiseAND(lower)))
    shared = found.where(~plain).withColumn("within", F.row_number().over(by_id) - 1)
    return single.unionByName(shared).select("tree", (F.col("before") + F.col("within")).alias("position"), "total", "row")


def _reduce(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The groups of nodes met on the way up, lowest first, and the top hash of each tree."""
    powers = F.array(*[F.lit(ARITY**k) for k in range(40)])
    height = F.least(F.lit(LEVELS), F.size(F.filter(powers, lambda p: p < F.col("total"))))
    stages = []
    while True:
        slots = F.sort_array(F.collect_list(F.struct("position", "hash", "row"))).alias("slots")
        groups = nodes.groupBy("tree", "total", F.expr(f"position div {GROUP}").alias("place")).agg(slots)
        groups = groups.withColumn("height", height).checkpoint()
        stages.append(groups)
        tops = groups.select("tree", "place", "total", top_hash("slots.hash", "height").alias("hash")).checkpoint()
        if (groups.agg(F.max("total")).first()[0] or 0) <= GROUP:
            return stages, tops
        nodes = tops.select(
            "tree", F.col("place").alias("position"), F.expr(f"(total + {GROUP - 1}) div {GROUP}").alias("total"),
            "hash", F.struct("place").alias("row"),
        )


def _prove(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row``, ``root`` and ``proof`` of each node of the lowest stage, from those of the trees' tops."""
    above = tops.withColumn("place", F.lit(0))
    for groups in reversed(stages):
        met = groups.join(above, ["tree", "place"]).withColumn("way", ways_up("slots.hash", "height"))
        each = met.select("tree", "root", "proof", F.explode(F.arrays_zip("slots", "way")).alias("node"))
        above = each.select(
            "tree", "root", F.concat("node.way", "proof").alias("proof"),
            F.col("node.slots.position").alias("place"), F.col("node.slots.row").alias("row"),
        )
    return above


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _runs(nodes: list[str]) -> list[list[str]]:
    return [nodes[i : i + ARITY] for i in range(0, len(nodes), ARITY)]


@F.pandas_udf(StringType())
def top_hash(nodes: pd.Series, heights: pd.Series) -> pd.Series:
    """The hash that each array of neighbouring nodes comes to after so many levels."""

    def top(hashes: list[str], height: int) -> str:
        for _ in range(height):
            hashes = [_hash("".join(run)) for run in _runs(hashes)]
        return hashes[0]

    return pd.Series([top(list(n), h) for n, h in zip(nodes, heights)], dtype=object)


@F.pandas_udf(ArrayType(StringType()))
def ways_up(nodes: pd.Series, heights: pd.Series) -> pd.Series:
    """For each node of an array, what stands beside its way up through so many levels, written as in a proof."""

    def ways(hashes: list[str], height: int) -> list[str]:
        if not height:
            return [""] * len(hashes)
        runs = _runs(hashes)
        upper = ways([_hash("".join(run)) for run in runs], height - 1)
        return [
            "".join(run[:slot]) + "*" + "".join(run[slot + 1 :]) + "/" + way
            for run, way in zip(runs, upper)
            for slot in range(len(run))
        ]

    return pd.Series([ways(list(n), h) for n, h in zip(nodes, heights)], dtype=object)


@F.pandas_udf(StringType())
def folded_root(leaves: pd.Series, proofs: pd.Series) -> pd.Series:
    """The root that each leaf leads to by its proof; it is the true one only for an unchanged document."""

    def fold(node: str, proof: str) -> str:
        for level in proof.split("/")[:-1]:
            left, right = level.split("*")
            node = _hash(left + node + right)
        return node

    return pd.Series([fold(leaf, proof) for leaf, proof in zip(leaves, proofs)], dtype=object)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof digest of every document, and whether its copy after transport still proves true.

    The copies stand for a faulty transport: every second document, by the checksum of its id, lost its line breaks.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    unbroken = leaf_hash(F.replace("text", F.lit("\n"), F.lit("")))
    damaged = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", leaf_hash().alias("leaf"), F.when(damaged, unbroken).alias("damaged_leaf"))
    proven = build_manifest(leaves).withColumn(
        "folded_root", folded_root(F.coalesce("damaged_leaf", "leaf"), F.col("proof"))
    )
    siblings = F.translate("proof", "*/", "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"), "source",
    )
