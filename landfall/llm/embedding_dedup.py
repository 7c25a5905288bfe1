"""Near-duplicate vectors by NN-descent.

Every vector has a list of its nearest neighbours so far. In each round a vector introduces its neighbours
to each other, and each keeps the nearest it has met. The first lists come from vectors that share a hash
prefix. Rounds go on until they add no link.

A full list of links means that a vector may have more, and all of them may lead into its own dense group. So
the components that the lists form are joined before links are counted: vectors of different components that
share a hash prefix are all compared, in so many trees that a pair at the threshold meets almost surely. This
finds isolated pairs too. A bounded sample of linked and other vectors, compared with every vector, shows
whether links between components are left; if so, more trees follow. Then the members of each component are
compared block by block. Equal vectors are one vector throughout, so copies cost nothing but their count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.nearest_neighbours import hash_strings
from landfall.llm.vectors import matrix, unit, usable_vectors, vector_lengths
from landfall.session import checkpoint_root

THRESHOLD = 0.95
NEIGHBOURS = 8
FIRST_TREES = 10
PLACE_ROWS = 64
"""Vectors that compare with each other at one place in the first round."""
BLOCK_ROWS = 1024
AUDITED = 500
"""Most vectors with links, and as many without, whose links are also found by comparing with every vector."""
RECALL = 0.995
MOST_ROUNDS = 8
MISSED = 1e-3
"""Chance that a pair at the threshold shares no hash prefix when components are joined."""


def near_duplicate_vectors(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links of vectors whose cosine, in double precision, is at least ``threshold``.

    ``table`` has ``vec_id`` and ``embedding``. Returns one row per vec_id: ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest vec_id reachable) and ``kept`` (whether that is its own).
    Vectors without a direction (see ``usable_vectors``) link with nothing. Rows that repeat a vec_id count
    once. Vectors of different lengths never link; each length is compared by itself.
    """
    checkpoint_root(table.sparkSession)
    rows = usable_vectors(table)
    parts = [_linked(rows.where(F.size("embedding") == n), threshold) for n in vector_lengths(rows)]
    nothing = table.sparkSession.createDataFrame([], "vec_id long, n_links long, component_id long")
    found = reduce(DataFrame.unionByName, parts or [nothing])
    ids = table.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    whole = ids.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return whole.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked(rows: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of vectors of one length."""
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    near = _descend(classes, threshold).where(F.col("score") >= threshold)
    roots = connected_components(near.select(F.col("id").alias("a"), F.col("other").alias("b")))
    members = _join_components(classes.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), threshold)
    known = members.join(_count_links(members, threshold), "id", "left").select(
        "embedding", "copies", F.col("root").alias("component_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
    return rows.join(known, "embedding").select("vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")


def _descend(classes: DataFrame, threshold: float) -> DataFrame:
    """Neighbour lists (``id``, ``other``, ``score``), better in each round until no link is added."""
    graph = _nearest_met(_compare(_first_places(classes), classes)).checkpoint()
    before = graph.where(F.col("score") >= threshold).count()
    for _ in range(MOST_ROUNDS):
        places = graph.select(F.col("id").alias("place"), F.col("other").alias("id")).unionByName(
            graph.select(F.col("id").alias("place"), "id").distinct()
        )
        graph = _nearest_met(graph.unionByName(_compare(places, classes))).checkpoint()
        now = graph.where(F.col("score") >= threshold).count()
        if now == before:
            break
        before = now
    return graph


def _first_places(classes: DataFrame) -> DataFrame:
    """Vectors with equal hash prefixes, dealt to places of about ``PLACE_ROWS``."""
    found = _prefixes(classes, _prefix_bits(classes), FIRST_TREES)
    sizes = found.groupBy("tree", "prefix").agg(F.ceil(F.count("*") / PLACE_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("id", "tree"), F.col("parts"))
    return found.join(sizes, ["tree", "prefix"]).select(F.struct("tree", "prefix", part).alias("place"), "id")


def _prefix_bits(classes: DataFrame) -> int:
    """Length of the hash prefixes that about ``PLACE_ROWS`` vectors share."""
    return max(0, int(np.log2(max(1, classes.count() / PLACE_ROWS))))


def _prefixes(classes: DataFrame, bits: int, trees: int, seed: int = 6) -> DataFrame:
    """The first ``bits`` of each vector's hash string in each tree."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                strings = hash_strings(unit(matrix(batch.column(1))), trees, seed)
                prefix = (strings >> np.uint64(64 - bits) if bits else strings & np.uint64(0)).astype(np.int64)
                columns = [np.repeat(batch.column(0).to_numpy(), trees), np.tile(np.arange(trees), len(batch)), prefix.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "tree", "prefix"])

    return classes.select("id", "embedding").mapInArrow(prefixes, "id long, tree long, prefix long")


def _compare(places: DataFrame, classes: DataFrame) -> DataFrame:
    """For all vectors at a place, the nearest others there."""
    met = places.join(classes.select("id", "embedding"), "id").groupBy("place").agg(F.collect_list(F.struct("id", "embedding")).alias("met"))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            members = lists.flatten()
            if not len(members):
                continue
            ids, vectors = members.field("id").to_numpy(), unit(matrix(members.field("embedding")))
            bounds = np.append(0, np.asarray(lists.value_lengths()).cumsum())
            out = []
            for a, b in zip(bounds, bounds[1:], strict=False):
                scores = vectors[a:b] @ vectors[a:b].T
                np.fill_diagonal(scores, -np.inf)
                k = min(NEIGHBOURS, b - a - 1)
                if k > 0:
                    top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                    out.append((np.repeat(ids[a:b], k), ids[a:b][top].ravel(), np.take_along_axis(scores, top, 1).ravel()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["id", "other", "score"])

    return met.select("met").mapInArrow(nearest, "id long, other long, score double")


def _nearest_met(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    once = found.groupBy("id", "other").agg(F.max("score").alias("score"))
    return once.withColumn("n", F.row_number().over(order)).where(F.col("n") <= NEIGHBOURS).drop("n")


def trees_needed(bits: int, threshold: float) -> int:
    """Trees in which all but ``MISSED`` of the pairs at the threshold share a prefix of ``bits`` at least once."""
    shared = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** bits
    return 1 if shared > 1 - MISSED else int(np.ceil(np.log(MISSED) / np.log1p(-shared)))


def _join_components(members: DataFrame, threshold: float) -> DataFrame:
    """``members`` with one ``root`` for all components between which there is a link.

    Raises an error if samples still show too many links between components after ``MOST_ROUNDS`` sets of trees.
    """
    members = members.checkpoint()
    for turn in range(MOST_ROUNDS):
        members = _with_links(members, _links_across(members, threshold, seed=7 + turn)).checkpoint()
        links = _sampled_links(members, threshold, turn).checkpoint()
        across = links.where("a <> b")
        due, missed = (t.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for t in (links, across))
        if missed:
            members = _with_links(members, across).checkpoint()
        if missed <= (1 - RECALL) * due:
            return members
    raise RuntimeError(f"{missed} of {due} sampled links lead to another component after {MOST_ROUNDS} sets of trees")


def _sampled_links(members: DataFrame, threshold: float, turn: int) -> DataFrame:
    """All links of some vectors that have links and of some others, counted by the roots ``a`` and ``b`` of both ends."""
    linked = members.groupBy("root").count().where("count > 1").select("root")
    samples = [
        members.join(linked, "root", how).select("id", "root", "embedding").orderBy(F.xxhash64("id", F.lit(turn))).limit(AUDITED).toArrow()
        for how in ("left_semi", "left_anti")
    ]
    sample = pa.concat_tables(samples)
    ids, roots = (sample.column(c).to_numpy() for c in ("id", "root"))
    wanted = unit(matrix(sample.column("embedding"))) if len(ids) else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                links = wanted @ unit(matrix(batch.column(2))).T >= threshold
                one, two = np.nonzero(links & (ids[:, None] != batch.column(0).to_numpy()))
                ends = np.column_stack([roots[one], batch.column(1).to_numpy()[two]])
                pairs, counts = np.unique(ends, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*pairs.T, counts)], names=["a", "b", "n"])

    return members.select("id", "root", "embedding").mapInArrow(compare, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _with_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` after joining the components whose roots ``links`` (``a``, ``b``) names."""
    joined = connected_components(links).select(F.col("id").alias("root"), F.col("root").alias("_joined"))
    return members.join(joined, "root", "left").withColumn("root", F.coalesce("_joined", "root")).drop("_joined")


def _links_across(members: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Pairs of roots (``a``, ``b``) with a link between members that share a hash prefix.

    The vectors of a prefix are dealt to lots, and each pair of lots is compared on its own. A component
    with more than ``BLOCK_ROWS`` vectors there has its own lots, which are not compared with each other.
    """
    bits = _prefix_bits(members)
    found = _prefixes(members, bits, trees_needed(bits, threshold), seed).join(members.select("id", "root"), "id")
    place = ["tree", "prefix"]
    sizes = found.groupBy(*place, "root").agg(F.count("*").alias("n")).withColumn("large", F.col("n") > BLOCK_ROWS)
    mixed = sizes.groupBy(place).agg(F.count("*").alias("roots"), F.sum(F.when(~F.col("large"), F.col("n"))).alias("rest")).where("roots > 1")
    dealt = sizes.join(mixed, place).select(
        *place, "root", F.when(F.col("large"), F.col("root")).alias("owner"),
        F.ceil(F.when(F.col("large"), F.col("n")).otherwise(F.col("rest")) / BLOCK_ROWS).alias("parts"),
    )
    lots = (
        dealt.select(*place, "owner", "parts").distinct()
        .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select(*place, F.struct("owner", "part").alias("lot"))
    )
    pairs = (
        lots.withColumnRenamed("lot", "one").join(lots.withColumnRenamed("lot", "two"), place)
        .where("one <= two and (one.owner is null or two.owner is null or one.owner <> two.owner)")
        .select(*place, "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("lot"))
    )
    part = F.pmod(F.when(F.col("owner").isNull(), F.xxhash64("root")).otherwise(F.xxhash64("id")), F.col("parts"))
    own = found.join(dealt, [*place, "root"]).select(*place, "id", "root", F.struct("owner", part.alias("part")).alias("lot"))
    met = (
        own.join(pairs, (own.tree == pairs.tree) & (own.prefix == pairs.prefix) & own.lot.eqNullSafe(pairs.lot))
        .select(F.struct(own.tree, own.prefix, "one", "two").alias("place"), "id", "root")
        .join(members.select("id", "embedding"), "id")
        .groupBy("place").agg(F.collect_list(F.struct("root", "embedding")).alias("met"))
    )

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0).flatten()
            if not len(members):
                continue
            roots, vectors = members.field("root").to_numpy(), unit(matrix(members.field("embedding")))
            bounds = np.append(0, np.asarray(batch.column(0).value_lengths()).cumsum())
            out = []
            for a, b in zip(bounds, bounds[1:], strict=False):
                one, two = np.nonzero((vectors[a:b] @ vectors[a:b].T >= threshold) & (roots[a:b, None] < roots[a:b]))
                out.append(np.unique(np.column_stack([roots[a:b][one], roots[a:b][two]]), axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], names=["a", "b"])

    return met.select("met").mapInArrow(across, "a long, b long")


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Linked vectors of each id in its component (``root``), copies included, its own left out.

    Components are cut into blocks, and each pair of blocks is compared on its own.
    """
    sizes = members.groupBy("root").agg(F.count("*").alias("n")).where("n > 1").select("root", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = (
        members.join(sizes, "root")
        .withColumn("block", own)
        .withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("root", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "block", "id", "copies", "embedding")
    )

    def count(pair: pa.Table) -> pa.Table:
        ids, copies, blocks = (pair.column(c).to_numpy() for c in ("id", "copies", "block"))
        vectors = unit(matrix(pair.column("embedding")))
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if pair.column("a")[0] != pair.column("b")[0]:
            linked &= blocks[:, None] != blocks
        return pa.table({"id": ids, "links": linked @ copies})

    return pairs.groupBy("root", "a", "b").applyInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
