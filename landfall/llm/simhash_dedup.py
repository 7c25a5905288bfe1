"""Near-duplicate texts by SimHash, with the close fingerprints found in a vantage-point tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow_text import text_buffer
from landfall.llm.components import connected_components
from landfall.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_ROWS = 2000
"""Fingerprints that a shard should hold, before those its neighbours lend it."""
TREE_SAMPLE = 65_536
"""Most fingerprints that the tree's vantage points and radii are chosen from."""
_SEED = 42
_ROWS_AT_ONCE = 512


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space. Each shingle, repeats included,
    votes with the bits of its XXH64. A shorter text is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    votes, n = np.zeros(64, np.int64), 0
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = b"".join([digest(join(s), _SEED) for s in shingles])
    for at in range(0, len(hashes), 1 << 19):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + (1 << 19)], np.uint8)).reshape(-1, 64)
        votes += bits.sum(0, dtype=np.int32)
        n += len(bits)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


@dataclass
class Node:
    """Fingerprints within ``radius`` bits of ``point`` are inside, the others outside."""

    point: np.uint64
    radius: int
    inside: Node | int
    outside: Node | int


def _distance(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def _halve(prints: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that halves ``prints``; None where none of a few points does."""
    for at in np.linspace(0, len(prints) - 1, 5).astype(int):
        distance = _distance(prints, prints[at])
        radius = int(np.median(distance))
        if 0.2 < np.mean(distance <= radius) < 0.8:
            return prints[at], radius
    return None


def build_tree(sample: np.ndarray, shards: int) -> Node | int:
    """A tree with about ``shards`` leaves, numbered from 0."""
    count = iter(range(1 << 62))

    def grow(prints: np.ndarray, leaves: float) -> Node | int:
        split = _halve(prints) if leaves > 1 and len(prints) > 8 else None
        if split is None:
            return next(count)
        within = _distance(prints, split[0]) <= split[1]
        return Node(*split, grow(prints[within], leaves / 2), grow(prints[~within], leaves / 2))

    return grow(sample, shards)


def descend(tree: Node | int, prints: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shards with the fingerprints that each must compare.

    By the triangle inequality, two fingerprints at most ``slack`` bits apart on both sides of a radius
    are outside by ``slack`` at most. Such outsiders also go inside, so each close pair meets in a shard.
    """
    if not len(prints):
        return
    if not isinstance(tree, Node):
        yield tree, prints
        return
    distance = _distance(prints, tree.point)
    yield from descend(tree.inside, prints[distance <= tree.radius + slack], slack)
    yield from descend(tree.outside, prints[distance > tree.radius], slack)


def close_links(prints: np.ndarray, slack: int) -> np.ndarray:
    """Pairs that connect all fingerprints of a shard which chains of close ones connect.

    Large shards are split by the same tree rule first. A dense group gives one link for each
    fingerprint, not one for each pair.
    """
    if len(prints) > 2 * SHARD_ROWS and (split := _halve(prints)):
        distance = _distance(prints, split[0])
        near, far = prints[distance <= split[1] + slack], prints[distance > split[1]]
        if len(near) < 0.9 * len(prints):
            return np.concatenate([close_links(near, slack), close_links(far, slack)])
    root = np.arange(len(prints))
    for at in range(0, len(prints), _ROWS_AT_ONCE):
        close = np.bitwise_count(prints[at : at + _ROWS_AT_ONCE, None] ^ prints[None, at:]) <= slack
        a, b = np.nonzero(close)
        pairs = np.unique(root[a + at] * len(prints) + root[b + at])
        for pair in pairs:
            x, y = divmod(int(pair), len(prints))
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root != root[root]).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return np.stack([prints[linked], prints[root[linked]]], axis=1)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of texts whose fingerprints differ in ``max_distance`` bits or fewer, directly or by steps.

    ``documents`` has ``doc_id`` (integer) and ``text``. Returns one row per input row: ``doc_id``,
    ``fingerprint`` (long) and ``component_id``, the smallest doc_id of the group. Null and empty texts
    have fingerprint zero and link like any other. Repeated rows stay and share their group; a null
    doc_id is kept but names no group, unless no other id is in it.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_fingerprints(classes.select("fingerprint"), max_distance))
    labelled = classes.join(roots, classes.fingerprint == roots.id, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints at most ``max_distance`` bits apart."""
    chosen = prints.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).toPandas()["fingerprint"]
    tree = build_tree(chosen.to_numpy(np.int64).view(np.uint64), prints.count() / SHARD_ROWS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own in descend(tree, batch.column(0).to_numpy().view(np.uint64), max_distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), shard, np.int64)), pa.array(own.view(np.int64))], names=["shard", "fingerprint"]
                )

    def compare(shard: pa.Table) -> pa.Table:
        links = close_links(shard.column("fingerprint").to_numpy().view(np.uint64), max_distance).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return prints.mapInArrow(route, "shard long, fingerprint long").groupBy("shard").applyInArrow(compare, "a long, b long")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            found = [simhash(data[a:b].tobytes(), shingle_words) for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    return run


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by 3-word SimHash within 2 bits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
