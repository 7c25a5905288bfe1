"""Short digests of whole texts that stay alike when a text is edited.

Every run of three bytes is counted in one of 512 buckets by its hash. The digest says for each bucket in which
quarter of all the text's counts its own lies, and how long the text is. An edit moves few buckets to another quarter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType

from landfall.llm.arrow_text import text_buffer
from landfall.llm.order import numbered

BUCKETS = 512
LENGTH_STEPS = 8  # steps of the length digit for each doubling of the length
UNRELATED = 1.25  # mean difference of two quarters drawn at random
STRETCH = 2048
MOST_STRETCHES = 1_000_000
_PORTION = 1 << 20


def _bucket_counts(data: np.ndarray) -> np.ndarray:
    """How many of the byte triplets fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data) - 2, _PORTION):
        part = data[start : start + _PORTION + 2].astype(np.uint32)
        triplets = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        hashes = triplets * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts += np.bincount(hashes, minlength=BUCKETS)
    return counts


def digests(texts: pa.Array) -> pa.Array:
    """Digest of each text as hexadecimal digits: two for its length, then one for every two buckets."""
    data, bounds = text_buffer(texts)
    counts = np.array([_bucket_counts(data[a:b]) for a, b in zip(bounds, bounds[1:])]).reshape(-1, BUCKETS)
    ranked = np.sort(counts, axis=1)
    quarters = sum((counts > ranked[:, [BUCKETS * k // 4 - 1]]).astype(np.uint8) for k in (1, 2, 3))
    packed = sum(quarters[:, k::4] << (6 - 2 * k) for k in range(4)) if len(quarters) else np.zeros((0, 128), np.uint8)
    steps = np.round(LENGTH_STEPS * np.log2(np.diff(bounds) + 1)).clip(0, 255).astype(np.uint8)
    return pa.array([row.tobytes().hex() for row in np.column_stack([steps, packed.astype(np.uint8)])], pa.string())


def likenesses(left: pa.Array, right: pa.Array) -> pa.Array:
    """1 for equal digests, 0 for those that differ as much as unrelated texts do, null beside a null."""
    both = pc.and_(left.is_valid(), right.is_valid())
    a, b = (np.frombuffer(bytes.fromhex("".join(s.filter(both).to_pylist())), np.uint8) for s in (left, right))
    a, b = (x.reshape(-1, 1 + BUCKETS // 4).astype(np.int16) for x in (a, b))
    apart = np.abs(a[:, 0] - b[:, 0]) / LENGTH_STEPS  # one for each doubling of the length
    for shift in (0, 2, 4, 6):
        apart = apart + np.abs((a[:, 1:] >> shift & 3) - (b[:, 1:] >> shift & 3)).sum(axis=1)
    scores = np.full(len(left), np.nan)
    scores[both.to_numpy(zero_copy_only=False)] = 1 - np.minimum(1, apart / (UNRELATED * BUCKETS))
    return pa.array(scores, from_pandas=True)


def fingerprint(text: Column | str) -> Column:
    """Digest of a text column; a null text has that of an empty one."""
    return F.arrow_udf(digests, StringType())(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two texts are by their digests, from 0 to 1."""
    return F.arrow_udf(likenesses, DoubleType())(left, right)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the next document's, by ascending id; after the last comes the first.

    A null id comes before all others. Rows that share an id follow each other, ordered by text, and all stay in
    one task. A null text counts as empty.

    Each stretch of some thousand neighbouring ids is a group of its own. Ids alone are put in order to find where
    stretches start; then each text is sent once to its stretch, and a stretch's first one also to the stretch
    before.
    """
    slot = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(slot.alias("slot"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = numbered(texts.select("slot").distinct(), "slot")
    step = F.greatest(F.lit(STRETCH), F.expr(f"total div {MOST_STRETCHES}"))
    starts = ids.where(F.col("position") % step == 0).select("slot").toPandas()["slot"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(starts))

    def own_stretch(slots: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, slots.to_numpy(), "right") - 1, pa.int32())

    def is_start(slots: pa.Array) -> pa.Array:
        return pa.array(np.isin(slots.to_numpy(), shared.value))

    own, before = F.col("own"), F.pmod(F.col("own") - 1, F.lit(max(1, len(starts))))
    at = F.array(F.struct(own.alias("stretch"), F.lit(False).alias("borrowed")))
    lent = F.array(F.struct(before.alias("stretch"), F.lit(True).alias("borrowed")))
    placed = (
        texts.withColumn("own", F.arrow_udf(own_stretch, IntegerType())("slot"))
        .withColumn("first", F.arrow_udf(is_start, BooleanType())("slot"))
        .select("slot", "doc_id", "text", F.inline(F.when(F.col("first"), F.concat(at, lent)).otherwise(at)))
    )
    in_order = Window.partitionBy("stretch").orderBy("borrowed", "slot", "text")
    return placed.withColumn("next_text", F.lead("text").over(in_order)).where("not borrowed").select("doc_id", "text", "next_text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document, and how alike it is to an edited copy and to the next document.

    The edited copy has the next document's beginning in place of its own last quarter.
    """
    docs = with_next_text(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    length, quarter = F.char_length("text"), F.expr("char_length(text) div 4")
    edited = F.concat(F.left("text", length - quarter), F.left("next_text", quarter))
    marked = docs.withColumn("edited", edited).select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
        # computed again, which costs less than sending all digests to their neighbours
        fingerprint("next_text").alias("next_fingerprint"),
    )
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
