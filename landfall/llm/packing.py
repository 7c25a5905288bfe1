"""Batches of similarly long sequences with the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.token_counts import with_token_counts
from landfall.session import checkpoint_root

CONTEXT = 4096
BUCKETS = 16
BATCH_TOKENS = 131_072
_SHARE_ROWS = 250_000
"""Sequences that one task numbers."""


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds for which padding each length to its bound costs least in total.

    ``lengths`` ascend. Dynamic programming: the cheapest cover of the first j lengths by k buckets ends
    in one bucket over the cheapest cover of some shorter start by k - 1.
    """
    before = np.append(0, counts.cumsum())
    cost = np.append(0.0, np.full(len(lengths), np.inf))
    choices = []
    for _ in range(min(buckets, len(lengths))):
        chosen, cheapest = np.zeros(len(cost), np.int64), np.zeros(len(cost))
        for j in range(1, len(cost)):
            totals = cost[:j] + lengths[j - 1] * (before[j] - before[:j])
            chosen[j] = totals.argmin()
            cheapest[j] = totals[chosen[j]]
        cost = cheapest
        choices.append(chosen)
    bounds, j = [], len(lengths)
    for chosen in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = chosen[j]
    return bounds[::-1]


def pack(
    documents: DataFrame, length: Column, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Assigns every document, cut into pieces of at most ``context`` tokens, to a padded batch.

    ``length`` gives a document's tokens; null counts as 0 and such a document is one empty piece. Returns
    one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in tokens,
    ``bucket_length`` (what its batch is padded to), ``batch`` (numbered in its bucket) and ``slot``. A
    batch holds at most ``batch_tokens`` tokens with padding, or one piece. Only the last batch of a bucket
    has free slots. Repeated rows are packed as often as they occur.

    The histogram of piece lengths, at most ``context`` + 1 rows, is all that reaches Spark's driver.
    """
    total = F.coalesce(length, F.lit(0)).cast("long")
    pieces = (
        documents.select("doc_id", total.alias("_total"))
        .select("doc_id", "_total", F.explode(F.expr(f"sequence(0L, greatest(_total - 1, 0L) div {context})")).alias("piece"))
        .select(
            "doc_id", "piece", (F.col("piece") * context).alias("start"),
            F.least(F.lit(context), F.col("_total") - F.col("piece") * context).cast("int").alias("length"),
        )
    )
    histogram = pieces.groupBy("length").count().orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    bounds = bucket_bounds(lengths, counts, buckets)
    held = np.bincount(np.searchsorted(bounds, lengths), counts, len(bounds)) if bounds else []

    def by_bucket(values: list[int]) -> Column:
        chosen = F.lit(0)
        for bound, value in reversed(list(zip(bounds, values, strict=True))):
            chosen = F.when(F.col("length") <= bound, value).otherwise(chosen)
        return chosen

    shares = [int(n // _SHARE_ROWS) + 1 for n in held]
    order = F.xxhash64("doc_id", "piece")
    dealt = pieces.withColumn("bucket_length", by_bucket(bounds)).withColumn(
        "_share", F.pmod(order, F.greatest(by_bucket(shares), F.lit(1)))
    )
    sizes = dealt.groupBy("bucket_length", "_share").count()
    earlier = Window.partitionBy("bucket_length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_length", "_share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("bucket_length", "_share").orderBy(order, "doc_id", "piece")) - 1
    slots = F.greatest(F.lit(1), F.expr(f"{batch_tokens} div greatest(bucket_length, 1)"))
    return (
        dealt.withColumn("_place", place)
        .join(offsets, ["bucket_length", "_share"])
        .withColumn("_place", F.col("_place") + F.col("_offset"))
        .withColumn("_slots", slots)
        .select(
            "doc_id", "piece", "start", "length", "bucket_length",
            F.expr("_place div _slots").alias("batch"), (F.col("_place") % F.col("_slots")).cast("int").alias("slot"),
        )
    )


def pack_tokens(documents: DataFrame) -> DataFrame:
    """``documents`` packed by the exact tokens of ``text`` (see ``with_token_counts``), which are counted once."""
    checkpoint_root(documents.sparkSession)
    counted = with_token_counts(documents.select("doc_id", "text")).select("doc_id", "n_tokens").checkpoint()
    return pack(counted, F.col("n_tokens"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed by their tokens."""
    return pack_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
