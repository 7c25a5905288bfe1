"""Publishing jobs: a table snapshot as keyed JSON messages, and delivery reports.

Every run resends the whole table. The message key is the artist id, which repeats once
per genre, so a compacted topic would keep only one genre per artist; see
:func:`message_key_repeats`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.messages import encode_keyed_json as encode, json_value
from landfall.plans.catalog import artist_increments
from landfall.session import scratch_dir
from landfall.sinks.messages import Sender, delivery_tally, publish_messages, send_once
from landfall.sources import tables
from landfall.sources.tables import read_table

log = logging.getLogger(__name__)

ARTIST_COLUMNS = [f.name for f in tables.ARTISTS.fields]
ALBUM_COLUMNS = [f.name for f in tables.ALBUMS.fields]
DEFAULT_TOPIC = "catalog.artists"


def encode_keyed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every albums row as a message: key is the album id, value the whole row as JSON."""
    return encode(read_table(spark, tables_dir, "albums"), ["id"], ALBUM_COLUMNS)


def artist_messages(artists: DataFrame) -> DataFrame:
    return encode(artists, ["id"], ARTIST_COLUMNS)


def table_snapshot_publish(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    topic_folder: str | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Publish the whole artists table, one message per row, and log the delivery tally.

    The messages are encoded once (checkpointed), sent, and returned.
    """
    messages = artist_messages(read_table(spark, tables_dir, "artists")).checkpoint(eager=True)
    folder = topic_folder or scratch_dir(spark, "topics")
    row = publish_messages(messages, topic, bootstrap_servers, folder, sender).first()
    log.info("published to %s: sent %s, delivered %s, failed %s", topic, row.sent, row.delivered, row.failed)
    return messages


def publish_with_receipts(
    artists: DataFrame, sender: Sender, receipts_path: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish artist rows as messages; returns for each row whether its message arrived, or the error.

    The receipts are stored first, so reading the result again sends nothing.
    """
    encoded = artists.select("id", "genres", F.col("id").alias("key"), json_value(ARTIST_COLUMNS).alias("value"))
    receipts = send_once(encoded, topic, sender, receipts_path)
    return receipts.select("id", "genres", F.col("error").isNull().alias("delivered"), "error")


def message_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys of the artists snapshot carried by more than one row."""
    return (
        read_table(spark, tables_dir, "artists")
        .groupBy(F.col("id").alias("key"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .filter(F.col("messages") > 1)
    )


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent, delivered and failed per publishing run and topic, from receipts."""
    return delivery_tally(read_table(spark, tables_dir, "deliveries"), ("run_id", "topic"))


def failed_delivery_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys that failed in a run, and the first later run that delivered all of theirs
    (null while there is none, so the key still needs to be sent again)."""
    per_run = (
        read_table(spark, tables_dir, "deliveries")
        .filter(F.col("msg_key").isNotNull())
        .groupBy("topic", "run_id", "msg_key")
        .agg(F.count_if(F.col("error").isNotNull()).alias("failed"))
    )
    later = (
        Window.partitionBy("topic", "msg_key")
        .orderBy(F.col("run_id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delivered = F.min(F.when(F.col("failed") == 0, F.col("run_id"))).over(later)
    return per_run.withColumn("recovered_run", delivered).filter(F.col("failed") > 0)


def snapshot_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists that a publishing run delivered more or less often than the artists table had rows for
    them at that time.

    Upserts never delete, so a key is in the table from the first search run that loaded it on.
    """
    receipts = read_table(spark, tables_dir, "deliveries")
    loadable, _ = artist_increments(read_table(spark, tables_dir, "artist_search"))
    given = read_table(spark, tables_dir, "artists").select("id", "genres", F.lit(None).cast("long").alias("run_id"))
    since = given.unionByName(loadable.select("id", "genres", "run_id")).groupBy("id", "genres").agg(
        F.min(F.coalesce("run_id", F.lit(-(2**63)))).alias("since")
    )
    runs = receipts.select("run_id").distinct()
    expected = (
        since.join(runs, F.col("since") <= F.col("run_id"))  # one row for each message that was due
        .groupBy("run_id", F.col("id").alias("artist_id"))
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    delivered = (
        receipts.filter(F.col("msg_key").isNotNull())
        .groupBy("run_id", F.col("msg_key").alias("artist_id"))
        .agg(F.count_if(F.col("error").isNull()).alias("delivered"))
    )
    both = expected.join(delivered, ["run_id", "artist_id"], "full").na.fill(0, ["expected", "delivered"])
    return both.filter(F.col("expected") != F.col("delivered"))
