"""The published artist messages read back from their topic into a keyed replica table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import scratch_dir
from landfall.sinks import keyed
from landfall.sources import tables
from landfall.streaming.batches import checkpoint_location, run_to_completion, write_batch_once

REPLICA = keyed.bucketed_spec(
    "artist_replica", T.StructType([*tables.ARTISTS.fields, T.StructField("run_id", T.LongType())]), ("id", "genres"), "id"
)
MESSAGES = "run_id bigint, key string, value string"


def _text(name: str) -> Column:
    """A field of the message's document if it is text."""
    kind = F.schema_of_variant(F.try_variant_get("doc", f"$.{name}", "variant"))
    return F.when(kind == "STRING", F.try_variant_get("doc", f"$.{name}", "string"))


def read_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into replica rows, and those that cannot be one with the reason.

    A message must be a JSON object with text in both key fields. Other fields that are missing or of
    another type are null.
    """
    parsed = messages.withColumn("doc", F.try_parse_json("value")).withColumns({k: _text(k) for k in REPLICA.keys})
    reason = (
        F.when(F.col("value").isNull(), "no value")
        .when(F.col("doc").isNull(), "not JSON")
        .when(F.col("id").isNull() | F.col("genres").isNull(), "no key")
    )
    judged = parsed.withColumn("reason", reason)
    fields = [
        F.col(f.name) if f.name in (*REPLICA.keys, "run_id") else F.try_variant_get("doc", f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
        for f in REPLICA.schema.fields
    ]
    return judged.filter("reason is null").select(*fields), judged.filter("reason is not null").select("run_id", "key", "value", "reason")


def start_topic_load(messages: DataFrame, table_path: str, aside_path: str, checkpoint: str, available_now: bool = True):
    """Start a stream that keeps the replica equal to the newest message of each ``(id, genres)``.

    The message of the greatest run wins, so repeats, order and batch boundaries do not matter. Only rows newer
    than the stored ones are merged. Unreadable messages are kept below ``aside_path``.
    """
    keyed.ensure_table(messages.sparkSession, table_path, REPLICA)
    keys = list(REPLICA.keys)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, unreadable = read_messages(batch)
        write_batch_once(unreadable, aside_path, batch_id)
        newest = F.max(F.struct("run_id", *[c for c in REPLICA.values if c != "run_id"])).alias("row")
        sent = rows.groupBy(*keys).agg(newest).select(*keys, "row.*").checkpoint()
        version = keyed.current_version(spark, table_path)
        touched = keyed.part_names(sent, REPLICA, version)
        if touched:
            stored = keyed.read_parts(spark, table_path, REPLICA.schema, touched, version)
            as_new = stored.select(*keys, F.col("run_id").alias("stored_run"))
            fresh = sent.join(as_new, keys, "left").filter("stored_run is null or run_id > stored_run")
            keyed.merge_into(spark, table_path, REPLICA, fresh.select(*REPLICA.columns))

    writer = messages.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def load_topic(
    spark: SparkSession, topic_path: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The replica table after reading all messages of a folder topic (``run_id``, ``key``, ``value``)."""
    root = out or scratch_dir(spark, "artist_topic_load")
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{root}/artist_replica"
    run_to_completion(start_topic_load(reader.parquet(topic_path), table, f"{root}/_unreadable", checkpoint_location(spark, root)))
    return keyed.read_keyed(spark, table, REPLICA)
