"""Keyed messages: publishing ``(key, value)`` rows to a topic and tallying deliveries.

A producer runs inside each task and gives one receipt per message, error included, so failed
sends are counted instead of failing the job. A retried task sends its messages again. Without
a broker, a topic is a folder of JSON-lines files on any Hadoop filesystem, one subfolder per
publishing run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import write_once

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = (
    "topic string, msg_key string, partition int, msg_offset bigint, error string, "
    "value_bytes int"
)

# A sender gets a topic and a batch of (key, value) rows and returns, for every row in
# order, (partition, offset, error) with error None on success.
Sender = Callable[[str, pd.DataFrame], list[tuple[int | None, int | None, str | None]]]


def publish_messages(
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Send every ``(key, value)`` row to ``topic`` once; returns a one-row tally
    ``(topic, sent, delivered, failed)``.

    Messages go through ``sender``, or a Kafka producer for ``bootstrap_servers``, and the
    tally counts its receipts. With neither they go to a new subfolder of ``folder/topic``,
    and those found there afterwards count as delivered.
    """
    spark = messages.sparkSession
    if bootstrap_servers and not sender:
        sender = kafka_sender({"bootstrap.servers": bootstrap_servers})
    if sender:
        counts = delivery_tally(send_with_receipts(messages.select("key", "value"), topic, sender)).first()
        sent, delivered = (counts.sent, counts.delivered) if counts else (0, 0)
    elif folder:
        seen = Observation(f"publish_{topic}")
        target = f"{folder.rstrip('/')}/{topic}/run={uuid.uuid4().hex}"
        messages.select("key", "value").observe(seen, F.count(F.lit(1)).alias("sent")).write.json(target)
        sent, delivered = seen.get["sent"], spark.read.text(target).count()
    else:
        raise ValueError("a sender, bootstrap_servers or a topic folder is required")
    return spark.createDataFrame(
        [(topic, sent, delivered, sent - delivered)],
        "topic string, sent bigint, delivered bigint, failed bigint",
    )


def send_with_receipts(messages: DataFrame, topic: str, sender: Sender) -> DataFrame:
    """Send from the executors with ``sender`` and return one receipt per message.

    Columns beside ``key`` and ``value`` come back with the receipt. Each action on the result
    sends the messages again; :func:`send_once` keeps the receipts.
    """
    carried = [f for f in messages.schema.fields if f.name not in ("key", "value")]
    schema = T.StructType([*carried, *T.StructType.fromDDL(RECEIPT_SCHEMA).fields])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = sender(topic, batch)
            yield pd.DataFrame(
                {
                    **{f.name: batch[f.name] for f in carried},
                    "topic": topic,
                    "msg_key": batch["key"],
                    "partition": pd.array([r[0] for r in results], dtype="Int32"),
                    "msg_offset": pd.array([r[1] for r in results], dtype="Int64"),
                    "error": [r[2] for r in results],
                    "value_bytes": pd.array(
                        [len(v.encode("utf-8")) if v is not None else 0 for v in batch["value"]],
                        dtype="Int32",
                    ),
                }
            )

    return messages.mapInPandas(send, schema)


def send_once(messages: DataFrame, topic: str, sender: Sender, receipts_path: str) -> DataFrame:
    """Send the messages and keep every receipt at ``receipts_path`` before anything reads them.

    Where that folder is complete, its receipts are returned and nothing is sent. All results are in
    when this returns, and the topic's counts are logged from them.
    """
    spark = messages.sparkSession
    write_once(send_with_receipts(messages, topic, sender), receipts_path)
    receipts = spark.read.parquet(receipts_path)
    counts = delivery_tally(receipts).first()
    sent, delivered, failed = (counts.sent, counts.delivered, counts.failed) if counts else (0, 0, 0)
    log.info("sent to %s: %s, delivered %s, failed %s", topic, sent, delivered, failed)
    return receipts


def delivery_tally(receipts: DataFrame, group: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Sent, delivered and failed messages per group; a receipt without an error counts
    as delivered. Partial counts combine map-side, so receipts never gather in one task."""
    return receipts.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(F.col("error").isNull()).alias("delivered"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )


def kafka_sender(producer_conf: dict[str, str], flush_timeout: float = 30.0) -> Sender:
    """A sender for :func:`send_with_receipts` backed by a Kafka producer client.

    The client library is imported inside the tasks, so only executors need it. Each batch
    is produced asynchronously and flushed; the delivery report of every message becomes
    its receipt (partition, offset, or the error text).
    """

    def send(topic: str, batch: pd.DataFrame) -> list[tuple[int | None, int | None, str | None]]:
        try:
            from confluent_kafka import Producer
        except ImportError as exc:
            raise RuntimeError("kafka_sender needs the confluent_kafka package on the executors") from exc
        producer = Producer(dict(producer_conf))
        results: list[tuple[int | None, int | None, str | None]] = [
            (None, None, "not acknowledged")
        ] * len(batch)

        def on_delivery(index: int):
            def report(err, msg):
                if err is not None:
                    results[index] = (None, None, str(err))
                else:
                    results[index] = (msg.partition(), msg.offset(), None)

            return report

        for i, (key, value) in enumerate(zip(batch["key"], batch["value"])):
            producer.produce(topic, key=key, value=value, on_delivery=on_delivery(i))
            producer.poll(0)
        while producer.flush(flush_timeout):  # until each message has its delivery report
            pass
        return results

    return send
