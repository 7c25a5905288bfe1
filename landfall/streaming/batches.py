"""Per-batch helpers for ``foreachBatch`` sinks: write a batch's output exactly once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.session import write_once


def write_batch_once(
    df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()
) -> bool:
    """Write a micro-batch's rows to ``root/batch_id=<id>``; a batch that is there already is skipped."""
    return write_once(df, f"{root.rstrip('/')}/batch_id={batch_id}", partition_by)


def run_to_completion(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has drained its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def checkpoint_location(spark: SparkSession, root: str) -> str:
    return f"{root.rstrip('/')}/_checkpoint"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings while a query starts, then restore the session's own values.

    A streaming query copies the session's settings when it starts (and records its state
    store choice in the checkpoint), so the change does not leak into other queries.
    """
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def large_state_settings() -> dict[str, str]:
    """State kept on local disk in RocksDB with changelog checkpoints, for state that grows
    with the input (such as every distinct row seen) instead of the executor heap."""
    return {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
