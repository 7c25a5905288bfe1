"""Streaming jobs over landed tables.

* Station usage: trips arrive as a stream; identical rows count once however far apart they
  arrive (stateful de-duplication), and running counts per report group are upserted
  into a report table partitioned by month.
* Keyed upserts (artists, albums, weather): each micro-batch's increment rows are logged
  once; the runs the batch carries are read back whole from the log and quarantined, and
  only the partitions holding touched keys are rewritten. A run split across batches, a
  replayed batch, or a restart therefore gives the same table as applying the runs in
  order in batch.
* Snapshot publishing: the artist rows each run loads, as keyed JSON messages, once it has landed.
* Delivery tally: running sent, delivered and failed counts per run and topic.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.messages import json_value
from landfall.operators.merge import any_null, quarantine, upsert
from landfall.plans import bikes, catalog, weather
from landfall.session import path_exists, scratch_dir, write_once
from landfall.sinks import keyed
from landfall.sinks.keyed import KeyedTableSpec
from landfall.sinks.messages import RECEIPT_SCHEMA, Sender, delivery_tally, send_with_receipts
from landfall.sources.tables import read_table, stream_table
from landfall.streaming.batches import (
    checkpoint_location,
    large_state_settings,
    run_to_completion,
    session_conf,
    write_batch_once,
)

log = logging.getLogger(__name__)

REPORT = KeyedTableSpec(
    "station_usage",
    T.StructType(
        [
            T.StructField("trip_date", T.DateType()),
            T.StructField("start_station_name", T.StringType()),
            T.StructField("usertype", T.StringType()),
            T.StructField("rental_methods", T.StringType()),
            T.StructField("trip_count", T.LongType()),
        ]
    ),
    ("trip_date", "start_station_name", "usertype", "rental_methods"),
    "report_month",
    lambda: F.trunc(F.col("trip_date"), "month"),
)

TALLY = KeyedTableSpec(
    "delivery_tally",
    T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("topic", T.StringType()),
            T.StructField("sent", T.LongType()),
            T.StructField("delivered", T.LongType()),
            T.StructField("failed", T.LongType()),
        ]
    ),
    ("run_id", "topic"),
    "run_month",
    lambda: F.floor(F.col("run_id") / 10_000),  # run ids are stamps yyyymmddHH
)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# ---------------------------------------------------------------- station usage


def start_station_usage_stream(
    trips: DataFrame, stations: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
):
    """Start the station usage stream; returns the running query.

    ``dropDuplicates()`` over every column keeps one state entry per distinct trip, so a
    repeat is dropped whenever it arrives; that state grows with the trips, so it lives in
    RocksDB on local disk rather than on the heap. The stream-static join adds the
    station's rental methods; the aggregation keeps running counts per report group, and
    each batch upserts the groups it changed.
    """
    spark = trips.sparkSession
    keyed.ensure_table(spark, table_path, REPORT)
    kept = trips.filter(
        F.col("start_station_name").isNotNull() & F.col("usertype").isNotNull()
    ).dropDuplicates()
    enriched = bikes.trips_with_stations(kept, stations)
    counts = enriched.groupBy(
        F.to_date("starttime").alias("trip_date"),
        "start_station_name",
        "usertype",
        F.coalesce("rental_methods", F.lit(bikes.NOT_DEFINED)).alias("rental_methods"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))

    def upsert_changed(batch: DataFrame, batch_id: int) -> None:
        keyed.merge_into(batch.sparkSession, table_path, REPORT, batch)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_changed)
        .option("checkpointLocation", checkpoint)
    )
    with session_conf(spark, large_state_settings()):
        return _trigger(writer, available_now).start()


def station_usage_stream(
    spark: SparkSession, tables_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Station usage over all months, maintained from trips read as a stream."""
    root = out or scratch_dir(spark, "station_usage_stream")
    table = f"{root}/station_usage"
    q = start_station_usage_stream(
        stream_table(spark, tables_dir, "trips", max_files_per_trigger),
        read_table(spark, tables_dir, "stations"),
        table,
        checkpoint_location(spark, root),
    )
    run_to_completion(q)
    return keyed.read_keyed(spark, table, REPORT)


# ---------------------------------------------------------------- keyed upserts


@dataclass(frozen=True)
class StreamUpsert:
    """How a landed stream becomes increment rows of one keyed table."""

    spec: KeyedTableSpec
    rows: Callable[[DataFrame], DataFrame]  # landed rows -> run_id + target columns
    refused: Callable[[DataFrame], DataFrame]  # landed rows -> failed requests or rejected values

    @property
    def keys(self) -> list[str]:
        return list(self.spec.keys)


ARTIST_UPSERT = StreamUpsert(keyed.ARTISTS, catalog.artist_rows, catalog.failed_searches)
ALBUM_UPSERT = StreamUpsert(keyed.ALBUMS, catalog.album_rows, catalog.failed_pages)
WEATHER_UPSERT = StreamUpsert(
    keyed.WEATHER_DATA, lambda obs: weather.conformed(obs)[0].drop("request_id"), weather.rejected_values
)


# Run that supplied a stored row's values; null for rows that came with the base table.
SOURCE_RUN = "_source_run"

# Run ids are scheduler stamps ``yyyymmddHH``; increment logs are partitioned by the stamp's
# day, so a batch's runs map to one or two log folders however often runs happen.
RUN_DAY = "run_day"


def run_day(col: str = "run_id"):
    return F.floor(F.col(col) / 100).cast("long")


def _with_source_run(spec: KeyedTableSpec) -> T.StructType:
    return T.StructType(spec.schema.fields + [T.StructField(SOURCE_RUN, T.LongType())])


def _latest_valid(loadable: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the latest run that loaded it, and that run."""
    best = F.max_by(F.struct("run_id", *values), "run_id")
    return loadable.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b.run_id").alias(SOURCE_RUN), *[F.col("_b")[v].alias(v) for v in values]
    )


def start_keyed_stream_upsert(
    landed: DataFrame,
    job: StreamUpsert,
    base: DataFrame,
    table_path: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    quarantine_path: str | None = None,
    refused_path: str | None = None,
):
    """Start a stream that keeps the keyed table at ``table_path`` equal to ``base`` with
    every landed run upserted in ``run_id`` order.

    Failed requests, or values that do not fit the target, are written once per batch below
    ``refused_path`` when given; each landed row is in one batch, so each appears once.

    Quarantined keys (with reason and the number of distinct rows seen so far) are written
    once per batch below ``quarantine_path`` when given; a key, once conflicting within a
    run, stays quarantined, so the newest record per (run, key) is the current one.

    Each batch logs its increment rows once (partitioned by run) and then reads back only
    the logged rows of the runs it carries, so a run split over several batches is still
    quarantined as a whole while the work per batch does not grow with the history. Every
    stored row remembers the run that supplied it: a key takes the latest valid run of the
    batch unless the stored run is newer. Only when the stored run itself turns out to
    hold two different rows for the key (more of that run arrived later) is the key's whole
    history read to find the run before it.
    """
    spark = landed.sparkSession
    spec = job.spec
    keys, values = job.keys, spec.values
    keyed.ensure_table(spark, table_path, spec, base)
    stored = _with_source_run(spec)
    log_schema = T.StructType(
        [T.StructField("run_id", T.LongType())]
        + spec.schema.fields
        + [T.StructField("batch_id", T.LongType()), T.StructField(RUN_DAY, T.LongType())]
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if refused_path:
            write_batch_once(job.refused(batch), refused_path, batch_id)
        rows = job.rows(batch).select("run_id", *spec.columns).distinct().withColumn(RUN_DAY, run_day())
        write_batch_once(rows, log_path, batch_id, [RUN_DAY])
        pairs = rows.select(RUN_DAY, "run_id", *keys).distinct().checkpoint(eager=True)
        days = [r[0] for r in pairs.select(RUN_DAY).distinct().collect()]
        if not days:
            return
        log = s.read.schema(log_schema).parquet(log_path)
        day_rows = log.filter(F.col(RUN_DAY).isin(days)).alias("l")
        # null-safe on the key, so rows with a null key part reach the quarantine too
        same = [F.col(f"l.{c}") == F.col(f"p.{c}") for c in (RUN_DAY, "run_id")] + [
            F.col(f"l.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys
        ]
        run_rows = day_rows.join(pairs.alias("p"), same, "left_semi")
        loadable, quarantined = quarantine(run_rows, keys, values, ["run_id"])
        if quarantine_path:
            write_batch_once(quarantined, quarantine_path, batch_id)
        best = _latest_valid(loadable, keys, values).withColumnRenamed(SOURCE_RUN, "_new_run")
        conflicted = quarantined.filter(~any_null(keys)).select(
            F.col("run_id").alias("_cur_run"), *keys
        ).withColumn("_cur_bad", F.lit(True))

        # derived from the checkpointed pairs, so cheap to evaluate more than once
        touched = pairs.filter(~any_null(keys)).select(*keys).distinct()

        def upsert_touched() -> bool:
            version = keyed.current_version(s, table_path)
            parts = keyed.part_names(touched, spec, version)
            if not parts:
                return True
            current_parts = keyed.read_parts(s, table_path, stored, parts, version)
            current = current_parts.join(touched, keys, "left_semi").select(
                *keys, F.col(SOURCE_RUN).alias("_cur_run")
            )
            decided = (
                touched
                .join(best, keys, "left")
                .join(current, keys, "left")
                .join(conflicted, [*keys, "_cur_run"], "left")
            )
            take_new = F.col("_new_run").isNotNull() & (
                F.col("_cur_run").isNull() | (F.col("_new_run") >= F.col("_cur_run"))
            )
            fallback_keys = (
                decided.filter(~take_new & F.coalesce("_cur_bad", F.lit(False))).select(*keys).checkpoint(eager=True)
            )
            taken = decided.filter(take_new).select(
                *keys, *values, F.col("_new_run").alias(SOURCE_RUN)
            )
            replacement = taken
            if not fallback_keys.isEmpty():
                history, _ = quarantine(
                    log.join(fallback_keys, keys, "left_semi"), keys, values, ["run_id"]
                )
                recovered = upsert(
                    base.join(fallback_keys, keys, "left_semi")
                    .select(*spec.columns)
                    .withColumn(SOURCE_RUN, F.lit(None).cast("long")),
                    _latest_valid(history, keys, values),
                    keys,
                )
                replacement = taken.unionByName(recovered.select(*keys, *values, SOURCE_RUN))
            changed = taken.select(*keys).unionByName(fallback_keys)
            merged = (
                current_parts.join(changed, keys, "left_anti")
                .select(*spec.columns, SOURCE_RUN)
                .unionByName(replacement.select(*spec.columns, SOURCE_RUN))
            )
            return keyed.replace_parts(merged, table_path, spec, version, parts)

        # False where another load has changed the same partitions meanwhile: merge with what it left
        while not upsert_touched():
            pass

    writer = landed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _stream_upsert(
    spark: SparkSession,
    tables_dir: str,
    landed_table: str,
    target_table: str,
    job: StreamUpsert,
    out: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    root = out or scratch_dir(spark, f"{target_table}_stream_upsert")
    table = f"{root}/{target_table}"
    q = start_keyed_stream_upsert(
        stream_table(spark, tables_dir, landed_table, max_files_per_trigger),
        job,
        read_table(spark, tables_dir, target_table),
        table,
        f"{root}/_increments",
        checkpoint_location(spark, root),
        quarantine_path=f"{root}/_quarantine",
        refused_path=f"{root}/_refused",
    )
    run_to_completion(q)
    return keyed.read_keyed(spark, table, job.spec)


def artist_stream_upsert(
    spark: SparkSession, tables_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Artists table maintained from artist searches read as a stream."""
    return _stream_upsert(
        spark, tables_dir, "artist_search", "artists", ARTIST_UPSERT, out, max_files_per_trigger
    )


def album_stream_upsert(
    spark: SparkSession, tables_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Albums table maintained from album pages read as a stream (first pages only)."""
    return _stream_upsert(
        spark, tables_dir, "album_pages", "albums", ALBUM_UPSERT, out, max_files_per_trigger
    )


def weather_stream_upsert(
    spark: SparkSession, tables_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weather time series maintained from observations read as a stream."""
    return _stream_upsert(
        spark, tables_dir, "weather_current", "weather_data", WEATHER_UPSERT, out, max_files_per_trigger
    )


# ---------------------------------------------------------------- publishing


# A run has landed once the stream has moved this far past its last request.
SETTLE = "1 hour"


@dataclass(frozen=True)
class RunPublisher:
    """Sends the artist rows that landed runs load, each run once and only when it is whole.

    ``landed`` is the table of all searches that have landed. What was published is kept at
    ``record_path``, in the same step for all runs of a publication: the messages of a folder topic,
    or with ``sender`` the receipts of every message. A sender that stops half-way sends the
    messages of that publication again.
    """

    landed: DataFrame
    record_path: str
    topic: str = "catalog.artists"
    sender: Sender | None = None

    def published(self) -> DataFrame:
        """Messages published so far; with a sender, and their receipts."""
        spark = self.landed.sparkSession
        own = "key string, value string" if self.sender is None else RECEIPT_SCHEMA
        kept = T.StructType.fromDDL(f"run_id bigint, {own}")
        if not path_exists(spark, self.record_path):
            return spark.createDataFrame([], kept)
        return spark.read.schema(kept).parquet(self.record_path).select(*kept.names)

    def publish(self, runs: list[int], name: str) -> None:
        """Publish those of ``runs`` that were not; ``name`` tells one publication from another."""
        known = self.published().filter(F.col("run_id").isin(runs)).select("run_id").distinct()
        late = {r.run_id for r in known.collect()}
        if late:
            log.warning("runs %s went on after they had been published; what came late is left out", sorted(late))
        due = [run for run in runs if run not in late]
        if not due:
            return
        loadable, _ = catalog.artist_increments(self.landed.filter(F.col("run_id").isin(due)))
        messages = loadable.select("run_id", F.col("id").alias("key"), json_value(keyed.ARTISTS.columns).alias("value"))
        if self.sender is not None:
            messages = send_with_receipts(messages, self.topic, self.sender)
        write_once(messages, f"{self.record_path}/batch_id={name}", ["run_id"])

    def publish_rest(self) -> None:
        """Publish every landed run that was not, because nothing more will land."""
        runs = self.landed.select("run_id").distinct()
        rest = [r.run_id for r in runs.join(self.published(), "run_id", "left_anti").collect()]
        if rest:
            self.publish(rest, f"rest-{max(rest)}-{len(rest)}")


def start_snapshot_stream_publish(
    searches: DataFrame, publisher: RunPublisher, checkpoint: str, available_now: bool = True, settle: str = SETTLE
):
    """Publish each artist search run once it has landed; returns the running query.

    Requests come in time order, and a run's own follow each other by less than ``settle``. The
    stream keeps one small state entry for each open run. When the requests have moved on by
    ``settle``, the run is read whole from the landed table, so that a key that its last rows make
    conflicting is not published.
    """
    asked = searches.select("run_id", F.col("requested_at").cast("timestamp").alias("requested_at"))
    span = F.session_window("requested_at", settle)
    finished = asked.withWatermark("requested_at", "0 seconds").groupBy("run_id", span).agg(F.count(F.lit(1)).alias("requests"))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publisher.publish([r.run_id for r in batch.select("run_id").distinct().collect()], str(batch_id))

    writer = finished.writeStream.outputMode("append").foreachBatch(publish_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def snapshot_stream_publish(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    more_to_come: bool = False,
) -> DataFrame:
    """Messages published per landed artist run, as ``(run_id, key, value)``.

    With ``more_to_come`` the newest run waits for the next call, which continues from the checkpoint.
    """
    root = out or scratch_dir(spark, "snapshot_stream_publish")
    publisher = RunPublisher(read_table(spark, tables_dir, "artist_search"), f"{root}/topic")
    searches = stream_table(spark, tables_dir, "artist_search", max_files_per_trigger)
    run_to_completion(start_snapshot_stream_publish(searches, publisher, checkpoint_location(spark, root)))
    if not more_to_come:
        publisher.publish_rest()
    return publisher.published()


def start_delivery_stream_tally(receipts: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Running delivery tally per run and topic; each batch upserts the groups it changed."""
    spark = receipts.sparkSession
    keyed.ensure_table(spark, table_path, TALLY)
    tally = delivery_tally(receipts, ("run_id", "topic"))

    def upsert_changed(batch: DataFrame, batch_id: int) -> None:
        keyed.merge_into(batch.sparkSession, table_path, TALLY, batch)

    writer = (
        tally.writeStream.outputMode("update")
        .foreachBatch(upsert_changed)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def delivery_stream_tally(
    spark: SparkSession, tables_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivery tally per run and topic from producer receipts read as a stream."""
    root = out or scratch_dir(spark, "delivery_stream_tally")
    table = f"{root}/delivery_tally"
    q = start_delivery_stream_tally(
        stream_table(spark, tables_dir, "deliveries", max_files_per_trigger),
        table,
        checkpoint_location(spark, root),
    )
    run_to_completion(q)
    return keyed.read_keyed(spark, table, TALLY)
