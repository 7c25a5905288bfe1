"""Target tables, staging and report files as jobs of their own.

These run the sink steps of the loads on their own: creating the keyed targets, staging
a run's increments, and writing and publishing the CSV report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans import catalog, weather
from landfall.plans.bikes import REPORT_KEYS, station_usage
from landfall.operators.clean import filter_month
from landfall.operators.merge import quarantine
from landfall.plans.publishing import artist_messages
from landfall.session import scratch_dir
from landfall.sinks import keyed
from landfall.sinks.messages import Sender, publish_messages as publish
from landfall.sinks.reports import REPORT_CSV_OPTIONS, publish_report as publish_csv, write_csv as write_report
from landfall.sources.tables import read_table

# Namespaces (folders) of the keyed targets.
TARGETS = {
    "catalog": [("artists", keyed.ARTISTS), ("albums", keyed.ALBUMS)],
    "weather": [("weather_data", keyed.WEATHER_DATA)],
}

REPORT_SCHEMA = (
    "trip_date date, start_station_name string, usertype string, rental_methods string, "
    "trip_count bigint"
)


def ensure_targets(spark: SparkSession, warehouse: str, tables_dir: str | None = None) -> DataFrame:
    """Create every namespace and keyed target under ``warehouse`` when missing.

    A newly created table is seeded from the same-named table of ``tables_dir`` when
    given. Existing tables are left untouched. Returns one row per table.
    """
    rows = []
    for namespace, specs in TARGETS.items():
        for name, spec in specs:
            path = f"{warehouse.rstrip('/')}/{namespace}/{name}"
            seed = read_table(spark, tables_dir, name) if tables_dir else None
            created = keyed.ensure_table(spark, path, spec, seed)
            rows.append((namespace, name, path, created))
    return spark.createDataFrame(rows, "namespace string, table_name string, path string, created boolean")


def ensure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the keyed targets in a new warehouse; returns each with its row count."""
    out = []
    for r in ensure_targets(spark, scratch_dir(spark, "warehouse"), tables_dir).collect():
        spec = dict(TARGETS[r.namespace])[r.table_name]
        out.append((r.namespace, r.table_name, r.created, keyed.read_keyed(spark, r.path, spec).count()))
    return spark.createDataFrame(out, "namespace string, table_name string, created boolean, rows bigint")


def stage_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the newest run's increment of each load (artists, albums, weather), replacing
    any earlier staging table; returns the staged row counts."""
    work = scratch_dir(spark, "staging")
    searches = read_table(spark, tables_dir, "artist_search")
    pages = read_table(spark, tables_dir, "album_pages")
    obs = read_table(spark, tables_dir, "weather_current")
    artists, _ = catalog.artist_increments(
        searches.filter(F.col("run_id") == catalog.latest_run(searches))
    )
    albums, _ = catalog.album_increments(pages.filter(F.col("run_id") == catalog.latest_run(pages)))
    typed, _ = weather.conformed(obs.filter(F.col("run_id") == catalog.latest_run(obs)))
    weather_inc, _ = quarantine(typed.drop("request_id", "run_id"), weather.KEYS, weather.VALUES)
    out = []
    for name, df in [
        ("artists_inc", artists.drop("run_id")),
        ("albums_inc", albums.drop("run_id")),
        ("weather_data_inc", weather_inc),
    ]:
        path = f"{work}/{name}"
        keyed.stage_increment(df, path)
        out.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(out, "table_name string, rows bigint")


def _month_report(spark: SparkSession, tables_dir: str, month: str) -> DataFrame:
    trips = filter_month(read_table(spark, tables_dir, "trips"), "starttime", month)
    return station_usage(trips, read_table(spark, tables_dir, "stations")).orderBy(*REPORT_KEYS)


def write_csv(spark: SparkSession, tables_dir: str, month: str = "2016-08") -> DataFrame:
    """Write the monthly report as CSV and read it back with the report's schema."""
    path = f"{scratch_dir(spark, 'csv')}/station_usage.csv"
    write_report(_month_report(spark, tables_dir, month), path)
    return spark.read.schema(REPORT_SCHEMA).options(**REPORT_CSV_OPTIONS).csv(path)


def publish_report(
    spark: SparkSession, tables_dir: str, month: str = "2016-08", folder: str | None = None
) -> DataFrame:
    """Put the monthly report into ``folder`` (a new one by default) under the name of the
    current report, replacing the one there; returns it read back."""
    target = folder or scratch_dir(spark, "published")
    path = publish_csv(_month_report(spark, tables_dir, month), target, "station_usage_current.csv")
    return spark.read.schema(REPORT_SCHEMA).options(**REPORT_CSV_OPTIONS).csv(path)


def publish_messages(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "catalog.artists",
    bootstrap_servers: str | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Send one keyed JSON message per artists row to ``topic``; returns the tally."""
    messages = artist_messages(read_table(spark, tables_dir, "artists"))
    return publish(messages, topic, bootstrap_servers, scratch_dir(spark, "topics"), sender)
