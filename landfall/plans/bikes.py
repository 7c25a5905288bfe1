"""Bike-trip jobs: the monthly station usage report and audits of the trip feed.

Trips carry no id: two trips may differ only in ``bikeid``, and about 3% of rows are exact
repeats. A trip is therefore a whole row, and every count here is of distinct rows.
Stations come as snapshots; one row per ``station_id`` is chosen before any join so that
several snapshots never multiply trip counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import epoch_to_timestamp, wall_micros
from landfall.operators.clean import (
    cast_join_key,
    distinct_rows,
    drop_null_keys,
    fill_default,
    filter_month,
    keep_first,
)
from landfall.operators.relational import enrich_left_join
from landfall.operators.sketches import approx_distinct, approx_quantiles
from landfall.session import scratch_dir
from landfall.sinks.reports import publish_partitioned_report, publish_report
from landfall.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_KEYS = ["trip_date", "start_station_name", "usertype", "rental_methods"]
NOT_DEFINED = "not_defined"


def latest_station_snapshot(stations: DataFrame) -> DataFrame:
    """One row per ``station_id``: latest ``last_reported``, then smallest ``rental_methods``
    (nulls last), then smallest ``name``."""
    ordered = ["last_reported", "rental_methods", "name"]
    return keep_first(
        stations,
        ["station_id"],
        [
            F.col("last_reported").desc_nulls_last(),
            F.col("rental_methods").asc_nulls_last(),
            F.col("name").asc_nulls_last(),
        ],
        [c for c in stations.columns if c not in ordered and c != "station_id"],
    )


def trips_with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Each trip row with ``station_id`` and ``rental_methods`` of its start station.

    A trip matches the station whose text id equals its numeric id written in decimal, so
    ids such as ``'072'`` or UUIDs match nothing.
    """
    return enrich_left_join(
        trips,
        latest_station_snapshot(stations),
        cast_join_key("start_station_id"),
        "station_id",
        ["rental_methods"],
    )


def station_usage(
    trips: DataFrame, stations: DataFrame, drop_missing_station: bool = False
) -> DataFrame:
    """Distinct trips per trip date, start station name, user type and rental methods.

    Plan: drop rows that cannot be reported, de-duplicate whole rows (one shuffle on the
    full row; identical rows are combined map-side), pre-aggregate per start station id,
    and only then join the small aggregate to the station snapshot. The hot start station
    is reduced to a handful of groups before the join, and the join input is the number
    of groups, not of trips.

    Trips without a start station id are kept and counted as ``not_defined`` by default;
    ``drop_missing_station`` leaves them out instead.
    """
    kept = trips.filter(
        F.col("start_station_name").isNotNull() & F.col("usertype").isNotNull()
    )
    if drop_missing_station:
        kept = drop_null_keys(kept, ["start_station_id"])
    per_station = (
        distinct_rows(kept)
        .groupBy(
            F.to_date("starttime").alias("trip_date"),
            "start_station_name",
            "usertype",
            "start_station_id",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    enriched = enrich_left_join(
        per_station,
        latest_station_snapshot(stations),
        cast_join_key("start_station_id"),
        "station_id",
        ["rental_methods"],
    )
    return (
        enriched.groupBy(
            "trip_date",
            "start_station_name",
            "usertype",
            fill_default("rental_methods", NOT_DEFINED).alias("rental_methods"),
        )
        .agg(F.sum("n").cast("long").alias("trip_count"))
    )


@dataclass
class ReportRun:
    report: DataFrame
    report_path: str
    rows_read: dict[str, int] = field(default_factory=dict)


def run_station_usage_report(
    spark: SparkSession,
    tables_dir: str,
    month: str = "2016-08",
    report_folder: str | None = None,
    report_name: str | None = None,
) -> ReportRun:
    """The monthly report job: read, filter the month, count, write and publish the CSV.

    The report is materialized once (a reliable checkpoint), written as CSV under
    ``report_folder/report_name`` (replacing only an earlier report of that name), and the
    number of trip and station rows read is taken from observations of that same pass.
    """
    trips_seen = Observation("trips_read")
    stations_seen = Observation("stations_read")
    trips = filter_month(read_table(spark, tables_dir, "trips"), "starttime", month).observe(
        trips_seen, F.count(F.lit(1)).alias("rows")
    )
    stations = read_table(spark, tables_dir, "stations").observe(
        stations_seen, F.count(F.lit(1)).alias("rows")
    )
    report = station_usage(trips, stations).orderBy(*REPORT_KEYS).checkpoint(eager=True)
    rows_read = {"trips": trips_seen.get["rows"], "stations": stations_seen.get["rows"]}
    log.info("station usage %s: read %s", month, rows_read)
    folder = report_folder or scratch_dir(spark, "reports")
    name = report_name or f"station_usage_{month}.csv"
    path = publish_report(report, folder, name)
    return ReportRun(report=report, report_path=path, rows_read=rows_read)


def station_usage_report(spark: SparkSession, tables_dir: str, month: str = "2016-08") -> DataFrame:
    """Monthly bike report for ``month``, written and published as CSV; returns the rows."""
    return run_station_usage_report(spark, tables_dir, month).report


def station_usage_all_months(
    spark: SparkSession, tables_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Backfill: the station usage report of every month in the trips table, in one pass.

    Equal to the union of the monthly reports, since a trip's date fixes its month. Written
    as one CSV report per month; a rerun replaces only the months it produced.
    """
    report = station_usage(
        read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "stations")
    ).checkpoint(eager=True)
    folder = report_folder or scratch_dir(spark, "reports")
    publish_partitioned_report(
        report.withColumn("month", F.date_format("trip_date", "yyyy-MM")),
        folder,
        "station_usage",
        "month",
    )
    return report


def filter_month_trips(spark: SparkSession, tables_dir: str, month: str = "2016-08") -> DataFrame:
    """Trips of one calendar month, repeats kept, columns unchanged."""
    return filter_month(read_table(spark, tables_dir, "trips"), "starttime", month)


def distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with whole-row repeats removed."""
    return distinct_rows(read_table(spark, tables_dir, "trips"))


def station_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One station row per ``station_id``, the latest snapshot."""
    return latest_station_snapshot(read_table(spark, tables_dir, "stations"))


def trips_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with the matching station's ``station_id`` and ``rental_methods``."""
    return trips_with_stations(
        read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "stations")
    )


def top_stations_per_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest start station names of each day, by distinct trips.

    Ranked by trips descending then name; names are unique within a day, so the rank has
    no ties. The ``row_number() <= top`` filter becomes a window group limit that keeps at
    most ``top`` rows per day before the final sort.
    """
    trips = read_table(spark, tables_dir, "trips").filter(F.col("start_station_name").isNotNull())
    counts = (
        distinct_rows(trips)
        .groupBy(F.to_date("starttime").alias("trip_date"), "start_station_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("trip_date").orderBy(F.col("trips").desc(), F.col("start_station_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("trip_date", "start_station_name", "trips", F.col("rank").cast("int"))
    )


def trip_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip date: rows read, distinct rows, and repeats of an identical row."""
    trips = read_table(spark, tables_dir, "trips")
    per_row = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(F.to_date("starttime").alias("trip_date"))
        .agg(
            F.sum("copies").cast("long").alias("rows_read"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .withColumn("repeats", F.col("rows_read") - F.col("distinct_rows"))
    )


def unmatched_station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start station ids used by trips that no station snapshot carries.

    Aggregated per id first, so the anti-join sees one row per id instead of one per trip.
    """
    trips = read_table(spark, tables_dir, "trips").filter(F.col("start_station_id").isNotNull())
    per_id = distinct_rows(trips).groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("start_station_name").alias("names"),
    )
    known = read_table(spark, tables_dir, "stations").select("station_id").distinct()
    return per_id.join(
        known, cast_join_key("start_station_id") == F.col("station_id"), "left_anti"
    ).select("start_station_id", "trips", "names")


def approx_distinct_bikes_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct bikes per start station (exact for small counts)."""
    trips = read_table(spark, tables_dir, "trips").filter(F.col("start_station_id").isNotNull())
    return trips.groupBy("start_station_id").agg(approx_distinct("bikeid").alias("bikes"))


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip duration per start station and month."""
    trips = read_table(spark, tables_dir, "trips").filter(F.col("start_station_id").isNotNull())
    q = approx_quantiles("tripduration", [0.5, 0.9])
    return (
        distinct_rows(trips)
        .groupBy("start_station_id", F.trunc(F.to_date("starttime"), "month").alias("month"))
        .agg(q.alias("q"))
        .select(
            "start_station_id",
            "month",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def station_usage_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, start station name and user type: distinct trips, and the trips of the
    calendar month before (null when there were none).

    Built on the monthly totals of the all-months report, so the self-join pairs small
    aggregates, never trips.
    """
    report = station_usage(
        read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "stations")
    )
    monthly = report.groupBy(
        F.trunc("trip_date", "month").alias("month"), "start_station_name", "usertype"
    ).agg(F.sum("trip_count").cast("long").alias("trips"))
    before = monthly.select(
        F.add_months("month", 1).alias("month"),
        "start_station_name",
        "usertype",
        F.col("trips").alias("trips_month_before"),
    )
    return monthly.join(before, ["month", "start_station_name", "usertype"], "left").select(
        "month", "start_station_name", "usertype", "trips", "trips_month_before"
    )


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where bikes are moved between trips: per end station and next start station that differ,
    the number of moves and of distinct bikes.

    Trips are chained within each bike and day first. Only a day's last trip meets the next day's
    first one in a window over the whole bike, so a bike with very many trips stays split by day.
    """
    trips = read_table(spark, tables_dir, "trips").filter(F.col("bikeid").isNotNull())
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    of_day = Window.partitionBy("bikeid", "day").orderBy(*order)
    chained = distinct_rows(trips).withColumn("day", F.to_date("starttime")).select(
        "bikeid",
        "day",
        F.col("end_station_id").alias("ended"),
        F.lead(F.struct("start_station_id")).over(of_day).alias("following"),
        F.first(F.struct("start_station_id")).over(of_day).alias("day_start"),
    )
    of_bike = Window.partitionBy("bikeid").orderBy("day")
    overnight = chained.filter(F.col("following").isNull()).withColumn(
        "following", F.lead("day_start").over(of_bike)
    )
    pairs = chained.filter(F.col("following").isNotNull()).unionByName(overnight)
    return (
        pairs.select(
            F.col("ended").alias("from_station_id"),
            F.col("following.start_station_id").alias("to_station_id"),
            "bikeid",
        )
        .filter(F.col("from_station_id") != F.col("to_station_id"))
        .groupBy("from_station_id", "to_station_id", "bikeid")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_station_id", "to_station_id")
        .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("bikes"))
    )


def station_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departures and arrivals per station, and the running balance of bikes.

    The running sum is over one row per station and day, never over trips.
    """
    movement = F.explode(
        F.array(
            F.struct(
                F.col("start_station_id").alias("station_id"), F.to_date("starttime").alias("day"),
                F.lit(1).alias("departures"), F.lit(0).alias("arrivals"),
            ),
            F.struct(
                F.col("end_station_id").alias("station_id"), F.to_date("stoptime").alias("day"),
                F.lit(0).alias("departures"), F.lit(1).alias("arrivals"),
            ),
        )
    )
    daily = (
        distinct_rows(read_table(spark, tables_dir, "trips"))
        .select(movement.alias("m"))
        .select("m.*")
        .filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    )
    so_far = Window.partitionBy("station_id").orderBy("day")
    return daily.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def bikes_in_use_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at once in each clock hour, and their average number.

    Starts and ends are added up per instant and then per hour. Only the table of hours, whose size does
    not depend on the number of trips, is read in order as a whole.
    """
    hour = 3_600_000_000
    trips = distinct_rows(read_table(spark, tables_dir, "trips")).filter("stoptime > starttime")
    turns = trips.select(
        F.inline(F.array(
            F.struct(wall_micros("starttime").alias("at"), F.lit(1).alias("change")),
            F.struct(wall_micros("stoptime").alias("at"), F.lit(-1).alias("change")),
        ))
    )
    instants = turns.groupBy("at").agg(F.sum("change").alias("change")).withColumn("n", F.expr(f"at div {hour}"))
    so_far = F.sum("change").over(Window.partitionBy("n").orderBy("at"))
    hours = instants.withColumn("level", so_far).groupBy("n").agg(
        F.max("level").alias("top"),
        F.min("at").alias("first"),
        F.sum("change").alias("change"),
        F.sum(F.col("change") * ((F.col("n") + 1) * hour - F.col("at"))).alias("time"),
    )
    in_order = Window.orderBy("n")
    before = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = hours.withColumns({"before": before, "next": F.coalesce(F.lead("n").over(in_order), F.col("n") + 1)})
    # The level at the hour's first instant counts too, unless trips start or end just then.
    top = F.greatest("top", F.when(F.col("first") > F.col("n") * hour, 0))
    busy = levels.select("n", (F.col("before") + top).alias("peak"), (F.col("before") + F.col("time") / hour).alias("average"))
    quiet = levels.filter("next > n + 1").select(  # nothing starts or ends
        F.explode(F.sequence(F.col("n") + 1, F.col("next") - 1)).alias("n"), (F.col("before") + F.col("change")).alias("peak")
    )
    found = busy.unionByName(quiet.withColumn("average", F.col("peak").cast("double"))).filter("peak > 0")
    return found.select(epoch_to_timestamp(F.col("n") * 3600).alias("hour"), "peak", "average")
