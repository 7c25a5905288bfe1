"""Projection helpers, table scans, paging lookups and report options on rows built here."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from landfall.plans import bikes
from landfall.sources import lookup as lk
from landfall.sources.tables import read_table, scan_table, table_path


def test_scan_table_with_query(spark, sf_dir):
    df = scan_table(
        spark,
        table_path(sf_dir, "trips"),
        "SELECT usertype, count(*) AS n FROM source_table GROUP BY usertype",
        fmt="parquet",
    )
    total = df.agg(F.sum("n")).first()[0]
    assert total == read_table(spark, sf_dir, "trips").count()


def test_album_paging_follows_next_links(spark):
    ids = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "artist_id string")
    pages_of = {"a": 3, "b": 1}
    calls = []

    def transport(url, params):
        # made-up catalog API: artist a has three pages, b one
        artist = url.split("/artists/")[1].split("/")[0]
        page = int(params["offset"]) // lk.ALBUM_PAGE_SIZE
        nxt = "more" if page + 1 < pages_of[artist] else None
        return 200, json.dumps({"items": [{"id": f"{artist}{page}"}], "next": nxt})

    landed = lk.follow_album_pages(ids, "artist_id", transport, max_pages=5)
    got = sorted((r.artist_id, r.page) for r in landed.collect())
    assert got == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    capped = lk.follow_album_pages(ids, "artist_id", transport, max_pages=2)
    assert sorted((r.artist_id, r.page) for r in capped.collect()) == [("a", 0), ("a", 1), ("b", 0)]


def test_report_can_leave_out_trips_without_station(spark, sf_dir):
    trips = read_table(spark, sf_dir, "trips")
    stations = read_table(spark, sf_dir, "stations")
    full = bikes.station_usage(trips, stations).agg(F.sum("trip_count")).first()[0]
    kept = bikes.station_usage(trips, stations, drop_missing_station=True).agg(F.sum("trip_count")).first()[0]
    missing = (
        trips.filter("start_station_name IS NOT NULL AND usertype IS NOT NULL AND start_station_id IS NULL")
        .distinct().count()
    )
    assert missing > 0 and full - kept == missing


def test_station_report_edge_cases_on_small_rows(spark):
    import datetime as dt

    from landfall.operators.clean import filter_month
    from landfall.sources.tables import STATIONS, TRIPS

    def trip(start, station_id, name, usertype, bike):
        return (600, start, start, station_id, name, 0.0, 0.0, 1, "End", 0.0, 0.0, bike, usertype, 1990, "male", None)

    aug = dt.datetime(2016, 8, 1, 0, 0, 0)
    trips = spark.createDataFrame(
        [
            trip(aug, 72, "A St", "Subscriber", 1),
            trip(aug, 72, "A St", "Subscriber", 1),  # exact repeat: counted once
            trip(aug, 72, "A St", "Subscriber", 2),  # differs only in bike: counted
            trip(aug, None, "B St", "Customer", 3),  # no station id: not_defined
            trip(aug, 73, "C St", None, 4),  # no user type: left out
            trip(aug, 99, "D St", "Customer", 5),  # unknown station: not_defined
            trip(dt.datetime(2016, 9, 1), 72, "A St", "Subscriber", 6),  # next month: out
        ],
        TRIPS,
    )
    snap = dt.datetime(2016, 9, 1)
    stations = spark.createDataFrame(
        [
            ("72", "A St", None, 0.0, 0.0, None, "KEY", 1, 1, 1, True, True, snap),
            ("72", "A St", None, 0.0, 0.0, None, "CREDITCARD", 1, 1, 1, True, True, snap - dt.timedelta(days=1)),
            ("072", "A St", None, 0.0, 0.0, None, "ZERO", 1, 1, 1, True, True, snap),  # not decimal text
        ],
        STATIONS,
    )
    report = bikes.station_usage(filter_month(trips, "starttime", "2016-08"), stations)
    assert sorted(tuple(r) for r in report.collect()) == [
        (dt.date(2016, 8, 1), "A St", "Subscriber", "KEY", 2),
        (dt.date(2016, 8, 1), "B St", "Customer", "not_defined", 1),
        (dt.date(2016, 8, 1), "D St", "Customer", "not_defined", 1),
    ]


def test_scan_table_reads_catalog_tables(spark):
    spark.range(5).createOrReplaceTempView("numbers_for_scan")
    assert scan_table(spark, "numbers_for_scan").count() == 5
    odd = scan_table(spark, "numbers_for_scan", "SELECT id FROM source_table WHERE id % 2 = 1")
    assert sorted(r.id for r in odd.collect()) == [1, 3]
