"""Warehouse reports, demand forecasts, connected groups, message receipts and resumed lookups."""

import datetime as dt
import os
import random
import time
import urllib.error
import urllib.request
from collections import Counter, defaultdict
from email.message import Message

import pytest
from pyspark.sql import functions as F

from landfall.operators.components import group_members
from landfall.plans import forecast, lookups, publishing, warehouse
from landfall.sinks import reports
from landfall.sources import lookup as lk
from landfall.sources.tables import TRIPS, read_table


def _rows(df):
    return Counter(tuple(map(str, r)) for r in df.collect())


# ---------------------------------------------------------------- groups


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_groups_equal_a_plain_union_find(spark, kind):
    rng = random.Random(3)
    chain = [(i + d, 10_000 + i) for i in range(300) for d in (0, 1)]  # 301 members in one long chain
    crowd = [(1000 + i, 1) for i in range(2000)] + [(1000, 2), (999, 2)]  # one group with very many members
    mixed = [(5000 + rng.randrange(120), 50_000 + rng.randrange(90)) for _ in range(160)]
    rows = chain + crowd + mixed + [(7, None), (None, 1), (None, None), (8000, 3), (8000, 3)]
    name = (lambda v: v) if kind == "bigint" else (lambda v: None if v is None else f"{'aB'[v % 2]}{v}")
    rows = [(name(m), g) for m, g in rows]
    parent = {m: m for m, _ in rows if m is not None}

    def top(m):
        while parent[m] != m:
            m = parent[m]
        return m

    members = defaultdict(list)
    for m, g in rows:
        if m is not None and g is not None:
            members[g].append(m)
    for linked in members.values():
        for m in linked[1:]:
            a, b = sorted((top(linked[0]), top(m)))
            parent[b] = a
    found = group_members(spark.createDataFrame(rows, f"member {kind}, g bigint"), "member", "g").collect()
    assert {r.member: r.root for r in found} == {m: top(m) for m in parent} and len(found) == len(parent)


# ---------------------------------------------------------------- forecast


def _ridden(station, day, count):
    start = dt.datetime.combine(day, dt.time(8))
    return [(600, start, start, station, None, None, None, 1, None, None, None, n, None, None, None, None) for n in range(count)]


def test_forecast_is_no_worse_than_the_naive_one_and_never_missing(spark, data_root):
    for tables in ("sf0.001", "sf0.01", "odd"):
        trips = read_table(spark, f"{data_root}/{tables}", "trips")
        actual = {(r.start_station_id, r.trip_date): r.trips for r in forecast.daily_demand(trips).collect()}
        found = forecast.station_demand_forecast(spark, f"{data_root}/{tables}").collect()
        stations = trips.filter("starttime < '2016-09-01' and start_station_id is not null").select("start_station_id").distinct()
        assert len(found) == 30 * stations.count() and all(r.forecast >= 0 for r in found)
        error = naive = 0
        for r in found:
            demand = actual.get((r.start_station_id, r.trip_date), 0)
            error += abs(r.forecast - demand)
            naive += abs(actual.get((r.start_station_id, r.trip_date - dt.timedelta(days=35)), 0) - demand)
        assert error <= naive


def test_later_trips_change_no_forecast_and_weekdays_show(spark, scratch):
    rows = []
    for age in range(1, 71):
        day = dt.date(2016, 9, 1) - dt.timedelta(days=age)
        rows += _ridden(1, day, 3 if day.weekday() < 5 else 30) + _ridden(2, day, 1)
    spark.createDataFrame(rows + rows[:50], TRIPS).write.parquet(f"{scratch}/a/trips.parquet")
    later = _ridden(1, dt.date(2016, 9, 1), 99) + _ridden(3, dt.date(2016, 9, 9), 9)
    spark.createDataFrame(rows + later, TRIPS).write.parquet(f"{scratch}/b/trips.parquet")
    found = forecast.station_demand_forecast(spark, f"{scratch}/a")
    assert _rows(found) == _rows(forecast.station_demand_forecast(spark, f"{scratch}/b"))
    by_day = {(r.start_station_id, r.trip_date.day): r.forecast for r in found.collect()}
    assert len(by_day) == 60 and by_day[1, 3] > 4 * by_day[1, 5] and by_day[1, 3] > by_day[2, 3]
    spark.createDataFrame([], TRIPS).write.parquet(f"{scratch}/c/trips.parquet")
    assert forecast.station_demand_forecast(spark, f"{scratch}/c").isEmpty()


# ---------------------------------------------------------------- warehouse reports


def test_a_table_name_gives_the_rows_of_a_query_for_everything(spark, odd_dir, scratch, caplog):
    spark.range(3).createOrReplaceTempView("stations")  # the caller's own view keeps its meaning
    with caplog.at_level("INFO"):
        by_name = warehouse.warehouse_query_report(spark, odd_dir, "stations", scratch, "stations.csv")
    stations = read_table(spark, odd_dir, "stations")
    assert _rows(by_name) == _rows(stations) == _rows(warehouse.read_source(spark, odd_dir, "SELECT * FROM stations"))
    assert f"{stations.count()} rows published" in caplog.text and spark.table("stations").count() == 3
    joined = "SELECT a.id FROM artists a JOIN albums b ON a.id = b.artist_id"
    albums = Counter(r.artist_id for r in read_table(spark, odd_dir, "albums").collect())
    credited = sum(albums[r.id] for r in read_table(spark, odd_dir, "artists").collect())
    assert warehouse.read_source(spark, odd_dir, joined).count() == credited > 0
    nested = warehouse.warehouse_query_report(spark, odd_dir, "SELECT array(1, 2) AS a", scratch, "nested.csv")
    assert nested.first().a == [1, 2]
    spark.catalog.dropTempView("stations")


def test_a_stopped_report_leaves_the_earlier_one(spark, scratch, monkeypatch):
    def text():
        folder = f"{scratch}/r.csv"
        return "".join(open(f"{folder}/{f}").read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))

    reports.publish_report(spark.createDataFrame([("old",)], "v string"), scratch, "r.csv", single_file=True)
    failing = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("string").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        reports.publish_report(failing, scratch, "r.csv")
    assert text() == "v\nold\n"
    rename = reports.rename_path

    def stuck(session, source, target):
        return not (".new-" in source and target.endswith("r.csv")) and rename(session, source, target)

    monkeypatch.setattr(reports, "rename_path", stuck)
    with pytest.raises(RuntimeError, match="could not publish"):
        reports.publish_report(spark.createDataFrame([("new",)], "v string"), scratch, "r.csv", single_file=True)
    assert text() == "v\nold\n"


# ---------------------------------------------------------------- receipts


def test_each_message_has_its_own_result_and_is_sent_once(spark, odd_dir, scratch, caplog):
    artists = read_table(spark, odd_dir, "artists")
    sent = f"{scratch}/sent"
    os.makedirs(sent)

    def sender(topic, batch):
        # made-up broker that notes each message and refuses keys ending in an even character code
        for i, key in enumerate(batch["key"]):
            open(f"{sent}/{os.getpid()}-{time.time_ns()}-{i}", "w").close()
        return [(None, None, f"no room for {k}") if ord(k[-1]) % 2 == 0 else (0, i, None) for i, k in enumerate(batch["key"])]

    with caplog.at_level("INFO"):
        results = publishing.publish_with_receipts(artists, sender, f"{scratch}/receipts")
    expected = {
        (r.id, r.genres, ord(r.id[-1]) % 2 == 1, f"no room for {r.id}" if ord(r.id[-1]) % 2 == 0 else None)
        for r in artists.collect()
    }
    assert {tuple(r) for r in results.collect()} == expected and results.count() == len(expected)
    publishing.publish_with_receipts(artists, sender, f"{scratch}/receipts").collect()
    assert len(os.listdir(sent)) == len(expected)
    failed = sum(not delivered for _, _, delivered, _ in expected)
    assert f"{len(expected)}, delivered {len(expected) - failed}, failed {failed}" in caplog.text


# ---------------------------------------------------------------- resumed lookups


def test_a_second_resume_asks_only_for_what_is_still_open(spark, odd_dir, scratch):
    first = lookups.lookup_resume(spark, odd_dir, scratch).collect()
    again = lookups.lookup_resume(spark, odd_dir, scratch).collect()
    open_keys = {tuple(r)[:3] for r in first if r.outcome not in lookups.GOOD}
    assert {tuple(r)[:3] for r in again if r.requested} == open_keys
    assert len(first) == len(again) and sum(r.requested for r in first) > len(open_keys)


def test_resumed_requests_go_to_the_service_once_per_run_and_key(spark, scratch):
    schema = "request_id long, run_id long, query string, item_type string, requested_at timestamp_ntz, status int, body string"
    good = '{"artists": {"items": [{"id": "x"}]}}'
    at = dt.datetime(2025, 3, 1)
    rows = [(1, 1, "a", "artist", at, 200, good), (2, 1, "a", "artist", at, 500, None), (3, 1, "b", "artist", at, 500, None),
            (4, 1, "b", "artist", at, 200, good[:9]), (5, 2, "b", "artist", at, 429, None), (6, 2, "c", "artist", at, 500, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/artist_search.parquet")

    def service(url, params):
        # made-up service that knows b only
        return (200, good) if params["q"] == "b" else (503, None)

    found = lookups.resume_lookup(spark, scratch, "artist_search", f"{scratch}/answers", service).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (1, "a", False, "ok"), (1, "b", True, "ok"), (2, "b", True, "ok"), (2, "c", True, "http_error")
    ]
    landed = spark.read.parquet(f"{scratch}/answers").collect()
    assert sorted((r.run_id, r.query, r.status, r.body) for r in landed) == [(1, "b", 200, good), (2, "b", 200, good), (2, "c", 503, None)]


def test_the_next_request_waits_as_long_as_the_service_asks(monkeypatch):
    times = []

    def answer(request, timeout):
        # made-up service that asks for a pause of 0.3 seconds
        times.append(time.time())
        headers = Message()
        headers["Retry-After"] = "0.3"
        raise urllib.error.HTTPError(request.full_url, 429, "slow down", headers, None)

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    get = lk.http_transport()
    assert [get("https://api.example/x", {})[0] for _ in range(3)] == [429] * 3
    assert all(b - a >= 0.29 for a, b in zip(times, times[1:]))
    assert lk.asked_wait("Wed, 21 Oct 2015 07:28:00 GMT") == lk.asked_wait("soon") == lk.asked_wait(None) == 0
