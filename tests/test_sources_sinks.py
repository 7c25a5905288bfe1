"""Sources and sinks on small rows built here: CSV conventions, publishing, receipts,
lookups, JDBC predicates, and plan shape (pushdown, no Python after landing)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landfall.operators.clean import filter_month
from landfall.plans import bikes, catalog, weather
from landfall.sinks.messages import delivery_tally, send_with_receipts
from landfall.sinks.reports import publish_report, write_csv
from landfall.sources import lookup as lk
from landfall.sources.tables import read_table


def _csv_text(path):
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return "".join(open(os.path.join(path, p)).read() for p in parts)


def test_csv_doubles_quotes_keeps_padding_and_writes_null_and_empty_alike(spark, scratch):
    df = spark.createDataFrame(
        [('a"b', 1), ("x,y", 2), (None, 3), ("", 4), ("  pad ", 5)], "s string, n int"
    )
    write_csv(df, f"{scratch}/r.csv", single_file=True)
    lines = _csv_text(f"{scratch}/r.csv").splitlines()
    assert lines == ["s,n", '"a""b",1', '"x,y",2', ",3", ",4", "  pad ,5"]


def test_publish_replaces_only_the_named_report(spark, scratch):
    a = spark.createDataFrame([("old",)], "v string")
    b = spark.createDataFrame([("new",)], "v string")
    publish_report(a, scratch, "report.csv", single_file=True)
    publish_report(a, scratch, "sibling.csv", single_file=True)
    publish_report(b, scratch, "report.csv", single_file=True)
    assert _csv_text(f"{scratch}/report.csv").splitlines() == ["v", "new"]
    assert _csv_text(f"{scratch}/sibling.csv").splitlines() == ["v", "old"]


def test_receipts_count_failed_sends(spark):
    msgs = spark.createDataFrame([(f"ar{i}", f'{{"i": {i}}}') for i in range(40)], "key string, value string")

    def sender(topic, batch):
        # made-up broker: every key whose number divides by 13 fails
        return [
            (None, None, "broker unavailable") if int(k[2:]) % 13 == 0 else (0, i, None)
            for i, k in enumerate(batch["key"])
        ]

    receipts = send_with_receipts(msgs, "t", sender)
    row = delivery_tally(receipts).first()
    assert (row.topic, row.sent, row.delivered, row.failed) == ("t", 40, 36, 4)


def test_lookup_calls_transport_once_per_distinct_key(spark):
    keys = spark.createDataFrame([("Korn",), ("Korn",), ("Prodigy",), (None,)], "query string")

    def transport(url, params):
        # made-up API answering from the request alone
        if params["q"] in (None, "None"):
            return 400, '{"error": {"status": 400}}'
        return 200, '{"artists": {"items": [{"id": "%s", "name": "%s"}]}}' % (params["q"], params["q"])

    landed = lk.lookup_search(keys, "query", transport, num_partitions=2, requests_per_task=3)
    rows = sorted((r.query or "", r.status) for r in landed.collect())
    assert rows == [("", 400), ("Korn", 200), ("Prodigy", 200)]
    assert all("type=artist" in r.request and "limit=2" in r.request for r in landed.collect())


def test_search_item_type_is_validated(spark):
    keys = spark.createDataFrame([("x",)], "query string")
    with pytest.raises(ValueError):
        lk.lookup_search(keys, "query", lambda u, p: (200, "{}"), item_type="podcast")


def test_month_filter_is_half_open_and_pushed_to_the_scan(spark, sf_dir):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 8, 1),), (dt.datetime(2016, 8, 31, 23, 59, 59),), (dt.datetime(2016, 9, 1),)],
        "starttime timestamp_ntz",
    )
    assert filter_month(df, "starttime", "2016-08").count() == 2
    plan = filter_month(read_table(spark, sf_dir, "trips"), "starttime", "2016-08")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(starttime), GreaterThanOrEqual(starttime" in plan
    assert "LessThan(starttime" in plan


def test_report_reads_only_needed_and_runs_without_python(spark, sf_dir):
    report = bikes.station_usage(
        read_table(spark, sf_dir, "trips"), read_table(spark, sf_dir, "stations")
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    loads = [weather.conformed(read_table(spark, sf_dir, "weather_current"))[0],
             catalog.artist_rows(read_table(spark, sf_dir, "artist_search"))]
    for df in loads:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Pandas" not in plan


def test_station_snapshot_never_multiplies_trips(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        trips = read_table(spark, d, "trips")
        enriched = bikes.trips_with_stations(trips, read_table(spark, d, "stations"))
        assert enriched.count() == trips.count()
        report = bikes.station_usage(trips, read_table(spark, d, "stations"))
        kept = trips.filter("start_station_name IS NOT NULL AND usertype IS NOT NULL").distinct().count()
        assert report.agg(F.sum("trip_count")).first()[0] == kept


def test_kafka_sender_turns_delivery_reports_into_receipts(monkeypatch):
    import sys
    import types

    import pandas as pd

    from landfall.sinks.messages import kafka_sender

    class FakeProducer:
        # made-up client standing in for a Kafka producer: keys ending in 3 fail
        def __init__(self, conf):
            self.pending = []

        def produce(self, topic, key, value, on_delivery):
            self.pending.append((key, on_delivery))

        def poll(self, timeout):
            return 0

        def flush(self, timeout):
            for offset, (key, cb) in enumerate(self.pending):
                msg = types.SimpleNamespace(partition=lambda: 1, offset=lambda o=offset: o)
                cb("broker down" if key.endswith("3") else None, msg)

    monkeypatch.setitem(sys.modules, "confluent_kafka", types.SimpleNamespace(Producer=FakeProducer))
    send = kafka_sender({"bootstrap.servers": "unused:9092"})
    batch = pd.DataFrame({"key": ["a1", "a2", "a3"], "value": ["{}", "{}", "{}"]})
    assert send("t", batch) == [(1, 0, None), (1, 1, None), (None, None, "broker down")]


def test_http_transport_lands_unreachable_hosts_as_failed_requests():
    # nothing listens on this local port, so the connection is refused on the machine itself
    get = lk.http_transport(timeout=0.5)
    status, body = get("http://127.0.0.1:1/none", {"q": "x"})
    assert status == lk.NO_RESPONSE and body.startswith("no response")
