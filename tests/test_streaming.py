"""Streams end equal to their batch jobs, whatever the batch boundaries and restarts.

Inputs are the sf0.01 tables split into several files; one file is one micro-batch. A run
(or a repeated trip) is deliberately spread over several files, and each stream is stopped
after some files and restarted from its checkpoint when the rest arrive.
"""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.plans import bikes, catalog, publishing, weather
from landfall.sources.tables import ARTIST_SEARCH, ARTISTS, read_table, stream_table
from landfall.streaming import jobs, replica
from landfall.streaming.batches import run_to_completion


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def _split(spark, src_dir, name, dst_dir, parts, key):
    """Copy table ``name`` into ``dst_dir/name.parquet/`` as ``parts`` files, by ``key``."""
    df = read_table(spark, src_dir, name)
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    return [df.filter(bucket == i) for i in range(parts)]


def _land(part, dst_dir, name):
    part.coalesce(1).write.mode("append").parquet(f"{dst_dir}/{name}.parquet")


def _run_in_two_steps(spark, sf_dir, scratch, table, key, stream, extra=None, parts=4):
    tables = f"{scratch}/tables"
    out = f"{scratch}/out"
    pieces = _split(spark, sf_dir, table, tables, parts, key)
    for p in pieces[:2]:
        _land(p, tables, table)
    stream(spark, tables, out=out, max_files_per_trigger=1)
    for p in pieces[2:]:
        _land(p, tables, table)
    if extra is not None:
        _land(extra, tables, table)
    return stream(spark, tables, out=out, max_files_per_trigger=1), tables


def _copy(spark, sf_dir, scratch, names):
    for n in names:
        read_table(spark, sf_dir, n).write.parquet(f"{scratch}/tables/{n}.parquet")


def test_station_usage_stream_restarts(spark, sf_dir, scratch):
    _copy(spark, sf_dir, scratch, ["stations"])
    trips = read_table(spark, sf_dir, "trips")
    # repeats of early trips arriving in the last batch must not be counted again
    late_repeats = trips.filter(F.pmod(F.xxhash64(*trips.columns), F.lit(4)) == 0).limit(500)
    got, tables = _run_in_two_steps(
        spark, sf_dir, scratch, "trips", F.col("bikeid"), jobs.station_usage_stream, late_repeats
    )
    expected = bikes.station_usage_all_months(spark, tables, report_folder=f"{scratch}/reports")
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize(
    "table, target, stream, batch, refused",
    [
        ("artist_search", "artists", jobs.artist_stream_upsert, catalog.artist_history_replay, catalog.failed_searches),
        ("album_pages", "albums", jobs.album_stream_upsert, catalog.album_history_replay, catalog.failed_pages),
        (
            "weather_current", "weather_data", jobs.weather_stream_upsert, weather.weather_history_replay,
            weather.rejected_values,
        ),
    ],
)
def test_keyed_stream_upsert_restarts(spark, sf_dir, scratch, table, target, stream, batch, refused):
    _copy(spark, sf_dir, scratch, [target])
    # splitting by request id spreads every run over several batches
    got, tables = _run_in_two_steps(spark, sf_dir, scratch, table, F.col("request_id"), stream)
    assert _rows(got) == _rows(batch(spark, tables))
    kept = spark.read.parquet(f"{scratch}/out/_refused").drop("batch_id")
    assert _rows(kept) == _rows(refused(read_table(spark, tables, table)))


def test_stream_upsert_rerun_changes_nothing(spark, sf_dir, scratch):
    _copy(spark, sf_dir, scratch, ["artists"])
    got, tables = _run_in_two_steps(
        spark, sf_dir, scratch, "artist_search", F.col("request_id"), jobs.artist_stream_upsert
    )
    again = jobs.artist_stream_upsert(spark, tables, out=f"{scratch}/out")
    assert _rows(again) == _rows(got)


def test_delivery_stream_tally_restarts(spark, sf_dir, scratch):
    got, tables = _run_in_two_steps(
        spark, sf_dir, scratch, "deliveries", F.col("delivery_id"), jobs.delivery_stream_tally
    )
    assert _rows(got) == _rows(publishing.delivery_report(spark, tables))
    sums = got.agg(F.sum("sent"), F.sum(F.col("delivered") + F.col("failed"))).first()
    assert sums[0] == sums[1]


def _land_in_time_order(spark, rows, tables):
    """Rows landed as one file, later than all files before it."""
    spark.createDataFrame(rows, ARTIST_SEARCH).coalesce(1).write.mode("append").parquet(f"{tables}/artist_search.parquet")


def test_each_run_is_published_once_when_it_has_landed(spark, sf_dir, scratch):
    searches = read_table(spark, sf_dir, "artist_search").orderBy("requested_at", "request_id").collect()
    runs = sorted({r.run_id for r in searches})
    cuts = [0, *(len(searches) * i // 5 for i in range(1, 5)), len(searches)]
    parts = [searches[a:b] for a, b in zip(cuts, cuts[1:])]
    assert sum(len({r.run_id for r in part}) for part in parts) > len(runs)  # some runs go on in the next file
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    loadable, _ = catalog.artist_increments(read_table(spark, sf_dir, "artist_search"))
    due = Counter(r.run_id for r in loadable.collect())
    for part in parts:
        _land_in_time_order(spark, part, tables)
        got = jobs.snapshot_stream_publish(spark, tables, out=out, max_files_per_trigger=1, more_to_come=part is not parts[-1])
        # whole runs only, and never the one that may go on
        published = Counter(r.run_id for r in got.collect())
        assert all(published[run] == due[run] for run in published)
        assert part is parts[-1] or part[-1].run_id not in published
    assert published == due
    again = jobs.snapshot_stream_publish(spark, tables, out=out)
    assert _rows(again) == _rows(got)


def test_a_run_in_three_batches_is_sent_once_without_its_conflicting_rows(spark, scratch):
    tables = f"{scratch}/tables"
    parts = [
        [_search_row(1, 1, "k", "first", 10), _search_row(2, 1, "n", "new", 5)],
        [_search_row(3, 1, "m", "other", 20, minute=20)],
        [_search_row(4, 1, "k", "changed", 11, minute=40)],  # k has two different rows in run 1 now
        [_search_row(5, 2, "k", "next run", 12, minute=600)],
    ]
    sent = f"{scratch}/sent"
    os.makedirs(sent)

    def sender(topic, batch):
        # made-up broker that notes each message in a file of its own
        for key in batch["key"]:
            open(f"{sent}/{key}-{uuid.uuid4().hex}", "w").close()
        return [(0, i, None) for i in range(len(batch))]

    for rows in parts:
        _land_in_time_order(spark, rows, tables)
        publisher = jobs.RunPublisher(read_table(spark, tables, "artist_search"), f"{scratch}/receipts", sender=sender)
        stream = stream_table(spark, tables, "artist_search", 1)
        run_to_completion(jobs.start_snapshot_stream_publish(stream, publisher, f"{scratch}/checkpoint"))
    assert sorted(f.split("-")[0] for f in os.listdir(sent)) == ["m", "n"]
    for _ in range(2):
        publisher.publish_rest()
    assert sorted(f.split("-")[0] for f in os.listdir(sent)) == ["k", "m", "n"]
    receipts = publisher.published().collect()
    assert sorted((r.run_id, r.msg_key, r.error) for r in receipts) == [(1, "m", None), (1, "n", None), (2, "k", None)]


def test_replica_takes_the_newest_message_whatever_the_order(spark, scratch):
    # made-up messages, some of them unreadable
    value = '{"id": "%s", "genres": "%s", "name": "%s", "followers_total": %s, "popularity": 7}'
    files = [
        [(3, value % ("a", "rock", "third", 30)), (1, value % ("a", "rock", "first", 10)), (1, None), (1, "{")],
        [(2, value % ("a", "rock", "second", 20)), (2, value % ("A", "rock", "other", "null")), (2, '{"error": {"status": 500}}')],
        [(3, value % ("a", "rock", "third", 30)), (1, value % ("a", "pop", "first", '"many"')), (1, '{"id": 5, "genres": "rock"}'), (1, "[1]")],
    ]
    for messages in files:
        rows = spark.createDataFrame([(run, "k", v) for run, v in messages], replica.MESSAGES)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        got = replica.load_topic(spark, f"{scratch}/topic", out=f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == [
        ("A", "other", "rock", None, 7, 2), ("a", "first", "pop", None, 7, 1), ("a", "third", "rock", 30, 7, 3)
    ]
    aside = spark.read.parquet(f"{scratch}/out/_unreadable").collect()
    assert Counter(r.reason for r in aside) == {"no value": 1, "not JSON": 1, "no key": 3}
    assert _rows(replica.load_topic(spark, f"{scratch}/topic", out=f"{scratch}/out")) == _rows(got)


def _search_row(request_id, run_id, artist_id, name, followers, minute=0):
    # made-up search response carrying one artist with one genre
    body = (
        '{"artists": {"items": [{"id": "%s", "name": "%s", "genres": ["rock"], '
        '"followers": {"total": %d}, "popularity": 1}]}}' % (artist_id, name, followers)
    )
    return (request_id, run_id, name, "artist", dt.datetime(2025, 3, 1) + dt.timedelta(minutes=minute), 200, body)


def test_stream_upsert_falls_back_when_a_stored_run_turns_out_conflicting(spark, scratch):
    tables = f"{scratch}/tables"
    spark.createDataFrame([("k", "K", "rock", 0, 0)], ARTISTS).write.parquet(f"{tables}/artists.parquet")
    batches = [
        [_search_row(1, 1, "k", "first", 10), _search_row(2, 1, "n", "new", 5)],
        [_search_row(3, 2, "k", "second", 20), _search_row(4, 2, "n", "newer", 6)],
        # more of run 2 arrives: k now has two different rows in run 2, n only one
        [_search_row(5, 2, "k", "second-bis", 21), _search_row(6, 2, "n", "newer", 6)],
    ]
    out = f"{scratch}/out"
    for rows in batches:
        spark.createDataFrame(rows, ARTIST_SEARCH).coalesce(1).write.mode("append").parquet(
            f"{tables}/artist_search.parquet"
        )
        got = jobs.artist_stream_upsert(spark, tables, out=out, max_files_per_trigger=1)
    final = {r.id: (r.name, r.followers_total) for r in got.collect()}
    assert final == {"k": ("first", 10), "n": ("newer", 6)}
    assert _rows(got) == _rows(catalog.artist_history_replay(spark, tables))


def test_stream_upsert_keeps_its_quarantine(spark, sf_dir, scratch):
    _copy(spark, sf_dir, scratch, ["artists"])
    got, tables = _run_in_two_steps(
        spark, sf_dir, scratch, "artist_search", F.col("request_id"), jobs.artist_stream_upsert
    )
    records = spark.read.parquet(f"{scratch}/out/_quarantine")
    # the newest record per (run, key) is the current one
    latest = records.groupBy("run_id", "id", "genres").agg(
        F.max_by(F.struct("reason", "versions"), "batch_id").alias("r")
    ).select("run_id", "id", "genres", "r.reason", "r.versions")
    assert _rows(latest) == _rows(catalog.artist_quarantine(spark, tables))
