"""Lookup, table, report and publishing jobs against values worked out in plain Python."""

import json
import os
from collections import Counter, defaultdict

import pytest

from landfall.plans import bikes, catalog, lookups, publishing, storage, weather
from landfall.sinks import keyed
from landfall.sinks.messages import publish_messages
from landfall.sources.lookup import NO_RESPONSE
from landfall.sources.tables import read_table


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def _newest(landed, keys):
    rows = sorted(landed.collect(), key=lambda r: (r.requested_at, r.request_id))
    return {tuple(r[k] for k in keys): (r.status, r.body) for r in rows}


def _answers(df, keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): (r.status, r.body) for r in rows}
    assert len(found) == len(rows)
    return found


def test_search_lookup_gives_the_newest_answer_per_name(spark, small_dir):
    expected = _newest(read_table(spark, small_dir, "artist_search"), ["query"])
    assert _answers(lookups.lookup_search(spark, small_dir), ["query"]) == expected
    albums = _answers(lookups.lookup_search(spark, small_dir, item_type="album"), ["query"])
    assert albums == dict.fromkeys(expected, (NO_RESPONSE, None))


def test_album_lookup_follows_every_found_artist_to_the_last_page(spark, small_dir):
    artists = set()
    for r in read_table(spark, small_dir, "artist_search").filter("status = 200").collect():
        try:
            items = json.loads(r.body)["artists"]["items"]
        except (TypeError, ValueError):
            continue
        artists |= {i["id"] for i in items[:1]}
    landed = _newest(read_table(spark, small_dir, "album_pages"), ["artist_id", "page"])

    def has_next(status, body):
        try:
            return status == 200 and json.loads(body).get("next") is not None
        except (TypeError, ValueError):
            return False

    expected = {}
    for artist in artists:
        for page in range(3):
            expected[artist, page] = landed.get((artist, page), (NO_RESPONSE, None))
            if not has_next(*expected[artist, page]):
                break
    found = _answers(lookups.lookup_children(spark, small_dir, max_pages=3), ["artist_id", "page"])
    assert found == expected and len(found) > len(artists)


def test_place_and_observation_lookups_give_the_newest_answers(spark, small_dir):
    geocodes = _newest(read_table(spark, small_dir, "geocode_results"), ["city", "country"])
    assert _answers(lookups.lookup_geocode(spark, small_dir), ["city", "country"]) == geocodes
    observed = _newest(read_table(spark, small_dir, "weather_current"), ["lat", "lon"])
    places = {(r.lat, r.lon) for r in weather.geocode_first_match(spark, small_dir).collect()}
    expected = {p: observed.get(p, (NO_RESPONSE, None)) for p in places}
    assert _answers(lookups.lookup_observation(spark, small_dir), ["lat", "lon"]) == expected


def test_targets_are_created_once(spark, small_dir, scratch):
    made = {r.table_name: (r.created, r.rows) for r in storage.ensure_table(spark, small_dir).collect()}
    names = ["artists", "albums", "weather_data"]
    assert made == {n: (True, read_table(spark, small_dir, n).count()) for n in names}
    assert all(r.created for r in storage.ensure_targets(spark, scratch).collect())
    assert not any(r.created for r in storage.ensure_targets(spark, scratch, small_dir).collect())
    assert keyed.read_keyed(spark, f"{scratch}/catalog/artists", keyed.ARTISTS).isEmpty()


def test_staging_holds_the_newest_run_only(spark, small_dir, scratch):
    searches = read_table(spark, small_dir, "artist_search")
    rows = catalog.artist_rows(searches).filter(f"run_id = {catalog.latest_run(searches)}").collect()
    versions = defaultdict(set)
    for r in rows:
        versions[r.id, r.genres].add(tuple(r))
    loadable = sum(None not in key and len(found) == 1 for key, found in versions.items())
    staged = {r.table_name: r.rows for r in storage.stage_increment(spark, small_dir).collect()}
    assert staged["artists_inc"] == loadable > 0
    for value in ("old", "new"):
        keyed.stage_increment(spark.createDataFrame([(value,)], "v string"), f"{scratch}/staged")
    assert _rows(spark.read.parquet(f"{scratch}/staged")) == {("new",): 1}


def test_reports_read_back_as_computed(spark, small_dir, scratch):
    expected = _rows(bikes.station_usage_report(spark, small_dir, "2016-08"))
    assert _rows(storage.write_csv(spark, small_dir, "2016-08")) == expected
    storage.publish_report(spark, small_dir, "2016-07", scratch)
    assert _rows(storage.publish_report(spark, small_dir, "2016-08", scratch)) == expected


def test_tally_counts_the_receipts_of_failed_sends(spark, small_dir):
    def sender(topic, batch):
        # made-up broker that refuses every message whose key ends in an even digit or letter code
        return [(None, None, "refused") if ord(k[-1]) % 2 == 0 else (0, i, None) for i, k in enumerate(batch["key"])]

    keys = [r.id for r in read_table(spark, small_dir, "artists").collect()]
    failed = sum(ord(k[-1]) % 2 == 0 for k in keys)
    tally = storage.publish_messages(spark, small_dir, "t", sender=sender).first()
    assert tuple(tally) == ("t", len(keys), len(keys) - failed, failed)
    none = spark.createDataFrame([], "key string, value string")
    assert tuple(publish_messages(none, "t", sender=sender).first()) == ("t", 0, 0, 0)


def test_snapshot_reaches_the_topic_again_on_every_run(spark, small_dir, scratch):
    artists = Counter((r.id, json.dumps(r.asDict(), sort_keys=True)) for r in read_table(spark, small_dir, "artists").collect())
    for runs in (1, 2):
        publishing.table_snapshot_publish(spark, small_dir, "t", topic_folder=scratch)
        topic = spark.read.schema("key string, value string").json(f"{scratch}/t").collect()
        sent = Counter((r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in topic)
        assert sent == Counter({m: n * runs for m, n in artists.items()})


def test_an_odd_number_costs_its_value_not_its_row(spark, scratch):
    # made-up observations: a huge temperature, a fractional humidity and wind direction, a cut-off body
    body = '{"coord": {"lon": 1.5, "lat": 2}, "weather": [], "main": {"temp": %s, "humidity": %s}, "wind": {"speed": 1, "deg": %s}, "dt": 0}'
    bodies = [body % ("1e21", "50", "10"), body % ("1.005", "55.5", "200.5"), body % ("1.005", "50", "10"), body[:40]]
    rows = [(i, 1, 0.0, 0.0, None, 200, b) for i, b in enumerate(bodies)]
    read_schema = "request_id long, run_id long, lat double, lon double, requested_at timestamp_ntz, status int, body string"
    spark.createDataFrame(rows, read_schema).write.parquet(f"{scratch}/weather_current.parquet")
    assert _rows(weather.conform_schema(spark, scratch)) == {("0", "temp"): 1, ("1", "humidity"): 1}
    typed, _ = weather.conformed(read_table(spark, scratch, "weather_current"))
    assert [(r.request_id, str(r.temp), r.humidity) for r in typed.collect()] == [(2, "1.01", 50)]
    flat = {r.request_id: r for r in weather.flatten_observations(spark, scratch).collect()}
    assert set(flat) == {0, 1, 2}
    assert (flat[0].main_temp, flat[0].main_humidity) == (1e21, 50)
    assert (flat[1].main_temp, flat[1].main_humidity, flat[1].wind_speed, flat[1].wind_deg) == (1.005, None, 1.0, None)
