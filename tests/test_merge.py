"""Quarantine, upsert and replay on small keyed rows built here."""

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.operators.merge import latest_per_key, quarantine, replay_upserts, upsert
from landfall.sinks import keyed

SCHEMA = "id string, genres string, name string, followers_total bigint, popularity int"
KEYS = ["id", "genres"]
VALUES = ["name", "followers_total", "popularity"]


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarantine_reasons(spark):
    rows = spark.createDataFrame(
        [
            (1, "a", "rock", "A", 1, 1),
            (1, "a", "rock", "A", 1, 1),  # identical: collapses
            (1, "b", None, "B", 2, 2),  # null genre: null key
            (1, "c", "pop", "C", 3, 3),
            (1, "c", "pop", "C2", 3, 3),  # two versions: duplicate key
            (2, "c", "pop", "C3", 4, 4),  # another run: its own increment
        ],
        "run_id int, " + SCHEMA,
    )
    loadable, bad = quarantine(rows, KEYS, VALUES, ["run_id"])
    assert _set(loadable) == [(1, "a", "rock", "A", 1, 1), (2, "c", "pop", "C3", 4, 4)]
    assert _set(bad) == [(1, "b", None, "null_key", 1), (1, "c", "pop", "duplicate_key", 2)]


def test_upsert_replaces_with_nulls_and_keeps_the_rest(spark):
    target = spark.createDataFrame(
        [("a", "rock", "A", 10, 1), ("a", "pop", "A", 10, 1), ("b", "jazz", "B", 5, 5)], SCHEMA
    )
    inc = spark.createDataFrame([("a", "rock", None, 20, 2), ("c", "folk", "C", 1, 1)], SCHEMA)
    got = _set(upsert(target, inc, KEYS))
    assert got == [
        ("a", "pop", "A", 10, 1),  # a lost genre keeps its old values
        ("a", "rock", None, 20, 2),  # the increment wins, null included
        ("b", "jazz", "B", 5, 5),
        ("c", "folk", "C", 1, 1),
    ]


rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.sampled_from(["a", "b", "c"]),
        st.sampled_from(["rock", "pop", None]),
        st.sampled_from(["X", "Y", None]),
        st.integers(0, 3),
        st.integers(0, 2),
    ),
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_replay_equals_sequential_upserts_and_is_idempotent(spark, rows):
    schema = "run_id int, " + SCHEMA
    target = spark.createDataFrame([("a", "rock", "T", 0, 0), ("z", "pop", "Z", 9, 9)], SCHEMA)
    data = spark.createDataFrame(rows, schema)
    loadable, _ = quarantine(data, KEYS, VALUES, ["run_id"])
    sequential = target
    for run in sorted({r[0] for r in rows}):
        sequential = upsert(sequential, loadable.filter(F.col("run_id") == run).drop("run_id"), KEYS)
    replayed = replay_upserts(target, loadable, KEYS, VALUES)
    assert _set(replayed) == _set(sequential)
    again = replay_upserts(replayed, loadable, KEYS, VALUES)
    assert _set(again) == _set(replayed)
    keys = [tuple(r) for r in replayed.select(*KEYS).collect()]
    assert len(keys) == len(set(keys))


def test_latest_per_key_uses_run_order(spark):
    rows = spark.createDataFrame(
        [(3, "a", "x", "late", 1, 1), (1, "a", "x", "early", 1, 1)], "run_id int, " + SCHEMA
    )
    assert _set(latest_per_key(rows, KEYS, VALUES)) == [("a", "x", "late", 1, 1)]


def test_merge_into_rewrites_only_touched_partitions(spark, scratch):
    path = f"{scratch}/artists"
    seed = spark.createDataFrame(
        [(f"id{i}", "g", f"n{i}", i, i) for i in range(200)], SCHEMA
    ).select(*keyed.ARTISTS.columns)
    keyed.ensure_table(spark, path, keyed.ARTISTS, seed)
    assert not keyed.ensure_table(spark, path, keyed.ARTISTS, seed)  # exists: untouched
    inc = spark.createDataFrame([("id7", "g", "new", 70, 7), ("new1", "g", "N", 1, 1)], SCHEMA).select(
        *keyed.ARTISTS.columns
    )
    touched = keyed.merge_into(spark, path, keyed.ARTISTS, inc)
    assert 1 <= touched <= 2
    table = keyed.read_keyed(spark, path, keyed.ARTISTS)
    assert table.count() == 201
    assert table.filter("id = 'id7'").first().name == "new"
    assert table.filter("id = 'id8'").first().name == "n8"


def test_weather_decimals_round_half_away_from_zero_and_reject_overflow(spark):
    from landfall.plans import weather

    def body(temp, wind, country, lon):
        # made-up observation body in the weather API's shape
        return (
            '{"coord": {"lon": %s, "lat": 52.52}, "weather": [{"main": "Rain"}, {"main": "Mist"}],'
            ' "main": {"temp": %s, "feels_like": 1, "temp_min": 1, "temp_max": 1, "humidity": 50},'
            ' "wind": {"speed": %s}, "dt": 1748433600, "sys": {"country": "%s"}, "name": "X"}'
            % (lon, temp, wind, country)
        )

    rows = [
        (1, 1, 0.0, 0.0, None, 200, body("1.005", "1", "DE", "13.40501")),
        (2, 1, 0.0, 0.0, None, 200, body("-1.005", "1", "DE", "13.40504")),
        (3, 1, 0.0, 0.0, None, 200, body("1", "99.995", "DE", "1")),
        (4, 1, 0.0, 0.0, None, 200, body("1", "99.994", "DE", "1")),
        (5, 1, 0.0, 0.0, None, 200, body("1", "1", "DEU", "1")),
        (6, 1, 0.0, 0.0, None, 200, '{"coord": {"lon": 1'),  # made-up truncated body
        (7, 1, 0.0, 0.0, None, 404, None),
    ]
    obs = spark.createDataFrame(
        rows,
        "request_id long, run_id long, lat double, lon double, requested_at timestamp_ntz, "
        "status int, body string",
    )
    typed, rejects = weather.conformed(obs)
    assert sorted(tuple(r) for r in rejects.collect()) == [(3, "wind_speed"), (5, "country_code")]
    got = {r.request_id: r for r in typed.collect()}
    assert got[1].temp == decimal.Decimal("1.01") and got[2].temp == decimal.Decimal("-1.01")
    assert got[1].lon == got[2].lon == decimal.Decimal("13.4050")
    assert got[4].wind_speed == decimal.Decimal("99.99")
    assert got[1].weather_desc == "Rain, Mist"
    assert got[1].dt == dt.datetime(2025, 5, 28, 12, 0, 0)
    assert set(got) == {1, 2, 4}


def test_failed_merge_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/albums"
    seed = spark.createDataFrame(
        [(f"al{i}", f"n{i}", i, dt.date(2000, 1, 1), f"ar{i % 3}") for i in range(50)],
        keyed.ALBUMS.schema,
    )
    keyed.ensure_table(spark, path, keyed.ALBUMS, seed)
    before = _set(keyed.read_keyed(spark, path, keyed.ALBUMS))
    # an increment whose evaluation fails part-way (division by zero under ANSI mode)
    bad = spark.createDataFrame([(f"al{i}", "x", i, None, "ar0") for i in range(5)], keyed.ALBUMS.schema)
    bad = bad.withColumn("total_tracks", (F.lit(1) / (F.col("total_tracks") - 3)).cast("int"))
    with pytest.raises(Exception):
        keyed.merge_into(spark, path, keyed.ALBUMS, bad)
    assert _set(keyed.read_keyed(spark, path, keyed.ALBUMS)) == before


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from landfall.plans import bikes
    from landfall.sources.tables import read_table

    trips = read_table(spark, sf_dir, "trips")
    stations = read_table(spark, sf_dir, "stations")
    baseline = _set(bikes.station_usage(trips, stations))
    for n in (1, 5, 13):
        assert _set(bikes.station_usage(trips.repartition(n), stations.repartition(n))) == baseline
    loadable, _ = quarantine(
        read_table(spark, sf_dir, "artists").withColumn("run_id", F.lit(1)), KEYS, VALUES, ["run_id"]
    )
    assert _set(loadable.repartition(7)) == _set(loadable)


def test_load_writes_quarantine_with_reasons(spark, sf_dir, scratch):
    from landfall.plans import catalog
    from landfall.sources.landed import parse_searches
    from landfall.sources.tables import read_table

    searches = read_table(spark, sf_dir, "artist_search")
    runs = [r.run_id for r in searches.groupBy("run_id").count().orderBy("run_id").collect()]
    for run in runs[:2] + runs[:1]:  # the first run loaded twice
        catalog.load_artists(
            spark, searches, f"{scratch}/artists", run, f"{scratch}/stage",
            seed=read_table(spark, sf_dir, "artists"), quarantine_path=f"{scratch}/q",
        )
    keys = spark.read.parquet(f"{scratch}/q/keys")
    requests = spark.read.parquet(f"{scratch}/q/requests")
    expected = catalog.artist_quarantine(spark, sf_dir).filter(F.col("run_id").isin(runs[:2]))
    assert _set(keys.select(*expected.columns)) == _set(expected)
    assert set(r.reason for r in requests.collect()) <= {"http_error", "corrupt", "empty"}
    failed = searches.filter(F.col("run_id").isin(runs[:2]))
    assert requests.count() == parse_searches(failed).filter("outcome <> 'ok'").count()


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_quarantine_matches_plain_python(spark, rows):
    data = spark.createDataFrame(rows, "run_id int, " + SCHEMA)
    loadable, bad = quarantine(data, KEYS, VALUES, ["run_id"])
    versions: dict = {}
    for run, i, g, name, f, p in set(rows):
        versions.setdefault((run, i, g), set()).add((name, f, p))
    want_ok, want_bad = [], []
    for (run, i, g), vs in versions.items():
        if g is None or i is None:
            want_bad.append((run, i, g, "null_key", len(vs)))
        elif len(vs) > 1:
            want_bad.append((run, i, g, "duplicate_key", len(vs)))
        else:
            want_ok.append((run, i, g, *next(iter(vs))))
    assert sorted(map(tuple, loadable.collect()), key=str) == sorted(want_ok, key=str)
    assert sorted(map(tuple, bad.collect()), key=str) == sorted(want_bad, key=str)


def test_bucketed_spec_partitions_by_its_own_bucket_count(spark, scratch):
    from landfall.sources import tables

    spec = keyed.bucketed_spec("artists_small", tables.ARTISTS, ("id", "genres"), "id", buckets=4)
    rows = spark.createDataFrame([(f"id{i}", "g", "n", i, i) for i in range(40)], SCHEMA).select(*spec.columns)
    keyed.write_table(rows, f"{scratch}/t", spec)
    assert set(keyed.current_parts(spark, f"{scratch}/t")) == {f"id_bucket={i}" for i in range(4)}
    assert keyed.read_keyed(spark, f"{scratch}/t", spec).count() == 40


def test_every_id_stays_in_its_bucket_or_a_part_of_it(spark):
    from landfall.sinks.buckets import HashBuckets

    by = HashBuckets("id", first=3, most_bytes=100)
    assert by.parts(1, 100) == [1] and by.parts(1, 101) == [5, 6] and by.parts(5, 400) == [29, 30, 31, 32]
    ids = spark.range(2000).select(F.col("id").cast("string").alias("id")).union(spark.createDataFrame([(None,), ("",)], "id string"))
    before = {r.id: r.b for r in ids.select("id", by.column([0, 1, 2]).alias("b")).collect()}
    assert set(before.values()) == {0, 1, 2}
    used = [0, 2, *by.parts(1, 400)]  # 1 in quarters
    used = [b for b in used if b != 14] + by.parts(14, 200)  # and one of them in halves
    after = {r.id: r.b for r in ids.select("id", by.column(used).alias("b")).collect()}
    assert set(after.values()) == set(used) and by.split(used) == {1, 5, 6, 14}
    assert all(after[i] == before[i] or before[i] == 1 for i in before)


def test_buckets_split_as_the_table_grows(spark, scratch):
    from landfall.sinks import buckets
    from landfall.sources import tables

    path = f"{scratch}/t"
    spec = keyed.bucketed_spec("artists_small", tables.ARTISTS, ("id", "genres"), "id", buckets=2, most_bytes=3000)

    def rows(ids, name):
        return spark.createDataFrame([(f"id{i}", "g", f"{name} {i}", i, i) for i in ids], SCHEMA).select(*spec.columns)

    keyed.ensure_table(spark, path, spec)
    want = {}
    for turn, ids in enumerate([range(400), range(300, 900), range(5), range(2000), range(5), []]):
        touched = keyed.merge_into(spark, path, spec, rows(ids, f"turn{turn}") if ids else spark.createDataFrame([], spec.schema))
        want |= {f"id{i}": f"turn{turn} {i}" for i in ids}
        found = keyed.read_keyed(spark, path, spec).collect()
        assert len(found) == len(want) and {r.id: r.name for r in found} == want
    assert touched == 0
    parts = keyed.current_parts(spark, path)
    assert len(parts) > 8
    assert keyed.merge_into(spark, path, spec, rows([7], "last")) == 1  # one of many buckets is rewritten
    now = keyed.current_parts(spark, path)
    assert sum(now.get(n) == f for n, f in parts.items()) == len(parts) - 1
    assert buckets.HashBuckets("id", 2).split(int(n.split("=")[1]) for n in now).isdisjoint(int(n.split("=")[1]) for n in now)


def test_a_load_merges_again_when_another_one_has_split_its_bucket(spark, scratch):
    from landfall.sources import tables

    path = f"{scratch}/t"
    spec = keyed.bucketed_spec("artists_small", tables.ARTISTS, ("id", "genres"), "id", buckets=1, most_bytes=2000)

    def rows(ids, name):
        return spark.createDataFrame([(f"id{i}", "g", name, i, i) for i in ids], SCHEMA).select(*spec.columns)

    keyed.ensure_table(spark, path, spec, rows(range(500), "seed"))
    read = keyed.current_version(spark, path)
    keyed.merge_into(spark, path, spec, rows([1, 2], "first"), base=read)
    assert len(keyed.current_parts(spark, path)) > 1
    keyed.merge_into(spark, path, spec, rows([2, 3, 900], "second"), base=read)
    found = {r.id: r.name for r in keyed.read_keyed(spark, path, spec).collect()}
    assert len(found) == 501 == keyed.read_keyed(spark, path, spec).count()
    assert [found[f"id{i}"] for i in (1, 2, 3, 4, 900)] == ["first", "second", "second", "seed", "second"]


def test_a_write_that_stops_before_its_last_step_changes_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/artists"
    rows = [(f"id{i}", "g", f"n{i}", i, i) for i in range(50)]
    seed = spark.createDataFrame(rows, SCHEMA).select(*keyed.ARTISTS.columns)
    changes = seed.withColumn("name", F.lit("new"))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as during:
        during.setattr(keyed, "rename_path", stopped)
        with pytest.raises(RuntimeError):
            keyed.ensure_table(spark, path, keyed.ARTISTS, seed)
    assert keyed.ensure_table(spark, path, keyed.ARTISTS, seed)  # the half-written table does not count
    with monkeypatch.context() as during:
        during.setattr(keyed, "rename_path", stopped)
        with pytest.raises(RuntimeError):
            keyed.merge_into(spark, path, keyed.ARTISTS, changes)
    assert keyed.read_keyed(spark, path, keyed.ARTISTS).where("name = 'new'").count() == 0
    keyed.merge_into(spark, path, keyed.ARTISTS, changes)
    assert keyed.read_keyed(spark, path, keyed.ARTISTS).where("name = 'new'").count() == 50


def test_two_loads_at_once_lose_no_row(spark, scratch):
    path = f"{scratch}/artists"
    rows = [(f"id{i}", "g", f"n{i}", i, i) for i in range(60)]
    keyed.ensure_table(spark, path, keyed.ARTISTS, spark.createDataFrame(rows, SCHEMA).select(*keyed.ARTISTS.columns))

    def increment(ids, name):
        return spark.createDataFrame([(i, "g", name, 1, 1) for i in ids], SCHEMA).select(*keyed.ARTISTS.columns)

    read = keyed.current_version(spark, path)  # both loads start from this version
    keyed.merge_into(spark, path, keyed.ARTISTS, increment(["id1", "id2", "new1"], "first"), base=read)
    keyed.merge_into(spark, path, keyed.ARTISTS, increment(["id2", "id3", "new2"], "second"), base=read)
    names = {r.id: r.name for r in keyed.read_keyed(spark, path, keyed.ARTISTS).collect()}
    assert len(names) == 62 and names["id4"] == "n4"
    assert [names[i] for i in ("id1", "id2", "id3", "new1", "new2")] == ["first", "second", "second", "first", "second"]
    assert keyed.current_version(spark, path).number == 3


def test_a_version_number_is_taken_by_one_writer_only(spark, scratch, monkeypatch):
    path = f"{scratch}/albums"
    seed = spark.createDataFrame([("al0", "n", 1, None, "ar0")], keyed.ALBUMS.schema)
    keyed.ensure_table(spark, path, keyed.ALBUMS, seed)
    read = keyed.current_version(spark, path)
    assert keyed._take_next(spark, path, read, read.parts)
    # the other writer looks before the first one has finished, and renames after
    monkeypatch.setattr(keyed, "path_exists", lambda *_: False)
    assert not keyed._take_next(spark, path, read, {})
    assert keyed.current_version(spark, path).parts == read.parts
    assert keyed.read_keyed(spark, path, keyed.ALBUMS).count() == 1


def test_overlapping_runs_end_as_one_after_the_other(spark, data_root):
    from landfall.plans import catalog
    from landfall.sources.tables import read_table

    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        searches = read_table(spark, tables, "artist_search")
        runs = sorted(r.run_id for r in searches.select("run_id").distinct().collect())[-2:]
        loads = []
        for run in runs:
            loadable, _ = catalog.artist_increments(searches.filter(F.col("run_id") == run))
            loads.append({(r.id, r.genres): (r.name, r.followers_total, r.popularity) for r in loadable.collect()})
        before = {(r.id, r.genres): (r.name, r.followers_total, r.popularity) for r in read_table(spark, tables, "artists").collect()}
        rows = catalog.overlapping_run_loads(spark, tables).collect()
        found = {(r.id, r.genres): (r.name, r.followers_total, r.popularity) for r in rows}
        assert len(found) == len(rows) and set(loads[0]) & set(loads[1])
        assert found in (before | loads[0] | loads[1], before | loads[1] | loads[0])
