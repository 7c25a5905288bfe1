"""Approximate queries against exact answers, and the partitioned JDBC scan against a
table written to an embedded in-memory database."""

import uuid
from pyspark.sql import functions as F

from landfall.plans import bikes, catalog
from landfall.sources.tables import read_table


def _check_estimates(pairs):
    assert pairs, "no groups"
    close = 0
    for est, exact in pairs:
        if exact < 100:
            assert est == exact
        close += abs(est - exact) <= 0.05 * exact
    assert close >= 0.95 * len(pairs)


def test_distinct_bikes_estimates(spark, data_root):
    for d in (f"{data_root}/sf0.1", f"{data_root}/odd"):
        est = bikes.approx_distinct_bikes_per_station(spark, d)
        exact = (
            read_table(spark, d, "trips").filter("start_station_id IS NOT NULL")
            .groupBy("start_station_id").agg(F.countDistinct("bikeid").alias("exact"))
        )
        rows = est.join(exact, "start_station_id", "full").collect()
        _check_estimates([(r.bikes, r.exact) for r in rows])


def test_distinct_artists_per_genre_estimates(spark, data_root):
    d = f"{data_root}/sf0.1"
    est = catalog.approx_distinct_artists_per_genre(spark, d)
    fm = catalog.first_matches(read_table(spark, d, "artist_search"))
    exact = fm.select("artist_id", F.explode("genres").alias("genre")).filter("genre IS NOT NULL").groupBy(
        "genre"
    ).agg(F.countDistinct("artist_id").alias("exact"))
    rows = est.join(exact, "genre", "full").collect()
    _check_estimates([(r.artists, r.exact) for r in rows])


def test_duration_quantile_ranks(spark, sf_dir):
    q = bikes.approx_trip_duration_quantiles(spark, sf_dir)
    trips = (
        read_table(spark, sf_dir, "trips").filter("start_station_id IS NOT NULL").distinct()
        .select("start_station_id", F.trunc(F.to_date("starttime"), "month").alias("month"), "tripduration")
    )
    groups = trips.groupBy("start_station_id", "month").agg(F.sort_array(F.collect_list("tripduration")).alias("v"))
    joined = groups.join(q, ["start_station_id", "month"]).collect()
    assert len(joined) == q.count() == groups.count()
    for r in joined:
        n = len(r.v)
        for value, p in ((r.p50, 0.5), (r.p90, 0.9)):
            lo = sum(1 for x in r.v if x < value)
            hi = sum(1 for x in r.v if x <= value)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
