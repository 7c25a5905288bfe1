"""Daily transports of bikes from stations that filled up to stations that ran empty."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.bikes import station_daily_balance, station_snapshot

EARTH_RADIUS_KM = 6371.0


def distances(latitude: np.ndarray, longitude: np.ndarray, to_latitude: np.ndarray, to_longitude: np.ndarray) -> np.ndarray:
    """Great-circle distances in kilometres from each place of the first list to each of the second."""
    a, b = np.radians(latitude)[:, None], np.radians(to_latitude)[None, :]
    turn = np.radians(to_longitude)[None, :] - np.radians(longitude)[:, None]
    half = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(turn / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def plan_day(stations: pd.DataFrame) -> pd.DataFrame:
    """Moves of one day: the closest pair of a surplus and a shortage is served first, as far as it can be.

    ``stations`` has ``day``, ``station_id``, ``change``, ``latitude`` and ``longitude``, one row a station.
    """
    stations = stations.sort_values("station_id")
    full, short = stations[stations["change"] > 0], stations[stations["change"] < 0]
    apart = distances(*(s[c].to_numpy(float) for s in (full, short) for c in ("latitude", "longitude")))
    surplus, shortage = full["change"].to_numpy(np.int64).copy(), -short["change"].to_numpy(np.int64)
    givers, takers, day = full["station_id"].to_numpy(), short["station_id"].to_numpy(), stations["day"].iloc[0]
    moves, left = [], min(surplus.sum(), shortage.sum())
    for pair in np.argsort(apart, axis=None, kind="stable"):
        if not left:
            break
        i, j = divmod(int(pair), len(takers))
        bikes = min(surplus[i], shortage[j])
        if bikes:
            moves.append((day, givers[i], takers[j], bikes))
            surplus[i] -= bikes
            shortage[j] -= bikes
            left -= bikes
    return pd.DataFrame(moves, columns=["day", "from_station_id", "to_station_id", "bikes"])


def bike_rebalancing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes to move each day from which station to which, over short distances.

    Trips are counted per station and day first, so a day's plan sees one row for each station. Only
    stations that the station feed knows take part.
    """
    places = station_snapshot(spark, tables_dir).select("station_id", "latitude", "longitude")
    changes = (
        station_daily_balance(spark, tables_dir)
        .withColumn("change", F.col("arrivals") - F.col("departures"))
        .filter("change <> 0")
        .select("day", F.col("station_id").alias("id"), "change")
    )
    known = changes.join(places, F.col("id").cast("string") == F.col("station_id")).select(
        "day", F.col("id").alias("station_id"), "change", "latitude", "longitude"
    )
    return known.groupBy("day").applyInPandas(plan_day, "day date, from_station_id long, to_station_id long, bikes long")
