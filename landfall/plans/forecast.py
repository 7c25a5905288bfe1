"""Forecast of daily trips per start station, fitted for all stations at once.

A station's expected demand is its recent level times the weekday's share, which all stations have in
common. Both are sums over the trips, so any number of stations is one aggregation. How fast older
days lose weight is chosen by a trial: each candidate forecasts the last four weeks from the days
before them, and the one with the smallest error over all stations is used.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.clean import distinct_rows, month_bounds
from landfall.sources.tables import read_table

log = logging.getLogger(__name__)

# Days after which a day counts half as much; the last one weighs all days nearly alike.
HALF_LIVES = (7.0, 14.0, 28.0, 56.0, 10_000.0)
TRIAL_DAYS = 28
# Trips of an even week that are added to the counts, so that few trips do not make a steep week.
EVEN_TRIPS = 200


def daily_demand(trips: DataFrame) -> DataFrame:
    """Distinct trips per start station and date; dates without trips have no row."""
    return (
        distinct_rows(trips)
        .filter(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", F.to_date("starttime").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _levels(daily: DataFrame, until: dt.date, half_lives: Sequence[float]) -> DataFrame:
    """Per station, its weighted mean demand before ``until`` for each half-life.

    Days without trips count from the station's first trip on.
    """
    age = F.datediff(F.lit(until), F.col("trip_date"))
    days = F.max(age)
    levels = []
    for half_life in half_lives:
        keep = 0.5 ** (1 / half_life)
        weight_of_days = keep * (1 - F.pow(F.lit(keep), days)) / (1 - keep)
        levels.append(F.sum(F.col("trips") * F.pow(F.lit(keep), age)) / weight_of_days)
    return daily.filter(F.col("trip_date") < F.lit(until)).groupBy("start_station_id").agg(F.array(*levels).alias("levels"))


def _weekday_factors(daily: DataFrame, first: dt.date, until: dt.date) -> list[float]:
    """Trips on each weekday (Monday first) against an average day, over all stations."""
    counted = daily.filter((F.col("trip_date") >= F.lit(first)) & (F.col("trip_date") < F.lit(until)))
    trips = {r.weekday: r.n for r in counted.groupBy(F.weekday("trip_date").alias("weekday")).agg(F.sum("trips").alias("n")).collect()}
    weeks = (until - first).days / 7
    per_day = [(trips.get(w, 0) + EVEN_TRIPS / 7) / weeks for w in range(7)]
    return [7 * n / sum(per_day) for n in per_day]


def _forecast(levels: DataFrame, first: dt.date, until: dt.date, factors: list[float]) -> DataFrame:
    """Each station's forecasts for every date of the span, one for each level."""
    dates = F.explode(F.sequence(F.lit(first), F.lit(until - dt.timedelta(days=1))))
    factor: Column = F.array(*[F.lit(f) for f in factors])[F.weekday("trip_date")]
    return levels.select("start_station_id", "levels", dates.alias("trip_date")).select(
        "start_station_id", "trip_date", F.transform("levels", lambda level: level * factor).alias("forecasts")
    )


def best_half_life(daily: DataFrame, until: dt.date, factors: list[float]) -> float:
    """The half-life whose forecasts of the last four weeks come nearest to what happened."""
    cut = until - dt.timedelta(days=TRIAL_DAYS)
    trial = _forecast(_levels(daily, cut, HALF_LIVES), cut, until, factors)
    compared = trial.join(daily, ["start_station_id", "trip_date"], "left")
    actual = F.coalesce("trips", F.lit(0))
    errors = compared.agg(*[F.sum(F.abs(F.col("forecasts")[i] - actual)).alias(str(i)) for i in range(len(HALF_LIVES))]).first()
    if errors[0] is None:  # no trips before the trial
        return HALF_LIVES[-1]
    return HALF_LIVES[min(range(len(HALF_LIVES)), key=lambda i: errors[i])]


def station_demand_forecast(spark: SparkSession, tables_dir: str, month: str = "2016-09") -> DataFrame:
    """Expected daily trips of every start station for each date of ``month``, from the trips before it."""
    start, end = (bound.date() for bound in month_bounds(month))
    before = F.col("starttime") < F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    daily = daily_demand(read_table(spark, tables_dir, "trips").filter(before)).checkpoint()
    factors = _weekday_factors(daily, start - dt.timedelta(days=84), start)
    half_life = best_half_life(daily, start, factors)
    log.info("demand forecast for %s: half-life %s days", month, half_life)
    found = _forecast(_levels(daily, start, [half_life]), start, end, factors)
    # rounded, since sums of fractions differ in their last digits with the order of rows
    return found.select("start_station_id", "trip_date", F.round(F.col("forecasts")[0], 6).alias("forecast"))
