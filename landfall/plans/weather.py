"""Weather jobs: landed geocodes and observations into a keyed time series.

An observation becomes one row of the target, typed to its fixed-point columns by
rounding half away from zero from the number as written. Rows with a value that does not
fit its column are rejected with the column named; keys with a null part or two different
rows are quarantined; the rest is upserted on ``(country_code, lon, lat, dt)``. The table is
partitioned by the date of ``dt``, so a load rewrites only the dates it touches.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import epoch_to_timestamp, wall_micros
from landfall.functions.nested import first_element, flatten_struct, join_values, pluck
from landfall.operators.clean import keep_first
from landfall.operators.projection import project_columns, rename_columns
from landfall.operators.merge import (
    any_null,
    fits_decimal,
    fits_int,
    fits_text,
    key_versions,
    quarantine,
    replay_upserts,
)
from landfall.session import scratch_dir
from landfall.sinks import keyed, relational
from landfall.sources.landed import WEATHER_DOCUMENT, parse_geocodes, parse_observations, successful
from landfall.sources.tables import read_table

log = logging.getLogger(__name__)

KEYS = list(keyed.WEATHER_DATA.keys)
PLACE = ["country_code", "lon", "lat"]
VALUES = keyed.WEATHER_DATA.values

# Target columns and the fixed-point type each must fit.
DECIMAL_COLUMNS: dict[str, tuple[int, int]] = {
    "lon": (8, 4),
    "lat": (8, 4),
    "temp": (5, 2),
    "temp_feels_like": (5, 2),
    "temp_min": (5, 2),
    "temp_max": (5, 2),
    "wind_speed": (4, 2),
}
COUNTRY_CODE_LENGTH = 2


# Flattened observation fields kept for the target, in target order, and their target names.
OBSERVATION_FIELDS = [
    "request_id", "run_id", "name", "sys_country", "coord_lon", "coord_lat", "dt",
    "weather_desc", "main_temp", "main_feels_like", "main_temp_min", "main_temp_max",
    "main_humidity", "wind_speed",
]
TARGET_NAMES = {
    "name": "city_name",
    "sys_country": "country_code",
    "coord_lon": "lon",
    "coord_lat": "lat",
    "main_temp": "temp",
    "main_feels_like": "temp_feels_like",
    "main_temp_min": "temp_min",
    "main_temp_max": "temp_max",
    "main_humidity": "humidity",
}


def observation_values(obs: DataFrame) -> DataFrame:
    """Successful observations mapped to target columns, numbers still untyped.

    The condition names are joined first (arrays do not survive flattening); the body is
    then flattened to ``parent_child`` columns, projected and renamed to the target's
    names, and the epoch seconds become UTC wall time.
    """
    parsed = successful(parse_observations(obs)).select(
        "request_id",
        "run_id",
        join_values(pluck(F.col("doc")["weather"], "main")).alias("weather_desc"),
        "doc",
    )
    flat = flatten_struct(parsed, "doc", skip=("_corrupt_record",))
    renamed = rename_columns(project_columns(flat, OBSERVATION_FIELDS), TARGET_NAMES)
    return renamed.withColumn("dt", epoch_to_timestamp("dt"))


def _failing_columns() -> Column:
    checks = {"country_code": fits_text(F.col("country_code"), COUNTRY_CODE_LENGTH)}
    for name, (p, s) in DECIMAL_COLUMNS.items():
        checks[name] = fits_decimal(F.col(name), p, s)
    humidity = _number("humidity")
    checks["humidity"] = F.col("humidity").isNull() | (humidity.isNotNull() & fits_int(humidity))
    flags = F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()])
    return F.filter(flags, lambda x: x.isNotNull())


def _number(column: str) -> Column:
    return F.col(column).try_cast("decimal(38,18)")


def _checked(obs: DataFrame) -> DataFrame:
    """Observation values with the names of the columns that theirs do not fit."""
    return observation_values(obs).withColumn("failing", _failing_columns())


def _typed(checked: DataFrame) -> DataFrame:
    target_types = {f.name: f.dataType for f in keyed.WEATHER_DATA.schema.fields}
    ok = checked.filter(F.size("failing") == 0).withColumn("humidity", _number("humidity"))
    return ok.select(
        "request_id",
        "run_id",
        *[F.col(c).cast(target_types[c]).alias(c) for c in keyed.WEATHER_DATA.columns],
    )


def _rejects(checked: DataFrame) -> DataFrame:
    return checked.select("run_id", "request_id", F.explode("failing").alias("column"))


def rejected_values(obs: DataFrame) -> DataFrame:
    """Values that do not fit their target column, as ``(run_id, request_id, column)``."""
    return _rejects(_checked(obs))


def conformed(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split observations into rows typed to the target and rejects ``(request_id, column)``."""
    return _typed(_checked(obs)), rejected_values(obs).drop("run_id")


def observation_increment(
    observations: DataFrame, quarantine_path: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One increment of landed observations: loadable rows, rejected values and quarantined keys.

    The bodies are parsed once. Rejects (by run) and quarantined keys are also written below
    ``quarantine_path`` when it is given.
    """
    checked = _checked(observations).checkpoint()
    rejects = _rejects(checked)
    loadable, quarantined = quarantine(_typed(checked).drop("request_id", "run_id"), KEYS, VALUES)
    if quarantine_path:
        keyed.write_quarantine(rejects, f"{quarantine_path}/rejects")
        quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/keys")
    return loadable, rejects, quarantined


def weather_rejects_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather run and target column, how many observations did not fit the column."""
    rejects = rejected_values(read_table(spark, tables_dir, "weather_current"))
    return rejects.groupBy("run_id", "column").agg(F.count(F.lit(1)).alias("observations"))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose values do not fit the target's column types, per column."""
    _, rejects = conformed(read_table(spark, tables_dir, "weather_current"))
    return rejects


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the typed increment that a keyed target would refuse: a null part, or more
    than one distinct row."""
    typed, _ = conformed(read_table(spark, tables_dir, "weather_current"))
    kv = key_versions(typed, KEYS, VALUES)
    return kv.filter(any_null(KEYS) | (F.col("versions") > 1)).select(
        *KEYS,
        F.when(any_null(KEYS), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("reason"),
        "versions",
    )


def load_observations(
    spark: SparkSession,
    observations: DataFrame,
    target_path: str,
    staging_path: str,
    seed: DataFrame | None = None,
    quarantine_path: str | None = None,
) -> dict:
    """Load landed observations as one increment into the weather table at ``target_path``.

    Rejected values (with the column) and quarantined keys are returned, and written below
    ``quarantine_path`` when it is given (rejects by run)."""
    keyed.ensure_table(spark, target_path, keyed.WEATHER_DATA, seed)
    loadable, rejects, quarantined = observation_increment(observations, quarantine_path)
    keyed.stage_increment(loadable, staging_path)
    staged = spark.read.schema(keyed.WEATHER_DATA.schema).parquet(staging_path)
    dates = keyed.merge_into(spark, target_path, keyed.WEATHER_DATA, staged, materialized=True)
    return {"rejects": rejects, "quarantined": quarantined, "dates_rewritten": dates}


def load_observations_into_database(
    spark: SparkSession,
    observations: DataFrame,
    database: relational.Database,
    table: str,
    staging_table: str,
    quarantine_path: str | None = None,
) -> dict:
    """Load landed observations as one increment into the weather table of a relational database.

    The increment is typed, rejected and quarantined as in :func:`load_observations`. The tasks
    write it into the staging table, and the database merges that in one statement; until then,
    and after a failure, the target holds what it held before.
    """
    relational.ensure_table(spark, database, table, keyed.WEATHER_DATA)
    loadable, rejects, quarantined = observation_increment(observations, quarantine_path)
    increment = loadable.checkpoint()
    relational.stage(increment, database, staging_table, keyed.WEATHER_DATA)
    merged = relational.merge_staged(spark, database, staging_table, table, keyed.WEATHER_DATA, increment.count())
    log.info("%s rows merged into %s", merged, table)
    return {"rejects": rejects, "quarantined": quarantined, "merged": merged}


def weather_observation_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed observation into a copy of the weather time series."""
    work = scratch_dir(spark, "weather_observation_load")
    load_observations(
        spark,
        read_table(spark, tables_dir, "weather_current"),
        f"{work}/weather/weather_data",
        f"{work}/staging/weather_data_inc",
        seed=read_table(spark, tables_dir, "weather_data"),
        quarantine_path=f"{work}/quarantine/weather_data",
    )
    return keyed.read_keyed(spark, f"{work}/weather/weather_data", keyed.WEATHER_DATA)


def weather_after_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed, _ = conformed(read_table(spark, tables_dir, "weather_current"))
    loadable, _ = quarantine(typed.drop("request_id"), KEYS, VALUES, ["run_id"])
    return replay_upserts(read_table(spark, tables_dir, "weather_data"), loadable, KEYS, VALUES)


def weather_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather time series rebuilt by upserting every landed run in order, each run
    typed and quarantined on its own; written partitioned by date of ``dt``."""
    out = f"{scratch_dir(spark, 'weather_history_replay')}/weather_data"
    keyed.write_table(weather_after_replay(spark, tables_dir), out, keyed.WEATHER_DATA)
    return keyed.read_keyed(spark, out, keyed.WEATHER_DATA)


def weather_latest_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored observation of every place ``(country_code, lon, lat)``."""
    return keep_first(
        read_table(spark, tables_dir, "weather_data"),
        ["country_code", "lon", "lat"],
        [F.col("dt").desc_nulls_last()],
        [],  # (place, dt) is the table's key: no ties
    )


def weather_conditions_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful observation: condition names joined in order, and its UTC time."""
    d = F.col("doc")
    return successful(parse_observations(read_table(spark, tables_dir, "weather_current"))).select(
        "request_id",
        join_values(pluck(d["weather"], "main")).alias("weather_desc"),
        epoch_to_timestamp(d["dt"]).alias("observed_at"),
    )


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful observation bodies flattened to ``parent_child`` columns, arrays left out.

    A value of another type than its column is null; the rest of its row stays.
    """
    parsed = parse_observations(read_table(spark, tables_dir, "weather_current"), WEATHER_DOCUMENT)
    is_object = F.col("parsed") | F.json_object_keys("body").isNotNull()
    kept = parsed.filter((F.col("status") == 200) & is_object).select("request_id", "doc")
    return flatten_struct(kept, "doc", skip=("_corrupt_record",))


def places(geocodes: DataFrame) -> DataFrame:
    """Distinct ``(city, country, lat, lon)`` from the first candidate of successful,
    non-empty geocoding responses."""
    first = first_element(F.col("candidates"))
    return (
        parse_geocodes(geocodes)
        .filter(F.col("outcome") == "ok")
        .select("city", "country", first["lat"].alias("lat"), first["lon"].alias("lon"))
        .distinct()
    )


def chained_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather request tied to the geocoded place whose first candidate supplied its
    coordinates (exact equality); several matching places give several rows."""
    p = places(read_table(spark, tables_dir, "geocode_results"))
    w = read_table(spark, tables_dir, "weather_current").select("request_id", "lat", "lon")
    return w.join(p, ["lat", "lon"]).select("request_id", "city", "country")


def geocode_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured place: the first candidate of its newest successful geocoding
    response; places whose newest answer is empty, or that have none, are absent."""
    parsed = parse_geocodes(read_table(spark, tables_dir, "geocode_results"))
    answered = parsed.filter((F.col("status") == 200) & F.col("parsed"))
    newest = keep_first(
        answered.select("city", "country", "requested_at", "request_id", "candidates", "outcome"),
        ["city", "country"],
        [F.col("requested_at").desc(), F.col("request_id").desc()],
        [],  # request ids are unique
    ).filter(F.col("outcome") == "ok")
    first = first_element(F.col("candidates"))
    return newest.select(
        "city",
        "country",
        first["name"].alias("name"),
        first["country"].alias("cand_country"),
        first["state"].alias("state"),
        first["lat"].alias("lat"),
        first["lon"].alias("lon"),
    )


def weather_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather per place after all landed runs: observations, temperatures, strongest wind
    and the condition that most observations list (ties go to the smallest text)."""
    day = [*PLACE, "day"]
    rows = weather_after_replay(spark, tables_dir).withColumn("day", F.to_date("dt")).checkpoint()
    figures = rows.groupBy(*day).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg(F.col("temp").cast("double")).alias("avg_temp"),
        F.max("wind_speed").alias("max_wind"),
    )
    main = (
        rows.select(*day, F.explode(F.array_distinct(F.split("weather_desc", ", "))).alias("condition"))
        .filter(F.col("condition") != "")
        .groupBy(*day, "condition")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*day)
        .agg(F.min_by("condition", F.struct(-F.col("n"), F.col("condition"))).alias("main_condition"))
    )
    return figures.join(main, day, "left")


def weather_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The temperature of every place at each full hour between its first and last observation.

    Between two observations it lies on the straight line; ``gap_seconds`` is the time between them, 0
    where an observation is exact. Each observation accounts for the hours up to the next one.
    """
    hour = 3_600_000_000
    known = weather_after_replay(spark, tables_dir).filter("temp is not null").select(
        *PLACE, wall_micros("dt").alias("at"), F.col("temp").cast("double").alias("temp")
    )
    of_place = Window.partitionBy(*PLACE).orderBy("at")
    pairs = known.withColumns({"next_at": F.lead("at").over(of_place), "next_temp": F.lead("temp").over(of_place)})
    first = F.expr(f"(at + {hour - 1}) div {hour}")
    last = F.expr(f"coalesce(next_at - 1, at) div {hour}")
    hours = pairs.withColumns({"first": first, "last": last}).filter("first <= last").select(
        *PLACE, "at", "temp", "next_at", "next_temp", F.explode(F.sequence("first", "last")).alias("n")
    )
    exact = F.col("n") * hour == F.col("at")
    gap = F.col("next_at") - F.col("at")
    share = (F.col("n") * hour - F.col("at")) / gap
    return hours.select(
        *PLACE,
        epoch_to_timestamp(F.col("n") * 3600).alias("hour"),
        F.when(exact, F.col("temp")).otherwise(F.col("temp") * (1 - share) + F.col("next_temp") * share).alias("temp"),
        F.when(exact, 0.0).otherwise(gap / 1e6).alias("gap_seconds"),
    )
