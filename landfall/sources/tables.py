"""Declared schemas of the job inputs and keyed targets, and readers that use them.

Inputs are always read with these schemas, never inferred: a changed upstream type then
fails loudly instead of silently changing results. A table set is a folder holding one
parquet dataset per table, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIPS = _schema(
    ("tripduration", _I), ("starttime", _TS), ("stoptime", _TS),
    ("start_station_id", _L), ("start_station_name", _S),
    ("start_station_latitude", _D), ("start_station_longitude", _D),
    ("end_station_id", _L), ("end_station_name", _S),
    ("end_station_latitude", _D), ("end_station_longitude", _D),
    ("bikeid", _L), ("usertype", _S), ("birth_year", _I), ("gender", _S),
    ("customer_plan", _S),
)

STATIONS = _schema(
    ("station_id", _S), ("name", _S), ("short_name", _S), ("latitude", _D),
    ("longitude", _D), ("region_id", _L), ("rental_methods", _S), ("capacity", _I),
    ("num_bikes_available", _I), ("num_docks_available", _I), ("is_installed", _B),
    ("is_renting", _B), ("last_reported", _TS),
)

# Landed HTTP responses: one row per request, raw JSON text in ``body``.
ARTIST_SEARCH = _schema(
    ("request_id", _L), ("run_id", _L), ("query", _S), ("item_type", _S),
    ("requested_at", _TS), ("status", _I), ("body", _S),
)
ALBUM_PAGES = _schema(
    ("request_id", _L), ("run_id", _L), ("artist_id", _S), ("page", _I),
    ("requested_at", _TS), ("status", _I), ("body", _S),
)
GEOCODE_RESULTS = _schema(
    ("request_id", _L), ("run_id", _L), ("city", _S), ("country", _S),
    ("requested_at", _TS), ("status", _I), ("body", _S),
)
WEATHER_CURRENT = _schema(
    ("request_id", _L), ("run_id", _L), ("lat", _D), ("lon", _D),
    ("requested_at", _TS), ("status", _I), ("body", _S),
)

# Keyed targets.
ARTISTS = _schema(
    ("id", _S), ("name", _S), ("genres", _S), ("followers_total", _L), ("popularity", _I),
)
ALBUMS = _schema(
    ("id", _S), ("name", _S), ("total_tracks", _I), ("release_date", T.DateType()),
    ("artist_id", _S),
)
_D84, _D52, _D42 = T.DecimalType(8, 4), T.DecimalType(5, 2), T.DecimalType(4, 2)
WEATHER_DATA = _schema(
    ("city_name", _S), ("country_code", _S), ("lon", _D84), ("lat", _D84), ("dt", _TS),
    ("weather_desc", _S), ("temp", _D52), ("temp_feels_like", _D52), ("temp_min", _D52),
    ("temp_max", _D52), ("humidity", _I), ("wind_speed", _D42),
)

DELIVERIES = _schema(
    ("delivery_id", _L), ("run_id", _L), ("topic", _S), ("msg_key", _S), ("partition", _I),
    ("msg_offset", _L), ("error", _S), ("acked_at", _TS), ("value_bytes", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "trips": TRIPS,
    "stations": STATIONS,
    "artist_search": ARTIST_SEARCH,
    "album_pages": ALBUM_PAGES,
    "geocode_results": GEOCODE_RESULTS,
    "weather_current": WEATHER_CURRENT,
    "artists": ARTISTS,
    "albums": ALBUMS,
    "weather_data": WEATHER_DATA,
    "deliveries": DELIVERIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table of a table set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: every parquet file that lands under its name is a new input.

    The folder is watched with a glob filter so a table may be one file or a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def scan_table(
    spark: SparkSession,
    source: str,
    query: str | None = None,
    fmt: str | None = None,
    options: dict[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a warehouse table or a SQL query over it.

    ``source`` is a catalog table name (``spark.table``), or a path read with ``fmt`` (any
    format Spark has a connector for; a warehouse connector is just another format). With
    ``query``, the source is registered as the temporary view ``source_table`` and the query
    runs over it, so its filters and projections are pushed to the scan by the optimizer.
    """
    if fmt:
        reader = spark.read.format(fmt).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(source)
    else:
        df = spark.table(source)
    if query is None:
        return df
    df.createOrReplaceTempView("source_table")
    return spark.sql(query)
