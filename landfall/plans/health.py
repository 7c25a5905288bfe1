"""Health of the inputs: rows read per table, and outcomes of landed lookups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.clean import keep_first
from landfall.sources.landed import (
    parse_album_pages,
    parse_geocodes,
    parse_observations,
    parse_searches,
)
from landfall.sources.tables import read_table

LOADED_TABLES = [
    "trips", "stations", "artist_search", "album_pages", "geocode_results",
    "weather_current", "deliveries",
]


def load_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per input table, repeats included.

    Each count reads no columns from parquet, only row counts, so this is cheap at any size.
    """
    counts = [
        read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in LOADED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


@dataclass(frozen=True)
class LandedSource:
    """A landed table: how its bodies parse, which columns a request is for, and those as one text."""

    parse: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    key_text: Callable[[], Column]


LANDED_SOURCES = {
    "artist_search": LandedSource(parse_searches, ("query",), lambda: F.col("query")),
    "album_pages": LandedSource(
        parse_album_pages, ("artist_id", "page"), lambda: F.concat_ws("/", "artist_id", F.col("page").cast("string"))
    ),
    "geocode_results": LandedSource(parse_geocodes, ("city", "country"), lambda: F.concat_ws(", ", "city", "country")),
    "weather_current": LandedSource(
        parse_observations, ("lat", "lon"), lambda: F.concat_ws(",", _decimal_text("lat"), _decimal_text("lon"))
    ),
}


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed request of every source with its lookup key and outcome."""
    parsed = [
        source.parse(read_table(spark, tables_dir, name)).select(
            F.lit(name).alias("source"), "run_id", source.key_text().alias("lookup_key"),
            "outcome", "status", "request_id", "requested_at",
        )
        for name, source in LANDED_SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, parsed)


def _decimal_text(col: str) -> Column:
    """A coordinate without exponent or trailing zeros."""
    return F.regexp_replace(F.col(col).cast("decimal(20,12)").cast("string"), r"(\.\d+?)0+$", "$1")


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per source table, run and outcome."""
    return _outcomes(spark, tables_dir).groupBy("source", "run_id", "outcome").agg(
        F.count(F.lit(1)).alias("requests")
    )


def lookup_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys whose newest request did not end 'ok', for quarantine and retry."""
    newest = keep_first(
        _outcomes(spark, tables_dir).select(
            "source", "lookup_key", "requested_at", "request_id", "outcome", "status"
        ),
        ["source", "lookup_key"],
        [F.col("requested_at").desc(), F.col("request_id").desc()],
        [],  # request ids are unique within a source
    )
    return newest.filter(F.col("outcome") != "ok").select(
        "source", "lookup_key", "outcome", "status", "request_id"
    )
