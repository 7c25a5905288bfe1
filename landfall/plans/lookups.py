"""Lookup jobs: the configured keys of each load, fetched and landed.

Offline, these re-run each lookup against the responses landed earlier (the newest answer
per request); with an HTTP transport the same plans call the APIs. The album lookup is
chained: its keys are the ids of the artists the search step found, de-duplicated, so an
artist with several genres is fetched once. The observation lookup is chained the same way
on the geocoder's first candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.catalog import first_matches
from landfall.plans.health import LANDED_SOURCES
from landfall.plans.weather import geocode_first_match
from landfall.session import path_exists, scratch_dir
from landfall.sources import lookup as lk
from landfall.sources.tables import read_table


def lookup_search(spark: SparkSession, tables_dir: str, item_type: str = "artist", transport=None) -> DataFrame:
    """One search per configured artist name (two candidates), landed."""
    searches = read_table(spark, tables_dir, "artist_search")
    recorded = lk.Recorded(searches.filter(F.col("item_type") == item_type), ("query",))
    return lk.lookup_search(searches.select("query"), "query", transport or recorded, item_type)


def lookup_children(
    spark: SparkSession, tables_dir: str, max_pages: int = 1, transport=None
) -> DataFrame:
    """Album pages of every distinct artist the searches found, up to ``max_pages`` and no further than
    each artist's last page."""
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    ids = first_matches(read_table(spark, tables_dir, "artist_search")).select("artist_id")
    recorded = lk.Recorded(read_table(spark, tables_dir, "album_pages"), ("artist_id", "page"))
    return lk.follow_album_pages(ids, "artist_id", transport or recorded, max_pages)


def lookup_geocode(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Up to five geocoding candidates per configured city and country, landed."""
    geo = read_table(spark, tables_dir, "geocode_results")
    return lk.lookup_geocode(
        geo.select("city", "country"), "city", "country",
        transport or lk.Recorded(geo, ("city", "country")),
    )


def lookup_observation(spark: SparkSession, tables_dir: str, transport=None) -> DataFrame:
    """Current observation per distinct coordinate pair of the places' first candidates."""
    coords = geocode_first_match(spark, tables_dir).select("lat", "lon")
    obs = read_table(spark, tables_dir, "weather_current")
    return lk.lookup_observation(
        coords, "lat", "lon", transport or lk.Recorded(obs, ("lat", "lon"))
    )


# Outcomes that answer a request: there is a result, or surely none.
GOOD = ["ok", "empty"]
NOT_FOUND = 404


def _ask_again(name: str, keys: DataFrame, transport) -> DataFrame:
    if name == "artist_search":
        return lk.lookup_search(keys, "query", transport, carry=["run_id"])
    if name == "album_pages":
        return lk.lookup_children(keys, "artist_id", "page", transport, carry=["run_id"])
    if name == "geocode_results":
        return lk.lookup_geocode(keys, "city", "country", transport, carry=["run_id"])
    return lk.lookup_observation(keys, "lat", "lon", transport, carry=["run_id"])


def resume_lookup(
    spark: SparkSession, tables_dir: str, name: str, answers_path: str, transport=None
) -> DataFrame:
    """Finish the runs of one landed source: ask once for every key without a good answer in its run.

    New answers are landed below ``answers_path`` and count from then on, so another call asks only for
    what is still open. Without a ``transport``, a key gets its newest good answer of any run.
    Returns every key of every run, whether it was ``requested`` now, and its outcome.
    """
    source = LANDED_SOURCES[name]
    key = ["run_id", *source.keys]
    columns = [*key, "requested_at", "request_id", "status", "body"]
    landed = read_table(spark, tables_dir, name).select(*columns)
    if path_exists(spark, answers_path):
        landed = landed.unionByName(spark.read.schema(landed.schema).parquet(answers_path))
    answers = source.parse(landed).select(*columns, "outcome")
    good = F.when(F.col("outcome").isin(GOOD), F.struct("requested_at", "request_id", "outcome"))
    known = answers.groupBy(*key).agg(F.max(good)["outcome"].alias("known")).checkpoint()
    if transport is None:
        transport = lk.Recorded(answers.filter(F.col("outcome").isin(GOOD)), source.keys, NOT_FOUND)
    fresh = _ask_again(name, known.filter("known is null"), transport)
    fresh = fresh.withColumn("request_id", F.lit(None).cast("long")).select(*columns).checkpoint()
    fresh.write.mode("append").parquet(answers_path)
    asked = source.parse(fresh).select(*key, F.col("outcome").alias("new"))
    return known.join(asked, key, "left").select(
        F.lit(name).alias("source"), "run_id", source.key_text().alias("lookup_key"),
        F.col("known").isNull().alias("requested"), F.coalesce("known", "new").alias("outcome"),
    )


def lookup_resume(
    spark: SparkSession, tables_dir: str, answers_dir: str | None = None, transport=None
) -> DataFrame:
    """Finish the landed runs of all four lookups; new answers go to one folder each in ``answers_dir``."""
    folder = answers_dir or scratch_dir(spark, "lookup_resume")
    found = [resume_lookup(spark, tables_dir, n, f"{folder}/{n}", transport) for n in LANDED_SOURCES]
    return reduce(DataFrame.unionByName, found)
