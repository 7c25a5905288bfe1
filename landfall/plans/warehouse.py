"""Reports from SQL over the warehouse: any table or query, published under a fixed name."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.session import list_names, scratch_dir
from landfall.sinks.reports import publish_report
from landfall.sources.tables import SCHEMAS, scan_table, table_path

log = logging.getLogger(__name__)

# How often each bike route is ridden, and how long a ride takes. Identical rows are one trip.
BIKE_ROUTES = """
SELECT start_station_id, end_station_id, count(*) AS trips, avg(tripduration) AS avg_duration
FROM (SELECT DISTINCT * FROM trips)
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
"""


def read_source(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Rows of a table of the folder, by its name, or of a SQL query over its tables.

    The tables are views of a session of their own with the caller's settings, so the caller's views
    keep their meaning. Only tables that ``source`` mentions are opened.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    for file in list_names(spark, tables_dir):
        name, dot, kind = file.rpartition(".")
        if dot and kind == "parquet" and re.search(rf"\b{re.escape(name)}\b", source, re.IGNORECASE):
            schema = SCHEMAS.get(name)
            scan_table(session, table_path(tables_dir, name), fmt="parquet", schema=schema).createOrReplaceTempView(name)
    return scan_table(session, source.strip()) if re.fullmatch(r"\s*\w+\s*", source) else session.sql(source)


def warehouse_query_report(
    spark: SparkSession,
    tables_dir: str,
    source: str = BIKE_ROUTES,
    folder: str | None = None,
    name: str = "bike_routes.csv",
) -> DataFrame:
    """Run ``source`` (a table name or a SQL query), publish its rows as the CSV report ``name``
    and return them.

    The source is read once: its rows are kept first, then counted and written from there.
    """
    seen = Observation(f"rows of {name}")
    rows = read_source(spark, tables_dir, source).observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint()
    target = publish_report(rows, folder or scratch_dir(spark, "published"), name)
    log.info("%s rows published as %s", seen.get["rows"], target)
    return rows
