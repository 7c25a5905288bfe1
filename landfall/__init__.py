"""landfall: ingest, clean, merge and publish data with Spark.

The package runs four batch ETL jobs as Spark plans:

* a monthly bike-trip report (``plans.bikes``),
* an artist and album catalog loaded from landed search responses (``plans.catalog``),
* a weather time series loaded from landed observations (``plans.weather``),
* a table snapshot published as keyed JSON messages (``plans.publishing``).

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder, so plans
compose with ``DataFrame.transform`` and stay lazy until a sink runs them.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
