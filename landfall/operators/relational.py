"""Joins and aggregations of the report jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: Column,
    dim_key: str,
    dim_cols: Sequence[str],
) -> DataFrame:
    """Left equi-join of facts to a dimension that holds one row per key.

    Every fact row is kept; the dimension's key and ``dim_cols`` are null where nothing
    matches. No broadcast hint: the planner broadcasts the dimension only when its
    estimated (or, with adaptive execution, measured) size is under the broadcast
    threshold, and falls back to a sort-merge join, with skew splitting, beyond it.
    """
    dim = dimension.select(F.col(dim_key).alias("_dim_key"), *dim_cols)
    joined = facts.join(dim, fact_key == F.col("_dim_key"), "left")
    return joined.withColumnRenamed("_dim_key", dim_key)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Named row count per group; rows with a null in any grouping column are left out."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
