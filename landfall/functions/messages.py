"""Rows to keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_value(cols: Sequence[str]) -> Column:
    """The listed columns as one JSON object; null columns are written as null fields."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def encode_keyed_json(
    df: DataFrame, key_cols: Sequence[str] = ("id",), value_cols: Sequence[str] | None = None
) -> DataFrame:
    """``(key, value)`` per row: the key columns as text and the row as a JSON object.

    Keys are not unique when the table's primary key is wider than the message key, so a
    compacted topic would keep only the last message per key.
    """
    values = list(value_cols or df.columns)
    key = (
        F.col(key_cols[0]).cast("string")
        if len(key_cols) == 1
        else F.concat_ws("|", *[F.col(k).cast("string") for k in key_cols])
    )
    return df.select(key.alias("key"), json_value(values).alias("value"))
