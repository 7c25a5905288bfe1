"""Row-level cleaning: time-range filters, de-duplication, defaults and key casts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    """``'YYYY-MM'`` to the first instant of that month and of the next one."""
    start = _dt.datetime.strptime(month, "%Y-%m")
    nxt = start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(
        month=start.month + 1
    )
    return start, nxt


def _ntz(value: _dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def filter_month(df: DataFrame, ts_col: str, month: str) -> DataFrame:
    """Rows whose ``ts_col`` lies in ``[first instant of month, first instant of next month)``.

    Written as a half-open range of constants, so both bounds reach the parquet scan as
    pushed filters (a ``date_trunc(...) = x`` predicate would push nothing).
    """
    start, nxt = month_bounds(month)
    return df.filter((F.col(ts_col) >= _ntz(start)) & (F.col(ts_col) < _ntz(nxt)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; nulls compare equal. Needs every column, so project after it."""
    return df.distinct()


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the first by ``order``, then by the ``tiebreak`` columns.

    ``tiebreak`` defaults to every non-key column, which makes the choice deterministic
    whatever the data; pass ``[]`` when ``order`` is already total (it ends in a unique
    column). ``row_number() == 1`` plans as a window group limit, which keeps only the best
    row per key on the map side before the shuffle, so a key with very many rows does not
    pile up in one task.
    """
    ties = [c for c in df.columns if c not in keys] if tiebreak is None else list(tiebreak)
    rest = [F.col(c).asc_nulls_first() for c in ties]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return (
        df.withColumn("_first_rank", F.row_number().over(w))
        .filter(F.col("_first_rank") == 1)
        .drop("_first_rank")
    )


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def fill_default(col: Column | str, value: str = "not_defined") -> Column:
    """Null to a default label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(value))


def cast_join_key(col: Column | str) -> Column:
    """Key cast to text to meet a text key on the other side; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
