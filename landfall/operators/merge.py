"""Keyed merges: quarantine of bad keys, upsert, replay of ordered increments, type fit.

A keyed target refuses an increment that holds a null key or two different rows for one
key. Instead of failing the whole load, such keys are set aside with a reason and the rest
is loaded. An upsert then replaces every non-key column of matched keys (nulls included),
adds new keys and leaves all other rows as they were; nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


def any_null(cols: Sequence[str]) -> Column:
    c = F.lit(False)
    for k in cols:
        c = c | F.col(k).isNull()
    return c


def key_versions(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """One row per (group, key): how many distinct rows carry it, and one of them.

    Identical rows collapse first; the count and the chosen row come from one aggregation
    that combines map-side, so a key repeated across a large share of the rows stays cheap.
    """
    distinct = rows.select(*group, *keys, *values).distinct()
    return distinct.groupBy(*group, *keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(*[F.col(v) for v in values])).alias("_row"),
    )


def quarantine(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], group: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split increment rows into loadable rows and quarantined keys.

    Within each ``group`` (for example one run), identical rows collapse; a key with a null
    part is quarantined as ``null_key`` and a key carried by two different rows as
    ``duplicate_key``. Returns ``(loadable, quarantined)``; loadable has one row per
    (group, key), quarantined has the group, key, ``reason`` and ``versions``.
    """
    kv = key_versions(rows, keys, values, group)
    bad = any_null(keys) | (F.col("versions") > 1)
    loadable = kv.filter(~bad).select(*group, *keys, *[F.col("_row")[v].alias(v) for v in values])
    quarantined = kv.filter(bad).select(
        *group,
        *keys,
        F.when(any_null(keys), F.lit(NULL_KEY)).otherwise(F.lit(DUPLICATE_KEY)).alias("reason"),
        "versions",
    )
    return loadable, quarantined


def upsert(target: DataFrame, increment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the increment does not hold, plus every increment row.

    The increment must have unique, non-null keys (see :func:`quarantine`). Planned as an
    anti-join and a union: the anti-join shuffles both sides on the key, or broadcasts the
    increment's keys when the planner measures them small.
    """
    cols = target.columns
    kept = target.join(increment.select(*keys), list(keys), "left_anti")
    return kept.unionByName(increment.select(*cols))


def latest_per_key(
    loadable: DataFrame, keys: Sequence[str], values: Sequence[str], order_col: str = "run_id"
) -> DataFrame:
    """Effect of applying ordered increments one after another: the latest row per key.

    Upserts replace whole rows, so after all increments a key holds the values of the
    last increment that loaded it. One aggregation (``max_by`` combines map-side) replaces
    a sequential loop over increments.
    """
    return loadable.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order_col)).alias("_row")
    ).select(*keys, *[F.col("_row")[v].alias(v) for v in values])


def replay_upserts(
    target: DataFrame,
    loadable: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order_col: str = "run_id",
) -> DataFrame:
    """The target after upserting every increment in ``order_col`` order."""
    return upsert(target, latest_per_key(loadable, keys, values, order_col), keys)


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """Whether a number fits DECIMAL(precision, scale) after rounding half away from zero."""
    return value.isNull() | value.try_cast(f"decimal({precision},{scale})").isNotNull()


def fits_int(value: Column) -> Column:
    """Whether a number is a whole 32-bit integer."""
    return value.isNull() | (
        (value == F.floor(value)) & value.between(-(2**31), 2**31 - 1)
    )


def fits_text(value: Column, max_len: int) -> Column:
    return value.isNull() | (F.length(value) <= max_len)
