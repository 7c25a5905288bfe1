"""Keyed target tables on parquet: creation, staging, and partition-local upserts.

Parquet enforces no key and cannot be updated in place, so a keyed table here is a folder of
immutable partition folders plus a list of those that make up the current version. An upsert
reads the partitions its keys fall into, writes the merged ones beside them, and then makes a
new list current by renaming it into place. Readers see the old version until that one step, so
a write that stops anywhere leaves the table as it was, and a first write that stops leaves no
table. Partition folders of earlier versions stay on disk for readers that still use them.

Several writers may load one table at once. Each version has one number, and only the first writer
to take it succeeds. The others keep what they wrote if the new version left those partitions
alone, and otherwise merge again.

A table keyed by a text id is partitioned by hash buckets, which an upsert splits once they have
outgrown their size (see ``buckets``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators.merge import upsert
from landfall.session import delete_own_path, folder_bytes, list_names, path_exists, rename_path
from landfall.sinks.buckets import HashBuckets
from landfall.sources import tables


@dataclass(frozen=True)
class KeyedTableSpec:
    """A keyed table and how it is partitioned: by an expression of its columns or by hash buckets."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition_col: str
    partition_by: Callable[[], Column] | HashBuckets

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def values(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    def partition(self, names: Iterable[str]) -> Column:
        """The partition value of each row in a table with the partitions ``names`` (``column=value``)."""
        by = self.partition_by
        return by.column(_buckets(names)) if isinstance(by, HashBuckets) else by()

    def split(self, names: Iterable[str]) -> set[int]:
        """The buckets that a table with these partitions has split."""
        return self.partition_by.split(_buckets(names)) if isinstance(self.partition_by, HashBuckets) else set()


def _buckets(names: Iterable[str]) -> list[int]:
    return [int(name.split("=")[1]) for name in names]


def bucketed_spec(
    name: str, schema: T.StructType, keys: tuple[str, ...], id_col: str, buckets: int = HashBuckets.first,
    most_bytes: int = HashBuckets.most_bytes,
) -> KeyedTableSpec:
    """Spec of a keyed table partitioned by hash buckets of ``id_col``.

    An upsert rewrites every bucket its keys fall into, and splits those of more than ``most_bytes``.
    ``buckets`` is the number a new table starts with; it must stay the same for the table's life.
    """
    return KeyedTableSpec(name, schema, keys, "id_bucket", HashBuckets(id_col, buckets, most_bytes))


ARTISTS = bucketed_spec("artists", tables.ARTISTS, ("id", "genres"), "id")
ALBUMS = bucketed_spec("albums", tables.ALBUMS, ("id", "artist_id"), "id")
WEATHER_DATA = KeyedTableSpec(
    "weather_data",
    tables.WEATHER_DATA,
    ("country_code", "lon", "lat", "dt"),
    "dt_date",
    lambda: F.to_date(F.col("dt")),
)


def clustered(df: DataFrame, spec: KeyedTableSpec) -> DataFrame:
    """Rows grouped by partition value before a partitioned write.

    The rebalance hint lets adaptive execution gather each partition value into few
    tasks (few, larger files per folder) while still splitting a value that is too big
    for one task, so a hot date or bucket never lands in a single task.
    """
    return df.hint("rebalance", spec.partition_col)


@dataclass(frozen=True)
class Version:
    """A complete state of a keyed table: the folder of each partition. Number 0: no table yet."""

    number: int
    parts: dict[str, str]


def current_version(spark: SparkSession, path: str) -> Version:
    names = list_names(spark, f"{path}/_versions")
    if not names:
        return Version(0, {})
    listed = spark.read.text(f"{path}/_versions/{max(names)}").collect()
    return Version(int(max(names)), {r.value.rsplit("/", 1)[1]: r.value for r in listed})


def current_parts(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Folder of each partition in the table's current version; None where no version is complete."""
    version = current_version(spark, path)
    return version.parts if version.number else None


def _take_next(spark: SparkSession, path: str, base: Version, parts: dict[str, str]) -> bool:
    """Make ``parts`` the version after ``base``; False if another writer has taken that number."""
    staged = f"{path}/_staged-{uuid.uuid4().hex}"
    spark.createDataFrame([(v,) for v in parts.values()], "value string").coalesce(1).write.text(staged)
    own = set(list_names(spark, staged))
    target = f"{path}/_versions/{base.number + 1:010d}"
    if path_exists(spark, target) or not rename_path(spark, staged, target):
        delete_own_path(spark, staged)
        return False
    # A rename onto a folder that has just appeared moves into it instead of failing.
    return own <= set(list_names(spark, target))


def _after_splits(spark: SparkSession, path: str, spec: KeyedTableSpec, base: Version, touched: set[str]) -> set[str]:
    """Partition names once the ``touched`` buckets that have outgrown their size are split."""
    names = set(base.parts)
    if isinstance(spec.partition_by, HashBuckets):
        for name in touched & names:
            parts = spec.partition_by.parts(*_buckets([name]), folder_bytes(spark, f"{path}/{base.parts[name]}"))
            names = names - {name} | {f"{spec.partition_col}={part}" for part in parts}
    return names


def replace_parts(df: DataFrame, path: str, spec: KeyedTableSpec, base: Version, touched: set[str]) -> bool:
    """Replace the partitions ``touched`` of version ``base`` by the rows of ``df``, all at once.

    A touched partition that has no row in ``df`` is gone afterwards. Returns False, with the table left
    as it is, if another writer has changed one of these partitions since ``base``, or split any.
    """
    spark = df.sparkSession
    fresh = f"data-{uuid.uuid4().hex}"
    rows = df.withColumn(spec.partition_col, spec.partition(_after_splits(spark, path, spec, base, touched)))
    clustered(rows, spec).write.partitionBy(spec.partition_col).parquet(f"{path}/{fresh}")
    written = {name: f"{fresh}/{name}" for name in list_names(spark, f"{path}/{fresh}") if "=" in name}
    now = base
    while not _take_next(spark, path, now, {n: f for n, f in now.parts.items() if n not in touched} | written):
        now = current_version(spark, path)
        changed = any(now.parts.get(name) != base.parts.get(name) for name in touched | set(written))
        if changed or spec.split(now.parts) != spec.split(base.parts):
            delete_own_path(spark, f"{path}/{fresh}")
            return False
    return True


def write_table(df: DataFrame, path: str, spec: KeyedTableSpec) -> None:
    """Write ``df`` (target columns) as a new keyed table partitioned by its spec."""
    if current_parts(df.sparkSession, path) is not None or not replace_parts(
        df.select(*spec.columns), path, spec, Version(0, {}), set()
    ):
        raise ValueError(f"{path} already holds a table")


def read_parts(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    names: Iterable[str] | None = None,
    version: Version | None = None,
) -> DataFrame:
    """Rows of a version (default: the current), of all partitions or of those named like ``column=value``."""
    version = version or current_version(spark, path)
    if not version.number:
        raise FileNotFoundError(f"{path} holds no complete table")
    folders = [f"{path}/{f}" for name, f in version.parts.items() if names is None or name in names]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def part_names(rows: DataFrame, spec: KeyedTableSpec, version: Version) -> set[str]:
    """Names of the partitions that rows fall into in this version of the table."""
    return {f"{spec.partition_col}={r[0]}" for r in rows.select(spec.partition(version.parts)).distinct().collect()}


def read_keyed(spark: SparkSession, path: str, spec: KeyedTableSpec) -> DataFrame:
    """The table's rows in target columns."""
    return read_parts(spark, path, spec.schema)


def ensure_table(
    spark: SparkSession, path: str, spec: KeyedTableSpec, seed: DataFrame | None = None
) -> bool:
    """Create the keyed table at ``path`` if no complete one is there; an existing table is untouched.

    ``seed`` gives the rows of a newly created table (for example an earlier export).
    Returns whether the table was created.
    """
    if current_parts(spark, path) is not None:
        return False
    rows = seed if seed is not None else spark.createDataFrame([], spec.schema)
    return replace_parts(rows.select(*spec.columns), path, spec, Version(0, {}), set())


def stage_increment(increment: DataFrame, path: str) -> None:
    """Replace the staging table at ``path`` with this run's increment rows."""
    increment.write.mode("overwrite").parquet(path)


def merge_into(
    spark: SparkSession,
    path: str,
    spec: KeyedTableSpec,
    increment: DataFrame,
    materialized: bool = False,
    base: Version | None = None,
) -> int:
    """Upsert ``increment`` (unique, non-null keys) into the keyed table at ``path``.

    Only the partitions holding increment keys are read and rewritten. The increment is
    used twice (its partitions, then its rows), so unless it is ``materialized`` already
    (for example a staged table read back) it is checkpointed first. Returns the number
    of partitions rewritten. ``base`` is a version read earlier, if the caller has one;
    where another load has changed the same partitions since, the merge starts again from
    what that load left.
    """
    inc = increment.select(*spec.columns)
    if not materialized:
        inc = inc.checkpoint(eager=True)
    while True:
        base = base or current_version(spark, path)
        touched = part_names(inc, spec, base)
        current = read_parts(spark, path, spec.schema, touched, base)
        if not touched or replace_parts(upsert(current, inc, list(spec.keys)), path, spec, base, touched):
            return len(touched)
        base = None


def write_quarantine(rows: DataFrame, path: str, partition_col: str = "run_id") -> None:
    """Set-aside rows of a load (bad keys, failed requests, rejected values) with their
    reason, one partition per run; reloading a run replaces that run's partition only."""
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
