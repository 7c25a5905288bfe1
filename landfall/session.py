"""Session-level helpers: where a job may write its scratch and working tables.

Jobs never invent a machine-local folder. Lineage cuts (``DataFrame.checkpoint``), staged
writes and per-run working tables all live under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registering ``spark.checkpoint.dir`` if needed.

    A cluster must name one that all its machines share. Only a local session may go without:
    it then uses a folder below the SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_landfall_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/landfall/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below a folder; none if it is missing."""
    fs, jpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move a folder this job wrote into its final place (no overwrite)."""
    fs, jsrc = _fs(spark, src)
    jdst = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    return bool(fs.rename(jsrc, jdst))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a staging folder created earlier in the same run by the caller."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write rows to ``path`` unless a complete result is already there; returns whether it wrote.

    The rows go to a fresh staging folder first and are renamed into place, so a reader
    never sees half of them.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    root, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    if partition_by:
        # gather each partition value into few tasks: few files per folder
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.parquet(staging)
    if path_exists(spark, path) or not rename_path(spark, staging, path):
        delete_own_path(spark, staging)
        return False
    return True
