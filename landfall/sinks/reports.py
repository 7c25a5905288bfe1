"""CSV reports and publishing them into a folder under a fixed name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import path_exists, rename_path

# CSV conventions of the report: embedded quotes doubled, null and empty text both written as
# an empty field, and leading or trailing spaces kept as they are.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a report as CSV with a header row.

    Output stays split across tasks unless ``single_file`` asks for one part file, which
    funnels the whole report through one task and suits only small reports. Arrays, maps and
    structs, which CSV lacks, are written as JSON.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    out = df.withColumns({name: F.to_json(F.col(f"`{name}`")) for name in nested})
    out = out.coalesce(1) if single_file else out
    writer = out.write.mode(mode).options(**REPORT_CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def publish_report(df: DataFrame, folder: str, name: str, single_file: bool = False) -> str:
    """Put a report into ``folder`` under ``name``, replacing an earlier report of that name.

    The report is written beside the earlier one, which then makes room for it. A write that
    stops therefore leaves the earlier report in place. Sibling reports stay untouched. The replaced
    report is kept under a hidden name (``.<name>.replaced-...``) for whoever cleans the folder up.
    """
    spark = df.sparkSession
    root = folder.rstrip("/")
    target, mark = f"{root}/{name}", uuid.uuid4().hex[:12]
    write_csv(df, f"{root}/.{name}.new-{mark}", single_file=single_file)
    replaced = f"{root}/.{name}.replaced-{mark}"
    had_one = path_exists(spark, target) and rename_path(spark, target, replaced)
    if not rename_path(spark, f"{root}/.{name}.new-{mark}", target):
        if had_one:
            rename_path(spark, replaced, target)
        raise RuntimeError(f"could not publish {target}")
    return target


def publish_partitioned_report(
    df: DataFrame, folder: str, name: str, partition_col: str
) -> str:
    """One report per value of ``partition_col`` below ``folder/name``.

    A rerun replaces only the partitions present in ``df`` (dynamic partition overwrite).
    """
    target = f"{folder.rstrip('/')}/{name}"
    write_csv(df, target, mode="overwrite", partition_by=[partition_col])
    return target
