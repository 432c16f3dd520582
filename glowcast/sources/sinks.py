"""Table writers: replace or append, full rebuilds, exports, summaries, reports.

``write_table`` changes a table in one step (see ``versions``) and never replaces
it with an empty result. Exports and laid-out copies are plain Parquet folders.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from glowcast.sources.versions import APPEND, REPLACE, commit, hadoop_path, new_version, read_stored, table_exists


def _restore_types(df: DataFrame, schema: StructType) -> DataFrame:
    kept = {f.name for f in schema.fields if df.schema[f.name].dataType.simpleString() == f.dataType.simpleString()}
    return df.select([F.col(f.name) if f.name in kept else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created earlier in the same call."""
    files, hpath = hadoop_path(spark, path)
    files.delete(hpath, True)


def write_table(df: DataFrame, target: str, mode: str = REPLACE) -> DataFrame:
    """Replace (default) or append ``target`` with ``df``; return the target's rows.

    The rows are written once, to a folder of their own, while they are counted
    (``observe``), and one small file then makes them the table or part of it. So a
    failure leaves the old table whole, and a result may read the table it replaces.
    An empty result changes an existing table in neither mode. Read the table with
    ``read_stored``.
    """
    if mode not in (REPLACE, APPEND):
        raise ValueError("mode must be 'replace' or 'append'")
    spark, target = df.sparkSession, target.rstrip("/")
    name = new_version(spark, target, mode)
    counted = Observation(f"write_{uuid.uuid4().hex}")
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{target}/_versions/{name}")
    if int(counted.get["rows"]) > 0 or not table_exists(spark, target):
        commit(spark, target, name)
    else:
        _remove_own_folder(spark, f"{target}/_versions/{name}")
    return _restore_types(read_stored(spark, target), df.schema)


def materialize(
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Rebuild ``target`` in full from ``df``, laid out by partition and cluster keys.

    The layout keys are range-partitioned, not hash-partitioned, so one hot
    partition value is still split across several writer tasks. Folders of
    text columns are named by a copy of the column (``<name>_part``): folder
    names cannot tell an empty text from NULL, or the text 007 from a number,
    so the column itself stays in the files.
    """
    partition_by = list(partition_by or [])
    cluster_by = list(cluster_by or [])
    layout = partition_by + [c for c in cluster_by if c not in partition_by]
    out = df
    if layout:
        out = out.repartitionByRange(*layout).sortWithinPartitions(*layout)
    copies = {c: f"{c}_part" for c in partition_by if isinstance(df.schema[c].dataType, StringType)}
    writer = out.select("*", *(F.col(c).alias(copy) for c, copy in copies.items())).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*(copies.get(c, c) for c in partition_by))
    writer.parquet(target)
    return _restore_types(df.sparkSession.read.parquet(target), df.schema)


EXPORT_STATUS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
    ]
)


def copy_tables(
    spark: SparkSession,
    names: Iterable[str],
    open_table: Callable[[str], DataFrame | None],
    destination: str,
) -> DataFrame:
    """Copy each named table to ``destination/<name>`` and report the outcome.

    ``open_table`` returns the table or None when it does not exist. Rows are
    counted while writing (``observe``), so each table is scanned once. A
    failed table is reported and the others still run.
    """
    report = []
    for name in names:
        try:
            df = open_table(name)
        except Exception:
            report.append((name, "failed", None))
            continue
        if df is None:
            report.append((name, "missing", None))
            continue
        observed = Observation(f"export_{name}_{uuid.uuid4().hex}")
        try:
            df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
                os.path.join(destination, name)
            )
            report.append((name, "copied", int(observed.get["rows"])))
        except Exception:
            report.append((name, "failed", None))
    return spark.createDataFrame(report, EXPORT_STATUS)


def append_summaries(new_rows: DataFrame, target: str, full_refresh: bool = False) -> DataFrame:
    """Add summary rows to the table at ``target``, creating it when absent.

    ``full_refresh`` rebuilds it from ``new_rows`` alone. Empty input leaves
    an existing table unchanged.
    """
    return write_table(new_rows, target, mode="replace" if full_refresh else "append")


def write_report(
    tables: dict[str, DataFrame],
    lines: DataFrame | None,
    folder: str,
    lines_name: str = "probe_keywords",
) -> dict[str, str]:
    """Write each DataFrame as headed CSV and ``lines`` (one string column) as text."""
    written = {}
    for name, df in tables.items():
        path = os.path.join(folder, name)
        df.write.mode("overwrite").option("header", True).csv(path)
        written[name] = path
    if lines is not None:
        path = os.path.join(folder, lines_name)
        lines.select(F.col(lines.columns[0]).cast("string")).write.mode("overwrite").text(path)
        written[lines_name] = path
    return written
