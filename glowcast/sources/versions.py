"""Tables whose content changes in one step, or not at all.

Every write puts its rows into a folder of their own below ``_versions`` and then adds
an empty marker of the same name below ``_commits``. Markers are numbered, and the table
is what the last replacing one and the appending ones after it name. A writer that dies
before its marker exists leaves the table as it was, and readers that began before it go
on reading the old rows. Rows that lie in the target itself, as a plain Parquet folder,
are the table until something replaces them.

Old versions stay on disk. Remove them by your own rules, for example after a month.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

REPLACE, APPEND = "replace", "append"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """``path`` and the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hpath = hadoop_path(spark, path)
    return bool(files.exists(hpath))


def _commits(spark: SparkSession, target: str) -> list[tuple[int, str, str]]:
    """Number, mode and folder name of every finished write, in order."""
    files, hpath = hadoop_path(spark, f"{target}/_commits")
    if not files.exists(hpath):
        return []
    names = [status.getPath().getName() for status in files.listStatus(hpath)]
    return sorted((int(name.split("-")[0]), name.split("-")[1], name) for name in names)


def _holds_parquet(spark: SparkSession, path: str) -> bool:
    if not path_exists(spark, path):
        return False
    try:
        return bool(spark.read.parquet(path).schema)
    except AnalysisException:
        return False


def current_folders(spark: SparkSession, target: str) -> list[str]:
    """The Parquet folders that make up the table now; none if it doesn't exist."""
    target = target.rstrip("/")
    commits = _commits(spark, target)
    replaced = max((number for number, mode, _ in commits if mode == REPLACE), default=None)
    if replaced is None:
        plain = [target] if _holds_parquet(spark, target) else []
        return plain + [f"{target}/_versions/{name}" for _, _, name in commits]
    # Of writers that replaced the table at the same time, one wins; rows appended then stay.
    winner = max(name for number, mode, name in commits if (number, mode) == (replaced, REPLACE))
    appended = [name for number, mode, name in commits if number >= replaced and mode == APPEND]
    return [f"{target}/_versions/{name}" for name in (winner, *appended)]


def table_exists(spark: SparkSession, target: str) -> bool:
    return bool(current_folders(spark, target))


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the table now. Later writes don't change what this DataFrame reads."""
    folders = current_folders(spark, target)
    if not folders:
        raise FileNotFoundError(f"no table at {target}")
    return spark.read.parquet(*folders)


def new_version(spark: SparkSession, target: str, mode: str) -> str:
    """A name for the next write."""
    number = max((n for n, _, _ in _commits(spark, target.rstrip("/"))), default=0) + 1
    return f"{number:010d}-{mode}-{uuid.uuid4().hex}"


def commit(spark: SparkSession, target: str, name: str) -> None:
    """Make the rows written to ``_versions/<name>`` part of the table."""
    files, hpath = hadoop_path(spark, f"{target.rstrip('/')}/_commits/{name}")
    files.create(hpath, False).close()
