"""Intermediate tables and files in the shared folder the session names.

Everything goes below ``spark.checkpoint.dir``, which every executor reaches,
so a lost executor costs only its running tasks. Paths keep their scheme.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from glowcast.session import CHECKPOINT_KEY, shared_root


#: Names of the folders written here; each is unique.
_STORED: set[str] = set()
#: Whether Spark deletes a query's shuffle files when the query ends, and not at some later garbage collection.
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, label: str) -> str:
    """A unique, not yet existing folder for one run of one job."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or shared_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile leave no shuffle files behind."""
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)


def stored(df: DataFrame, label: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` once and read it back, which cuts its lineage.

    Writers and readers hold a row group at a time. Tables with rows of several
    megabytes name in ``group_rows`` how many of them that may be. The shuffle
    files of the query go with its end, since nothing reads them again.
    """
    path = new_folder(df.sparkSession, label)
    limit = {"parquet.block.row.count.limit": str(group_rows)} if group_rows else {}
    with _shuffles_released(df.sparkSession):
        df.write.options(compression="zstd", **limit).parquet(path)
    _STORED.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has written in this process and that nothing reads any more.

    Each argument must read from one such table only, for example a selection of its columns.
    """
    for table in tables:
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            if folder.rsplit("/", 1)[1] in _STORED:
                hpath = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
                hpath.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(hpath, True)


def file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The Arrow file system of a folder and the folder's path in it, for use inside tasks."""
    if ":" not in uri.split("/")[0]:
        return arrow_fs.LocalFileSystem(), uri
    return arrow_fs.FileSystem.from_uri(uri if "://" in uri else uri.replace(":", "://", 1))
