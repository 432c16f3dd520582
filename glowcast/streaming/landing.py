"""Structured Streaming forms of the product interest ingest and of its refresh.

Landed fetch rows are read as a file stream. A streaming aggregation keeps,
in the state store, the first landed row per (week, keyword) - lowest batch
id, then earliest fetch - so late re-fetches never replace it. Each
micro-batch writes its updated keys to a folder named by the epoch id, so a
restarted query that replays an epoch overwrites the same folder instead of
doubling rows. After the stream drains (``availableNow``), the newest
update per key is the final value; it is copied to every product whose
chosen keyword it is and published.

The refresh works the same way, but keeps for each (week, keyword) the row of
the highest batch, together with that batch's id. A keyword's highest batch wins
every week it holds, so the rows that carry this id are that fetch, whole, and
rows of other ids are weeks that it lacks. Arrival order therefore doesn't matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcast.operators.ingest import (
    SERIES_COLUMNS,
    attach_product_ids,
    conform_landing,
    fetch_order,
    landing_order,
    swap_series,
)
from glowcast.sources.schemas import INTEREST_LANDING
from glowcast.sources.sinks import write_table
from glowcast.sources.versions import path_exists, read_stored


def first_landed_stream(landed: DataFrame) -> DataFrame:
    """Streaming aggregate: the first landed value per (date, keyword)."""
    conformed = conform_landing(landed)
    return conformed.groupBy("date", "search_keyword").agg(
        F.min_by(F.struct("search_interest", "is_anchor"), landing_order()).alias("w")
    )


def latest_batch_stream(landed: DataFrame) -> DataFrame:
    """Streaming aggregate: the value of the highest batch per (date, keyword), with its batch id."""
    # The complement reverses the order of whole numbers; a missing batch id comes last.
    order = F.struct(F.col("batch_id").isNull(), F.bitwise_not("batch_id"), *fetch_order())
    return (
        conform_landing(landed)
        .where(F.col("search_keyword").isNotNull())
        .groupBy("date", "search_keyword")
        .agg(F.min_by(F.struct("search_interest", "is_anchor", "batch_id"), order).alias("w"))
    )


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source watches a folder (or a glob). A single landed file is turned
    into a glob that matches exactly that file, so it can be streamed too.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as a stream, in portions of at most ``max_files_per_trigger`` files if given."""
    reader = spark.readStream.schema(INTEREST_LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, landing_path))


def drain(series: DataFrame, folder: str) -> DataFrame:
    """Run a streaming aggregate per (date, keyword) until every available row is processed, then stop.

    Progress lives in ``folder/progress``; a later call continues from it. Returns the
    current row of every key seen so far.
    """
    spark = series.sparkSession
    updates_path = os.path.join(folder, "updates")
    schema = series.select("date", "search_keyword", "w.*").schema

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.select("date", "search_keyword", "w.*").write.mode("overwrite").parquet(
            os.path.join(updates_path, f"epoch={epoch_id}")
        )

    query = (
        series.writeStream.outputMode("update")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", os.path.join(folder, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, updates_path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.parquet(updates_path)
        .groupBy("date", "search_keyword")
        .agg(F.max_by(F.struct(*schema.names[2:]), F.col("epoch")).alias("w"))
        .select("date", "search_keyword", "w.*")
    )


def drain_landing(
    spark: SparkSession,
    landing_path: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The merged (date, keyword) series of all landed rows, the first landed value winning."""
    return drain(first_landed_stream(read_landing_stream(spark, landing_path, max_files_per_trigger)), folder)


def stream_landing_to_series(
    spark: SparkSession, landing_path: str, winners: DataFrame, folder: str, target: str
) -> DataFrame:
    """Drain the landing stream and publish product interest to ``target``."""
    merged = drain_landing(spark, landing_path, folder)
    return write_table(attach_product_ids(merged, winners).select(*SERIES_COLUMNS), target)


def stream_interest_refresh(
    spark: SparkSession,
    landing_path: str,
    winners: DataFrame,
    folder: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the landing stream and refresh the published table at ``target`` with it.

    Each landed keyword's whole series is replaced by its latest fetch, also where the rows
    of that fetch arrived over several calls. A run that died between draining and publishing
    is made good by the next one, and a run without new rows publishes the same table again.
    While nothing has ever landed, the table stays untouched. Only this stream and the jobs
    that add other keywords should write to ``target``: its fetches replace what they wrote.
    """
    fetched = drain(latest_batch_stream(read_landing_stream(spark, landing_path, max_files_per_trigger)), folder)
    published = read_stored(spark, target)
    if fetched.isEmpty():
        return published
    latest = fetched.groupBy("search_keyword").agg(F.max("batch_id").alias("batch_id"))
    series = fetched.join(latest, ["search_keyword", "batch_id"], "left_semi")
    return write_table(swap_series(published, latest.select("search_keyword"), series, winners), target)
