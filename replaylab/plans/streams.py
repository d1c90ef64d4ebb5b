"""Registered streaming jobs: each runs its stream over the landed polls until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.plans.ingest import snapshot_warehouse
from replaylab.session import scratch_path
from replaylab.sources.tables import TableFolder
from replaylab.sources.warehouse import TABLES, Warehouse, read_partitions
from replaylab.streaming import polls as S

POLL_FILES = "polls.parquet"


def _status(spark: SparkSession, path: str):
    """What the path's own file system says about it; None if nothing is there."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.getFileStatus(hadoop_path) if file_system.exists(hadoop_path) else None


def landed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polls as a stream, whether they landed as a folder of files or as one file.

    Spark streams folders only, so a single file is picked by name from the folder that holds it.
    """
    path = TableFolder(spark, tables_dir).path("polls")
    status = _status(spark, path)
    if status is not None and status.isDirectory():
        return S.read_poll_stream(spark, path)
    return S.read_poll_stream(spark, tables_dir, pattern=POLL_FILES)


def appended_counts(warehouse: Warehouse) -> DataFrame:
    """Rows appended under a warehouse's root, one row per table."""
    parts = [warehouse.appended(t).agg(F.count(F.lit(1)).alias("rows_added"))
             .select(F.lit(t).alias("table"), "rows_added") for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_polls_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the landed poll files into a warehouse on top of the stored tables."""
    t = TableFolder(spark, tables_dir)
    wh = snapshot_warehouse(spark, tables_dir)
    stream = landed_polls(spark, tables_dir)
    query = S.start_ingest(stream, t.audio_responses(), wh, scratch_path(spark, "ingest-checkpoint"))
    query.awaitTermination()
    return appended_counts(wh)


def daily_listening_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the landed poll files into per-listener daily play counts and minutes."""
    root = scratch_path(spark, "daily")
    stream = landed_polls(spark, tables_dir)
    query = S.start_daily_counts(stream, f"{root}/sightings", f"{root}/daily", f"{root}/checkpoint")
    query.awaitTermination()
    return S.current_daily_counts(read_partitions(spark, f"{root}/daily", S.DAILY_SCHEMA))
