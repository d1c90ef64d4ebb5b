"""Upkeep and trend jobs over a folder of warehouse, poll and catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.operators import catalog as C
from replaylab.operators import trends as T
from replaylab.operators import upkeep as U
from replaylab.operators.reports import plays_in_window
from replaylab.plans.weekly import REPORT_DATE
from replaylab.session import materialize, scratch_path
from replaylab.sources import schemas
from replaylab.sources.tables import TableFolder, read_artist_genres, read_track_catalog
from replaylab.sources.warehouse import cluster_for_partitioned_write


def poll_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each poll overlaps the listener's previous one, and where plays may be lost."""
    return U.poll_coverage(TableFolder(spark, tables_dir).polls())


def audio_request_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played songs whose audio measures are still to be requested."""
    t = TableFolder(spark, tables_dir)
    return U.audio_request_backlog(t.plays(), t.polls(), t.audio_features(), t.audio_responses())


def listener_genre_profile(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The share of each listener's weekly plays that falls to each catalogue genre."""
    t = TableFolder(spark, tables_dir)
    return T.genre_profile(plays_in_window(t.plays(), as_of), t.song_links(),
                           C.track_genres(t.track_catalog(), t.artist_genres()))


def listener_audio_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean audio measures of each listener's plays, week by week over all history."""
    t = TableFolder(spark, tables_dir)
    return T.weekly_audio_means(t.plays(), t.audio_features())


def repaired_plays(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored plays with one row per key, and the rows left out to a quarantine.

    ``<out_dir>/plays`` is partitioned by play date; together with
    ``<out_dir>/quarantine`` it holds exactly the stored rows.
    """
    out_dir = out_dir or scratch_path(spark, "repaired")
    # Row numbers must not change between the two outputs, so they are written first.
    rows = materialize(TableFolder(spark, tables_dir).plays().withColumn("row_id", F.monotonically_increasing_id()), "numbered-plays")
    kept = materialize(U.first_inserted(rows, "row_id"), "kept-plays")
    (cluster_for_partitioned_write(kept.drop("row_id"), ["play_date"], "listener_id")
     .write.partitionBy("play_date").parquet(f"{out_dir}/plays"))
    rows.join(kept.select("row_id"), "row_id", "left_anti").drop("row_id").write.parquet(f"{out_dir}/quarantine")
    return spark.read.schema(schemas.PLAYS).parquet(f"{out_dir}/plays")


def import_catalog(spark: SparkSession, catalog_csv: str, genres_csv: str, out_dir: str | None = None) -> DataFrame:
    """Load both catalogue CSV exports into typed tables under ``out_dir``; returns the track catalogue."""
    out_dir = out_dir or scratch_path(spark, "catalog")
    read_artist_genres(spark, genres_csv, fmt="csv").write.parquet(f"{out_dir}/artist_genres.parquet")
    read_track_catalog(spark, catalog_csv, fmt="csv").write.parquet(f"{out_dir}/track_catalog.parquet")
    return TableFolder(spark, out_dir).track_catalog()


LISTENER_TABLES = ("plays", "polls", "later_polls")


def forget_listeners(spark: SparkSession, tables_dir: str, listener_ids: DataFrame | list[int], out_dir: str | None = None) -> DataFrame:
    """Write the tables that say anything about listeners anew, without the given ones; returns the rows removed.

    ``listener_ids`` is a list, or a DataFrame whose first column holds them; NULL is
    ignored. The tables go to a new folder, ``out_dir``; those in ``tables_dir`` stay
    until whoever keeps them replaces them. All other rows are copied as they are.
    """
    ids = listener_ids if isinstance(listener_ids, DataFrame) else spark.createDataFrame([(i,) for i in listener_ids], "listener_id bigint")
    ids = materialize(ids.toDF("listener_id").where("listener_id IS NOT NULL").distinct(), "listeners-to-forget")
    out_dir, folder = out_dir or scratch_path(spark, "without-listeners"), TableFolder(spark, tables_dir)
    removed = []
    for name in LISTENER_TABLES:
        rows = spark.read.parquet(folder.path(name))
        rows.join(ids, "listener_id", "left_anti").select(rows.columns).write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
        gone = rows.select("listener_id").join(ids, "listener_id", "left_semi").groupBy("listener_id").count()
        removed.append(ids.join(gone, "listener_id", "left").select(
            "listener_id", F.lit(name).alias("table_name"), F.coalesce("count", F.lit(0).cast("bigint")).alias("rows_removed")))
    return removed[0].union(removed[1]).union(removed[2])
