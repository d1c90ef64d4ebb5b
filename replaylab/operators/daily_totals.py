"""Daily totals of all plays, from which the reports of any week add up.

Totals are stored by play date and never rewritten. When plays are added, the dates
they fall on are counted afresh under a higher version; readers take the latest
version of each date. A load that is run again, or one that stops halfway, therefore
never counts a play twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.operators.reports import window_bounds
from replaylab.sources.warehouse import read_partitions

KEY = ["listener_id", "play_date", "at_midnight", "song_id", "song_name", "album_id", "artist_id"]
SCHEMA = ("listener_id bigint, at_midnight boolean, song_id string, song_name string, album_id string, artist_id string, "
          "plays bigint, duration_ms bigint, play_date date, version int")


def totals_of(plays: DataFrame) -> DataFrame:
    """Plays and milliseconds per listener, date, song, album and artist; rows that repeat count once.

    ``at_midnight`` keeps plays at exactly 00:00 apart, which a report window leaves
    out on its first date.
    """
    day = F.to_date("date_time_played")
    return (plays.distinct().withColumn("play_date", day)
            .withColumn("at_midnight", F.col("date_time_played") == F.col("play_date").cast("timestamp_ntz"))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("plays"), F.sum("duration_ms").alias("duration_ms")))


def week_of_totals(totals: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The totals that make up the report window of ``as_of``, for the reports to read in place of plays."""
    first, last = window_bounds(as_of)
    return totals.where(F.col("play_date").between(F.lit(first), F.lit(last)) & ~(F.col("at_midnight") & (F.col("play_date") == F.lit(first))))


class DailyTotals:
    """The stored totals under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _stored(self) -> DataFrame:
        return read_partitions(self.spark, self.path, SCHEMA)

    def add(self, plays: DataFrame, dates: DataFrame | None = None) -> None:
        """Count ``plays`` (all that are stored), or only those on the ``dates`` (play_date) that changed."""
        if dates is not None:
            # One row per calendar date; the comparison lets Spark prune the plays by it.
            plays = plays.join(F.broadcast(dates.select("play_date").where("play_date >= DATE'0001-01-01'").distinct()), "play_date", "left_semi")
        version = (self._stored().agg(F.max("version")).first()[0] or 0) + 1
        (totals_of(plays).withColumn("version", F.lit(version)).repartitionByRange("play_date", "listener_id")
         .write.mode("append").partitionBy("play_date", "version").parquet(self.path))

    def current(self) -> DataFrame:
        """The totals of every date, as last counted."""
        latest = self._stored().groupBy("play_date").agg(F.max("version").alias("version"))  # one row per calendar date
        return self._stored().join(F.broadcast(latest), ["play_date", "version"]).select(*KEY, "plays", "duration_ms")
