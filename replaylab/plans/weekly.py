"""Weekly report jobs over a folder of warehouse tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
report date and sizes default to the weekly digest's settings and can be
overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from replaylab.operators import reports as R
from replaylab.sources.tables import TableFolder

# Report date of the scheduled weekly run over the stored history: the last
# calendar day that holds stored plays.
REPORT_DATE = dt.date(2024, 3, 17)

LISTENER = ("listener_id",)


def _window(t: TableFolder, as_of, distinct: bool = True) -> DataFrame:
    return R.plays_in_window(t.plays(), as_of, distinct=distinct)


def plays_in_window(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return _window(TableFolder(spark, tables_dir), as_of)


def top_songs_by_minutes(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=5, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_songs_by_minutes(_window(t, as_of), k, by)


def hours_listened(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.hours_listened(_window(t, as_of), by)


def top_songs_by_plays(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=5, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_songs_by_plays(_window(t, as_of), t.artists(), k, by)


def top_artists(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=5, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_artists(_window(t, as_of), t.artists(), k, by)


def top_albums(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=10, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_albums(_window(t, as_of), t.albums(), k, by)


def top_albums_with_art(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=3, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_albums_with_art(_window(t, as_of), t.albums(), k, by)


def top_decades(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_decades(_window(t, as_of), t.albums(), by)


def top_danceable(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=5, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_danceable(_window(t, as_of, distinct=False), t.artists(), t.audio_features(), k, by)


def top_loudness(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=5, ascending=True, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_loudness(_window(t, as_of, distinct=False), t.artists(), t.audio_features(), k, ascending, by)


def top_valence(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=10, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_valence(_window(t, as_of, distinct=False), t.artists(), t.audio_features(), k, by)


def top_danceable_with_art(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, k=5, by=()) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.top_danceable_with_art(_window(t, as_of, distinct=False), t.artists(), t.audio_features(), t.albums(), k, by)


def track_decades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return R.track_decades(t.plays().distinct(), t.albums())


# Per-listener forms: the same reports for every listener in one job.

def listener_top_songs_by_minutes(spark, tables_dir, as_of=REPORT_DATE, k=5):
    return top_songs_by_minutes(spark, tables_dir, as_of, k, LISTENER)


def listener_hours_listened(spark, tables_dir, as_of=REPORT_DATE):
    return hours_listened(spark, tables_dir, as_of, LISTENER)


def listener_top_songs_by_plays(spark, tables_dir, as_of=REPORT_DATE, k=5):
    return top_songs_by_plays(spark, tables_dir, as_of, k, LISTENER)


def listener_top_artists(spark, tables_dir, as_of=REPORT_DATE, k=5):
    return top_artists(spark, tables_dir, as_of, k, LISTENER)


def listener_top_albums(spark, tables_dir, as_of=REPORT_DATE, k=10):
    return top_albums(spark, tables_dir, as_of, k, LISTENER)


def listener_top_albums_with_art(spark, tables_dir, as_of=REPORT_DATE, k=4):
    return top_albums_with_art(spark, tables_dir, as_of, k, LISTENER)


def listener_top_decades(spark, tables_dir, as_of=REPORT_DATE):
    return top_decades(spark, tables_dir, as_of, LISTENER)


def listener_top_danceable(spark, tables_dir, as_of=REPORT_DATE, k=5):
    return top_danceable(spark, tables_dir, as_of, k, LISTENER)


def listener_top_loudness(spark, tables_dir, as_of=REPORT_DATE, k=5):
    return top_loudness(spark, tables_dir, as_of, k, True, LISTENER)


def listener_top_valence(spark, tables_dir, as_of=REPORT_DATE, k=10):
    return top_valence(spark, tables_dir, as_of, k, LISTENER)


def listener_top_danceable_with_art(spark, tables_dir, as_of=REPORT_DATE, k=5):
    return top_danceable_with_art(spark, tables_dir, as_of, k, LISTENER)
