"""Idempotent incremental loads of landed polls into the warehouse.

Every table gets the same treatment: derive candidate rows from the polls,
keep the first sighting per key, drop keys already stored (anti join), and
append. Re-reading overlapping polls, landing a response twice or rerunning a
whole load therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.functions.columns import PLAY_TIME_ZONE
from replaylab.operators.audio import MeasureLookup, measures_to_load
from replaylab.operators.polls import albums_of, artists_of, landed_items, plays_of, poll_albums, poll_artists
from replaylab.operators.ranking import new_rows
from replaylab.sources.schemas import PLAYS

NEW_PLAY_COLUMNS = [f.name for f in PLAYS.fields if f.name != "date_time_inserted"]


def new_plays(polls: DataFrame, stored_plays: DataFrame, tz: str = PLAY_TIME_ZONE) -> DataFrame:
    """Polled plays whose (listener_id, unique_id) is not stored, one row per new key."""
    return plays_to_load(landed_items(polls, tz), stored_plays)


def plays_to_load(items: DataFrame, stored_plays: DataFrame) -> DataFrame:
    """Plays among ``landed_items`` whose (listener_id, unique_id) is not stored, one row per new key.

    The stored side is first narrowed to the play dates present in the batch
    (a semi join on the partition column, which dynamic partition pruning
    turns into a date filter on a date-partitioned fact table): a play key
    holds the local play time, so a stored duplicate always has the same date.
    """
    # One row per calendar date: bounded by the calendar, so it is broadcast. Spark
    # prunes partitions by it only if it has a filter that looks selective, such as a comparison.
    dates = F.broadcast(items.select("play_date").where("play_date >= DATE'0001-01-01'").distinct())
    stored = stored_plays.join(dates, "play_date", "left_semi")
    return new_rows(plays_of(items), stored, ["listener_id", "unique_id"]).select(*NEW_PLAY_COLUMNS)


def new_albums(polls: DataFrame, stored_albums: DataFrame) -> DataFrame:
    """First sightings of album ids not stored yet; stored albums are never updated."""
    return new_rows(poll_albums(polls), stored_albums, ["album_id"])


def new_artists(polls: DataFrame, stored_artists: DataFrame) -> DataFrame:
    """First sightings of first-track-artist ids not stored yet."""
    return new_rows(poll_artists(polls), stored_artists, ["artist_id"])


def new_audio_features(polls: DataFrame, responses: DataFrame, stored_features: DataFrame) -> DataFrame:
    """Measures of polled songs not stored yet (see ``measures_to_load``)."""
    return measures_to_load(landed_items(polls), responses, stored_features)


def rows_to_load(items: DataFrame, responses: DataFrame | MeasureLookup, stored: dict[str, DataFrame],
                 inserted_at: Column | None = None) -> dict[str, DataFrame]:
    """New rows of ``landed_items`` for each of the four tables, typed by name; plays get their load time."""
    inserted = inserted_at if inserted_at is not None else F.localtimestamp()
    return {
        "plays": plays_to_load(items, stored["plays"]).withColumn("date_time_inserted", inserted.cast("timestamp_ntz")),
        "albums": new_rows(albums_of(items), stored["albums"], ["album_id"]),
        "artists": new_rows(artists_of(items), stored["artists"], ["artist_id"]),
        "audio_features": measures_to_load(items, responses, stored["audio_features"]),
    }
