"""Flattening landed poll responses into items, fact rows and dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.functions.columns import localize_played_at, play_unique_id, PLAY_TIME_ZONE
from replaylab.operators.ranking import keep_first
from replaylab.sources.tables import MALFORMED_LINE


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll: landed copies of a response share their ``poll_id``.

    Grouping on the id alone (not the whole nested row) keeps the hash cheap,
    and the partial aggregation folds copies before the shuffle.
    """
    return polls.dropDuplicates(["poll_id"])


def explode_items(polls: DataFrame) -> DataFrame:
    """One row per poll element: listener_id, poll_id, fetched_at, pos (0-based), item.

    Copies of a poll are not removed here; callers that keep one row per item
    start from :func:`distinct_polls`, callers that keep the first row per key
    do not need to.
    """
    return polls.select(
        "listener_id", "poll_id", "fetched_at",
        F.posexplode("items").alias("pos", "item"),
    ).withColumn("pos", F.col("pos").cast("int"))


def poll_items(polls: DataFrame) -> DataFrame:
    """Items with their main track fields, exactly as landed."""
    items = explode_items(distinct_polls(polls))
    return items.select(
        "listener_id", "poll_id", "pos",
        F.col("item.played_at").alias("played_at"),
        F.col("item.track.id").alias("song_id"),
        F.col("item.track.name").alias("song_name"),
        F.col("item.track.duration_ms").alias("duration_ms"),
        F.col("item.track.album.id").alias("album_id"),
    )


def fact_columns(items: DataFrame, tz: str) -> DataFrame:
    local = localize_played_at(F.col("item.played_at"), tz)
    return (items.where(F.col("item.track.id").isNotNull())
            .select(
                "listener_id", "poll_id", "pos",
                F.col("item.track.id").alias("song_id"),
                F.col("item.track.name").alias("song_name"),
                F.col("item.track.duration_ms").alias("duration_ms"),
                F.col("item.track.external_urls.site").alias("url"),
                local.alias("date_time_played"),
                F.col("item.track.album.id").alias("album_id"),
                # The fact keeps the first *album* artist (compilations name a
                # various-artists id that the artist dimension never holds).
                F.get(F.col("item.track.album.artists"), 0)["id"].alias("artist_id"),
            )
            .withColumn("unique_id", play_unique_id("song_id", "date_time_played")))


def play_times(polls: DataFrame, tz: str = PLAY_TIME_ZONE) -> DataFrame:
    """listener_id, song_id and unique_id of every polled item; nothing else of the responses is read.

    ``unique_id`` is NULL for items without a track id or a readable play time.
    """
    narrow = polls.select("listener_id", F.col("items.played_at").alias("played_at"),
                          F.col("items.track.id").alias("song_id"))
    items = narrow.select("listener_id", F.explode(F.arrays_zip("played_at", "song_id")).alias("item"))
    return items.select("listener_id", "item.song_id", play_unique_id(
        "item.song_id", localize_played_at("item.played_at", tz)).alias("unique_id"))


def landed_items(polls: DataFrame, tz: str = PLAY_TIME_ZONE) -> DataFrame:
    """Everything the warehouse tables take from polled items, flat: one row per item of every landed poll.

    ``once`` tells whether the song occurs once in its poll; ``unique_id`` is NULL for
    items without a track id or a readable play time. Lines that could not be parsed
    (readers of JSON return them) give one row each, with nothing but ``malformed_line``.
    """
    track, items = F.col("item.track"), F.col("items")
    malformed = F.lit(None).cast("string")
    if MALFORMED_LINE in polls.columns:
        malformed = F.col(MALFORMED_LINE)
        items = F.when(malformed.isNull(), items)
    # A poll's songs are listed before it is opened, not again for each of its items.
    listed = polls.select("listener_id", "poll_id", malformed.alias(MALFORMED_LINE), F.col("items.track.id").alias("songs"), items.alias("items"))
    opened = listed.select("listener_id", "poll_id", MALFORMED_LINE, "songs", F.posexplode_outer("items").alias("pos", "item"))
    artist, album = F.get(track["artists"], 0), track["album"]
    return (opened.where(F.col("item").isNotNull() | F.col(MALFORMED_LINE).isNotNull())
            .withColumn("date_time_played", localize_played_at(F.col("item.played_at"), tz))
            .select(
                "listener_id", "poll_id", "pos", MALFORMED_LINE, "date_time_played",
                play_unique_id(track["id"], F.col("date_time_played")).alias("unique_id"),
                F.to_date("date_time_played").alias("play_date"),
                track["id"].alias("song_id"), track["name"].alias("song_name"), track["duration_ms"].alias("duration_ms"),
                track["external_urls"]["site"].alias("song_url"),
                (F.size(F.array_remove("songs", track["id"])) == F.size("songs") - 1).alias("once"),
                album["id"].alias("album_id"), album["name"].alias("album_name"), album["release_date"].alias("release_date"),
                album["external_urls"]["site"].alias("album_url"), F.get(album["images"], 1)["url"].alias("image_url"),
                F.get(album["artists"], 0)["id"].alias("album_artist_id"),
                artist["id"].alias("artist_id"), artist["name"].alias("artist_name"), artist["external_urls"]["site"].alias("artist_url")))


PLAY_COLUMNS = ["listener_id", "poll_id", "pos", "unique_id", "song_id", "song_name", "duration_ms",
                "url", "date_time_played", "album_id", "artist_id"]


def poll_plays(polls: DataFrame, tz: str = PLAY_TIME_ZONE) -> DataFrame:
    """Fact rows of every polled item with a track id (one per distinct poll element)."""
    return fact_columns(explode_items(distinct_polls(polls)), tz).select(*PLAY_COLUMNS)


def first_plays(polls: DataFrame, tz: str = PLAY_TIME_ZONE) -> DataFrame:
    """One fact row per (listener_id, unique_id) of the polls; see :func:`plays_of`."""
    return plays_of(landed_items(polls, tz))


def poll_albums(polls: DataFrame) -> DataFrame:
    """One album row per album id of the polls, from its first sighting; the cover is the second image."""
    return albums_of(landed_items(polls))


def poll_artists(polls: DataFrame) -> DataFrame:
    """One artist row per first *track* artist id of the polls, from its first sighting."""
    return artists_of(landed_items(polls))


def plays_of(items: DataFrame) -> DataFrame:
    """One fact row per (listener_id, unique_id) of ``landed_items``: the first sighting (least poll_id, then pos).

    Overlapping polls re-read the same plays; a play key whose local time
    repeats (the hour that daylight saving ends) keeps its first row. Items without
    a readable play time have no key and are left out.
    """
    # The fact keeps the first *album* artist (compilations name a various-artists
    # id that the artist dimension never holds).
    plays = items.where("unique_id IS NOT NULL").select(
        "listener_id", "poll_id", "pos", "unique_id", "song_id", "song_name", "duration_ms", F.col("song_url").alias("url"),
        "date_time_played", "album_id", F.col("album_artist_id").alias("artist_id"), "play_date")
    return keep_first(plays, ["listener_id", "unique_id"], ["poll_id", "pos"])


def albums_of(items: DataFrame) -> DataFrame:
    """The first sighting of each album id among ``landed_items``."""
    rows = items.where("song_id IS NOT NULL AND album_id IS NOT NULL").select(
        "poll_id", "pos", "album_id", "album_name", "release_date", F.col("album_url").alias("url"), "image_url")
    return keep_first(rows, ["album_id"], ["poll_id", "pos"]).select("album_id", "album_name", "release_date", "url", "image_url")


def artists_of(items: DataFrame) -> DataFrame:
    """The first sighting of each first track artist among ``landed_items``."""
    rows = items.where("song_id IS NOT NULL AND artist_id IS NOT NULL").select(
        "poll_id", "pos", "artist_id", "artist_name", F.col("artist_url").alias("url"))
    return keep_first(rows, ["artist_id"], ["poll_id", "pos"]).select("artist_id", "artist_name", "url")
