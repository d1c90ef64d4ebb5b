"""Weekly listening reports over the warehouse, overall or per listener.

Every report starts from :func:`plays_in_window` (the deduplicated plays of
the eight-date window). A job computing several reports should write that
window once and pass the written table to each of them (as the weekly
digest does): each report pushes its own join filters beneath the
de-duplication, so Spark would not share it. Each report takes ``by``: ``()`` gives
the single-listener report of the original application, ``("listener_id",)``
gives it for every listener in one job.

Reports group by display names, as the original reports do: different songs
(or albums, artists) sharing a name are merged. Ties are broken on the output
columns so every ranking is deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.functions.columns import decade_label, hours, minutes, release_year
from replaylab.operators.ranking import keep_first, top_k
from replaylab.sources.schemas import MEASURES


def _as_date(as_of: dt.date | str) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def _ntz(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def window_bounds(as_of: dt.date | str, days: int = 7) -> tuple[dt.date, dt.date]:
    """First and last calendar date the report window touches (inclusive)."""
    d = _as_date(as_of)
    return d - dt.timedelta(days=days), d


def plays_in_window(plays: DataFrame, as_of: dt.date | str, days: int = 7,
                    distinct: bool = True) -> DataFrame:
    """Distinct plays strictly after ``as_of - days`` 00:00 and before ``as_of + 1`` 00:00.

    Both bounds compare stored wall-clock values. The redundant ``play_date``
    range lets the scan skip every date partition outside the window; the
    timestamp bounds are pushed into the Parquet reader as well. Reports that do
    not count plays can do without the de-duplication (``distinct=False``).
    """
    d = _as_date(as_of)
    first_day, last_day = window_bounds(d, days)
    window = plays.where(
        (F.col("play_date") >= F.lit(first_day)) & (F.col("play_date") <= F.lit(last_day))
        & (F.col("date_time_played") > _ntz(first_day))
        & (F.col("date_time_played") < _ntz(d + dt.timedelta(days=1)))
    )
    return window.distinct() if distinct else window


def enrich_window(window: DataFrame, artists: DataFrame, albums: DataFrame, features: DataFrame) -> DataFrame:
    """The window left-joined once to its three dimensions, with a ``_found`` flag per dimension.

    Reports given this frame filter on the flags instead of joining again, so
    a job computing many reports joins each dimension once. Dimension keys must be
    unique (see :func:`one_per_key`), so that the left joins never multiply plays.
    """
    a = artists.select("artist_id", "artist_name", F.lit(True).alias("_artist_found"))
    al = albums.select("album_id", "album_name", "release_date", F.col("url").alias("album_url"),
                       F.col("image_url").alias("album_cover"), F.lit(True).alias("_album_found"))
    f = features.select("song_id", *MEASURES, F.lit(True).alias("_features_found"))
    return window.join(a, "artist_id", "left").join(al, "album_id", "left").join(f, "song_id", "left")


def one_per_key(dimension: DataFrame) -> DataFrame:
    """One row per value of the first column, its key: plain files do not keep keys from repeating."""
    key, *rest = dimension.columns
    return keep_first(dimension, [key], rest)


def _found(window: DataFrame, flag: str) -> DataFrame | None:
    return window.where(F.col(flag)) if flag in window.columns else None


def _select(df: DataFrame, by: Sequence[str], *cols: str) -> DataFrame:
    return df.select(*by, "rank", *cols)


def _times(window: DataFrame) -> Column:
    """Number of plays: rows, or their sum where ``window`` holds totals of several plays."""
    return (F.sum("plays") if "plays" in window.columns else F.count(F.lit(1))).cast("int")


def hours_listened(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hours played, rounded half up to 2 places: one row overall (NULL when empty) or per group."""
    total = hours(F.sum("duration_ms")).alias("total_time_listened_hrs")
    if not by:
        return window.agg(total)
    return window.groupBy(*by).agg(total)


def top_songs_by_minutes(window: DataFrame, k: int | None = 5, by: Sequence[str] = ()) -> DataFrame:
    """Song names by minutes played (exact sum divided once, rounded to 2 places)."""
    g = window.groupBy(*by, "song_name").agg(minutes(F.sum("duration_ms")).alias("min_duration"))
    order = [F.desc_nulls_first("min_duration"), F.asc_nulls_last("song_name")]
    return _select(top_k(g, order, k, by), by, "song_name", "min_duration")


def _with_artist(window: DataFrame, artists: DataFrame) -> DataFrame:
    # Inner join: plays whose artist_id names no artist (compilations) drop out.
    found = _found(window, "_artist_found")
    if found is not None:
        return found
    return window.join(artists.select("artist_id", "artist_name"), "artist_id", "inner")


def top_songs_by_plays(window: DataFrame, artists: DataFrame, k: int | None = 5,
                       by: Sequence[str] = ()) -> DataFrame:
    """(song name, artist name) pairs by number of plays."""
    g = (_with_artist(window, artists).groupBy(*by, "song_name", "artist_name")
         .agg(_times(window).alias("times_played")))
    order = [F.desc("times_played"), F.asc_nulls_last("song_name"), F.asc_nulls_last("artist_name")]
    return _select(top_k(g, order, k, by), by, "song_name", "artist_name", "times_played")


def top_artists(window: DataFrame, artists: DataFrame, k: int | None = 5, by: Sequence[str] = ()) -> DataFrame:
    """Artist names by number of plays."""
    g = (_with_artist(window, artists).groupBy(*by, "artist_name")
         .agg(_times(window).alias("number_plays")))
    order = [F.desc("number_plays"), F.asc_nulls_last("artist_name")]
    return _select(top_k(g, order, k, by), by, "artist_name", "number_plays")


def _with_album(window: DataFrame, albums: DataFrame, *cols: str) -> DataFrame:
    found = _found(window, "_album_found")
    if found is not None:
        return found
    return window.join(albums.select("album_id", *cols), "album_id", "inner")


def top_albums(window: DataFrame, albums: DataFrame, k: int | None = 10, by: Sequence[str] = ()) -> DataFrame:
    """Album names by number of plays (albums sharing a name merge)."""
    g = (_with_album(window, albums, "album_name").groupBy(*by, "album_name")
         .agg(_times(window).alias("number_plays")))
    order = [F.desc("number_plays"), F.asc_nulls_last("album_name")]
    return _select(top_k(g, order, k, by), by, "album_name", "number_plays")


def top_albums_with_art(window: DataFrame, albums: DataFrame, k: int | None = 3,
                        by: Sequence[str] = ()) -> DataFrame:
    """Albums by number of plays, kept apart by name, link and cover."""
    j = _found(window, "_album_found")
    if j is None:
        art = albums.select("album_id", "album_name", F.col("url").alias("album_url"),
                            F.col("image_url").alias("album_cover"))
        j = window.drop("url").join(art, "album_id", "inner")
    g = (j.groupBy(*by, "album_name", "album_url", "album_cover")
         .agg(_times(window).alias("number_plays")))
    order = [F.desc("number_plays"), F.asc_nulls_last("album_name"), F.asc_nulls_last("album_url"),
             F.asc_nulls_last("album_cover")]
    return _select(top_k(g, order, k, by), by, "album_name", "album_url", "album_cover", "number_plays")


def track_decades(plays: DataFrame, albums: DataFrame) -> DataFrame:
    """Plays joined to their album with the release year and decade label (a reusable view)."""
    j = plays.join(albums.select("album_id", "album_name", "release_date"), "album_id", "inner")
    year = release_year("release_date")
    return j.select(
        "album_id", "album_name", "release_date", "listener_id", "unique_id", "date_time_played",
        "song_name", year.alias("release_year"), decade_label(year).alias("decade"),
    )


def top_decades(window: DataFrame, albums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per release decade, most played first, every decade present."""
    j = _with_album(window, albums, "release_date")
    g = (j.groupBy(*by, decade_label(release_year("release_date")).alias("decade"))
         .agg(_times(window).alias("total_plays")))
    order = [F.desc("total_plays"), F.asc("decade")]
    return _select(top_k(g, order, None, by), by, "decade", "total_plays")


def _measure_order(measure: str, ascending: bool) -> list[Column]:
    first = F.asc_nulls_last(measure) if ascending else F.desc_nulls_first(measure)
    return [first, F.asc_nulls_last("song_name"), F.asc_nulls_last("artist_name")]


def _measured(window: DataFrame, artists: DataFrame, features: DataFrame, measure: str) -> DataFrame:
    j = _with_artist(window, artists)
    found = _found(j, "_features_found")
    if found is not None:
        return found
    return j.join(features.select("song_id", measure), "song_id", "inner")


def rank_by_measure(window: DataFrame, artists: DataFrame, features: DataFrame, measure: str,
                    k: int | None = 5, ascending: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (song name, artist name, measure) triples ranked by a stored audio measure."""
    triples = (_measured(window, artists, features, measure)
               .select(*by, "song_name", "artist_name", measure).distinct())
    ranked = top_k(triples, _measure_order(measure, ascending), k, by)
    return _select(ranked, by, "song_name", "artist_name", measure)


def top_danceable(window, artists, features, k=5, by=()):
    """The most danceable distinct triples."""
    return rank_by_measure(window, artists, features, "danceability", k, False, by)


def top_loudness(window, artists, features, k=5, ascending=True, by=()):
    """The loudness report: triples sorted ascending, so the quietest come first."""
    return rank_by_measure(window, artists, features, "loudness", k, ascending, by)


def top_valence(window, artists, features, k=10, by=()):
    """The highest-valence distinct triples."""
    return rank_by_measure(window, artists, features, "valence", k, False, by)


def top_danceable_with_art(window: DataFrame, artists: DataFrame, features: DataFrame, albums: DataFrame,
                           k: int | None = 5, by: Sequence[str] = ()) -> DataFrame:
    """Most danceable triples, each with the link and cover of one album it was played from.

    The album is the least album_id (among the group's own plays) that has a
    row in albums. Only the k ranked triples are joined back to albums.
    """
    measure = "danceability"
    j = _measured(window, artists, features, measure)
    if "_album_found" in j.columns:
        j = j.withColumn("_known", F.when(F.col("_album_found"), F.col("album_id")))
    else:
        known = albums.select("album_id", F.col("album_id").alias("_known"))
        j = j.join(known, "album_id", "left")
    triples = j.groupBy(*by, "song_name", "artist_name", measure).agg(F.min("_known").alias("_album"))
    ranked = top_k(triples, _measure_order(measure, False), k, by)
    art = albums.select(F.col("album_id").alias("_album"), F.col("url").alias("album_url"),
                        F.col("image_url").alias("album_cover"))
    out = ranked.join(art, "_album", "left")
    return _select(out, by, "song_name", "artist_name", measure, "album_url", "album_cover")
