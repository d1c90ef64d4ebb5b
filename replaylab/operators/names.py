"""Names and links of albums and artists over time.

Loads never update a stored album or artist, but polls keep showing them. Each polled
item is a sighting of its album and of its first track artist, with the name and
link they had then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.functions.columns import PLAY_TIME_ZONE
from replaylab.operators.polls import explode_items

ID = ["dimension", "id"]


def _value() -> Column:
    return F.struct("name", "url")


def sightings(polls: DataFrame) -> DataFrame:
    """dimension, id, name, url, fetched_at, poll_id and pos of every album and first track artist in the polls."""
    track = F.col("item.track")
    artist = F.get(track["artists"], 0)
    seen = F.array(*[F.struct(F.lit(kind).alias("dimension"), of["id"].alias("id"), of["name"].alias("name"), of["external_urls"]["site"].alias("url"))
                     for kind, of in (("album", track["album"]), ("artist", artist))])
    items = explode_items(polls).where(track["id"].isNotNull())
    return items.select(F.inline(seen), "fetched_at", "poll_id", "pos").where("id IS NOT NULL")


def stored_names(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """dimension, id, name and url of the stored albums and artists."""
    return (albums.select(F.lit("album").alias("dimension"), F.col("album_id").alias("id"), F.col("album_name").alias("name"), "url")
            .union(artists.select(F.lit("artist"), "artist_id", "artist_name", "url")))


def stale_names(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """Stored albums and artists whose latest sighting has another name or link."""
    latest = seen.groupBy(*ID).agg(F.max_by(_value(), F.struct("fetched_at", "poll_id", -F.col("pos"))).alias("polled"))
    changed = stored.join(latest, ID).where(~_value().eqNullSafe(F.col("polled")))
    return changed.select(*ID, F.col("name").alias("stored_name"), F.col("polled.name").alias("polled_name"),
                          F.col("url").alias("stored_url"), F.col("polled.url").alias("polled_url"))


def first_history(stored: DataFrame) -> DataFrame:
    """The history before any poll: stored names, valid from the beginning."""
    none = F.lit(None).cast("timestamp")
    return stored.select(*ID, "name", "url", none.alias("valid_from"), none.alias("valid_to"))


def _changes(rows: DataFrame, window: Column, at: str) -> DataFrame:
    """The rows whose name or link differs from those of the row before."""
    before = F.lag(_value()).over(window.orderBy(F.asc_nulls_first(at)))
    return rows.withColumn("before", before).where(~_value().eqNullSafe(F.col("before"))).drop("before")


def extend_history(history: DataFrame, seen: DataFrame) -> DataFrame:
    """``history`` with later sightings: one row per run of equal name and link, valid_from and valid_to.

    The first row of an id is valid from the beginning (NULL), its last one until
    further notice (NULL). Polls must be added in the order in which they were
    fetched. Sightings are first reduced to the changes of each day, so an album that
    everyone plays is never sorted in one task.
    """
    one = seen.groupBy(*ID, "fetched_at").agg(F.max_by(_value(), F.struct("poll_id", -F.col("pos"))).alias("value"))
    daily = _changes(one.select(*ID, "value.name", "value.url", F.col("fetched_at").alias("valid_from"), F.to_date("fetched_at").alias("day")),
                     Window.partitionBy(*ID, "day"), "valid_from").drop("day")
    whole = Window.partitionBy(*ID)
    runs = _changes(history.drop("valid_to").unionByName(daily), whole, "valid_from")
    ordered = whole.orderBy(F.asc_nulls_first("valid_from"))
    return (runs.withColumn("valid_to", F.lead("valid_from").over(ordered)).withColumn("nth", F.row_number().over(ordered))
            .withColumn("valid_from", F.when(F.col("nth") > 1, F.col("valid_from"))).drop("nth").select(*history.columns))


def names_then(plays: DataFrame, history: DataFrame, tz: str = PLAY_TIME_ZONE) -> DataFrame:
    """Every play with the album and artist name that was valid when it was played.

    The names of an id are gathered in order (as many as it was renamed), so each play
    meets one row, and finds in it the latest name not newer than itself on the
    wall clock of ``tz``.
    """
    utc = F.expr("timestampadd(MICROSECOND, unix_micros(valid_from), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    since = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    version = F.struct("valid_from", since.alias("since"), "name")
    named = history.groupBy(*ID).agg(F.sort_array(F.collect_list(version)).alias("versions"))
    for kind in ("album", "artist"):
        of = named.where(F.col("dimension") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("versions").alias(f"{kind}_versions"))
        then = F.filter(f"{kind}_versions", lambda v: v["since"].isNull() | (v["since"] <= F.col("date_time_played")))
        plays = plays.join(of, f"{kind}_id", "left").withColumn(f"{kind}_name", F.try_element_at(then, F.lit(-1))["name"])
    return plays.select("listener_id", "unique_id", "date_time_played", "album_id", "album_name", "artist_id", "artist_name")
