"""Upkeep of polling and of the stored plays: gaps between polls, missing measures, repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylab.functions.columns import PLAY_TIME_ZONE, localize_played_at, play_unique_id
from replaylab.operators.polls import distinct_polls, play_times
from replaylab.sources.schemas import PLAYS, WAREHOUSE_KEYS

# The endpoint returns at most this many of a listener's latest plays.
POLL_LIMIT = 50


def poll_coverage(polls: DataFrame, tz: str = PLAY_TIME_ZONE, limit: int = POLL_LIMIT) -> DataFrame:
    """Per poll, how many of its plays are new and how many the listener's previous poll held.

    ``may_miss_plays`` marks a full poll that shares nothing with the one before:
    plays between the two may never have been returned. The previous poll is
    looked up within the day first and then among the last polls of earlier
    days, so a listener with very many polls is not sorted in one task.
    """
    narrow = distinct_polls(polls.select(
        "listener_id", "poll_id", "fetched_at",
        F.col("items.played_at").alias("played_at"), F.col("items.track.id").alias("song_id")))
    keys = F.transform(F.arrays_zip("played_at", "song_id"),
                       lambda i: play_unique_id(i["song_id"], localize_played_at(i["played_at"], tz)))
    own = narrow.select("listener_id", "poll_id", "fetched_at", F.to_date("fetched_at").alias("day"),
                        F.coalesce(F.size("played_at"), F.lit(0)).alias("n_items"),
                        F.array_distinct(F.array_compact(keys)).alias("keys"))
    content = F.struct("poll_id", "keys")
    in_day = Window.partitionBy("listener_id", "day").orderBy("fetched_at", "poll_id")
    last_of_day = own.groupBy("listener_id", "day").agg(
        F.max_by(content, F.struct("fetched_at", "poll_id")).alias("last"))
    days = Window.partitionBy("listener_id").orderBy("day")
    earlier = last_of_day.select("listener_id", "day", F.lag("last").over(days).alias("earlier"))
    linked = (own.withColumn("same_day", F.lag(content).over(in_day)).join(earlier, ["listener_id", "day"])
              .withColumn("previous", F.coalesce("same_day", "earlier")))
    before = F.coalesce(F.col("previous.keys"), F.array().cast("array<string>"))
    shared = F.size(F.array_intersect("keys", before))
    return linked.select(
        "listener_id", "poll_id", "fetched_at", F.col("previous.poll_id").alias("previous_poll_id"),
        F.size(F.array_except("keys", before)).cast("long").alias("new_plays"),
        shared.cast("long").alias("shared_plays"),
        (F.col("previous").isNotNull() & (F.col("n_items") >= limit) & (shared == 0)).alias("may_miss_plays"))


def audio_request_backlog(plays: DataFrame, polls: DataFrame, features: DataFrame, responses: DataFrame,
                          tz: str = PLAY_TIME_ZONE) -> DataFrame:
    """Played songs without any audio measures yet, with their number of distinct plays.

    Stored and polled plays count together, each (listener_id, unique_id) once.
    Songs answered only by empty responses are still listed.
    """
    keys = ["song_id", "listener_id", "unique_id"]
    played = plays.select(*keys).unionByName(play_times(polls, tz).where("unique_id IS NOT NULL").select(*keys))
    answered = responses.where(F.get("response", F.lit(0)).isNotNull()).select("song_id")
    measured = features.select("song_id").unionByName(answered).distinct()
    # Songs with measures drop out before the plays are made distinct.
    return (played.where("song_id IS NOT NULL").join(measured, "song_id", "left_anti").distinct()
            .groupBy("song_id").agg(F.count(F.lit(1)).alias("plays")))


def first_inserted(rows: DataFrame, row_id: str) -> DataFrame:
    """Per play key, the row inserted first; ties go to the least other columns, then to ``row_id``.

    NULLs come last everywhere. ``min`` of a struct folds copies before the shuffle.
    """
    key = list(WAREHOUSE_KEYS["plays"])
    others = [c for c in PLAYS.names if c not in (*key, "date_time_inserted")]
    order = [f for c in ("date_time_inserted", *others) for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = rows.groupBy(*key).agg(F.min(F.struct(*order, row_id)).alias("best"))
    return best.select(*[F.col(c) if c in key else F.col(f"best.{c}") for c in PLAYS.names], f"best.{row_id}")
