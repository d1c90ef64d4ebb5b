"""Listening sessions: plays of a listener with no long gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylab.functions.columns import minutes
from replaylab.operators.ranking import top_k

GAP_MINUTES = 30


def with_sessions(plays: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The distinct plays with ``started_at``, the time of the first play of their session.

    Plays are sorted within each day only, so a very active listener is shared among
    tasks. Days are then linked where the gap between them is short: the first session
    of such a day goes on from the last one of the day before, which may itself have
    come from an earlier day.
    """
    gap = F.expr(f"INTERVAL '{gap_minutes}' MINUTE")
    at = F.col("date_time_played")
    day = Window.partitionBy("listener_id", "day").orderBy("date_time_played")
    fresh = F.coalesce(at > F.lag(at).over(day) + gap, F.lit(True))
    cut = plays.distinct().withColumn("day", F.to_date(at)).withColumn("opens", F.when(fresh, at))
    local = cut.withColumn("started_at", F.last("opens", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")

    days = local.groupBy("listener_id", "day").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.max("started_at").alias("last_start"))
    by_day = Window.partitionBy("listener_id").orderBy("day")
    linked = days.withColumn("linked", F.coalesce(F.col("first") <= F.lag("last").over(by_day) + gap, F.lit(False)))
    # Where the last session of a day began, unless it fills the day and goes on from the one before.
    began = F.when((F.col("last_start") > F.col("first")) | ~F.col("linked"), F.col("last_start"))
    carried = F.last(began, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    carried = linked.withColumn("carried", carried).where("linked").select("listener_id", F.col("first").alias("started_at"), "carried")
    return (local.join(carried, ["listener_id", "started_at"], "left")
            .withColumn("started_at", F.coalesce("carried", "started_at")).drop("carried", "day"))


def listening_sessions(plays: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: start, end, whole seconds between them, plays, distinct songs and minutes played."""
    grouped = with_sessions(plays, gap_minutes).groupBy("listener_id", "started_at").agg(
        F.max("date_time_played").alias("ended_at"), F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song_id").alias("songs"), minutes(F.sum("duration_ms")).alias("minutes"))
    return grouped.select("listener_id", "started_at", "ended_at", F.timestamp_diff("SECOND", "started_at", "ended_at").alias("length_seconds"),
                          "plays", "songs", "minutes")


def songs_played_next(plays: DataFrame, k: int = 10, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """For every song, the ``k`` other songs most often played right after it in a session.

    ``share`` is taken of all plays of another song that follow it.
    """
    session = Window.partitionBy("listener_id", "started_at").orderBy("date_time_played", "song_id")
    pairs = (with_sessions(plays, gap_minutes).select("song_id", F.lead("song_id").over(session).alias("next_song_id"))
             .where("next_song_id <> song_id").groupBy("song_id", "next_song_id").agg(F.count(F.lit(1)).alias("times")))
    total = pairs.groupBy("song_id").agg(F.sum("times").alias("all_times"))
    best = top_k(pairs, [F.desc("times"), F.asc("next_song_id")], k, ["song_id"])
    return best.join(total, "song_id").select("song_id", "rank", "next_song_id", "times", (F.col("times") / F.col("all_times")).alias("share"))
