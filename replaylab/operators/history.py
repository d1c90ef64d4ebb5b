"""Backfills of weekly reports over a series of past report dates, in one job.

Report dates are ``last, last - 7, ...`` down to ``first``. Each window spans
eight dates, so a play belongs to one report date, or to two when it falls on
the date where consecutive windows overlap. Plays are tagged with their
report dates (at most two rows per play) and then grouped by
``(listener_id, as_of)`` - one pass over the history instead of one query per
week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.operators import reports as R


def tag_report_dates(plays: DataFrame, first: dt.date, last: dt.date, days: int = 7,
                     step: int = 7) -> DataFrame:
    """Distinct plays with an ``as_of`` column per report window that holds them."""
    lo = first - dt.timedelta(days=days)
    scoped = plays.where((F.col("play_date") >= F.lit(lo)) & (F.col("play_date") <= F.lit(last))).distinct()
    offset = F.datediff(F.lit(last), F.col("play_date"))
    j = F.floor(offset / step).cast("int")
    tagged = scoped.withColumn("_j", F.explode(F.array(j, j - 1)))
    as_of = F.date_sub(F.lit(last), F.col("_j") * step)
    tagged = tagged.withColumn("as_of", as_of)
    start_ts = F.to_timestamp_ntz(F.date_sub(F.col("as_of"), days).cast("string"))
    end_ts = F.to_timestamp_ntz(F.date_add(F.col("as_of"), 1).cast("string"))
    inside = ((F.col("_j") >= 0) & (F.col("as_of") >= F.lit(first))
              & (F.col("date_time_played") > start_ts) & (F.col("date_time_played") < end_ts))
    return tagged.where(inside).drop("_j")


def weekly_hours_history(plays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    tagged = tag_report_dates(plays, first, last)
    return R.hours_listened(tagged, ("listener_id", "as_of")).select(
        "listener_id", "as_of", "total_time_listened_hrs")


def weekly_album_art_history(plays: DataFrame, albums: DataFrame, first: dt.date, last: dt.date, k: int = 4) -> DataFrame:
    """Each listener's top albums with link and cover, for every report date."""
    tagged = tag_report_dates(plays, first, last)
    return R.top_albums_with_art(tagged, albums, k, ("listener_id", "as_of"))


def weekly_top_songs_history(plays: DataFrame, first: dt.date, last: dt.date, k: int = 5,
                             by: Sequence[str] = ("listener_id",)) -> DataFrame:
    tagged = tag_report_dates(plays, first, last)
    return R.top_songs_by_minutes(tagged, k, (*by, "as_of")).select(
        *by, "as_of", "rank", "song_name", "min_duration")
