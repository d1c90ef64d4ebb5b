"""Reference SQL (DuckDB) for the jobs on listening habits."""

from __future__ import annotations

from replaylab.plans.ingest_sql import NEW_PLAYS
from replaylab.plans.weekly_sql import MINUTES_EXPR

DAILY_PLAY_TOTALS = f"""
WITH p AS (SELECT listener_id, date_time_played, song_id, song_name, album_id, artist_id, duration_ms FROM (SELECT DISTINCT * FROM plays)
           UNION ALL SELECT listener_id, date_time_played, song_id, song_name, album_id, artist_id, duration_ms
           FROM ({NEW_PLAYS}) WHERE date_time_played IS NOT NULL)
SELECT listener_id, CAST(date_time_played AS DATE) AS play_date, date_time_played = date_trunc('day', date_time_played) AS at_midnight,
       song_id, song_name, album_id, artist_id, count(*) AS plays, CAST(sum(duration_ms) AS BIGINT) AS duration_ms
FROM p GROUP BY ALL"""

SESSIONS_CTE = """
p AS (SELECT DISTINCT * FROM plays),
l AS (SELECT *, coalesce(date_time_played - lag(date_time_played) OVER (PARTITION BY listener_id ORDER BY date_time_played)
                         > INTERVAL {gap} MINUTE, true) AS opens FROM p),
s AS (SELECT *, max(CASE WHEN opens THEN date_time_played END) OVER (
        PARTITION BY listener_id ORDER BY date_time_played RANGE UNBOUNDED PRECEDING) AS started_at FROM l)"""

LISTENING_SESSIONS = "WITH" + SESSIONS_CTE.format(gap=30) + f"""
SELECT listener_id, started_at, max(date_time_played) AS ended_at, datediff('millisecond', started_at, max(date_time_played)) // 1000 AS length_seconds,
       count(*) AS plays, count(DISTINCT song_id) AS songs, {MINUTES_EXPR} AS minutes
FROM s GROUP BY listener_id, started_at"""

SONGS_PLAYED_NEXT = "WITH" + SESSIONS_CTE.format(gap=30) + """,
n AS (SELECT song_id, lead(song_id) OVER (PARTITION BY listener_id, started_at ORDER BY date_time_played, song_id) AS next_song_id FROM s),
c AS (SELECT song_id, next_song_id, count(*) AS times FROM n WHERE next_song_id <> song_id GROUP BY ALL)
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY times DESC, next_song_id) AS INTEGER) AS rank, next_song_id, times,
       times / sum(times) OVER (PARTITION BY song_id) AS share
FROM c QUALIFY rank <= 10"""
