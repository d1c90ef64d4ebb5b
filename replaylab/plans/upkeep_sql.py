"""Reference SQL (DuckDB) for the upkeep and trend jobs."""

from __future__ import annotations

from replaylab.operators.warehouse_quality import PLAY_FEATURE_MEASURES
from replaylab.plans.catalog_sql import TRACK_GENRES
from replaylab.plans.ingest_sql import POLL_PLAYS
from replaylab.plans.weekly_sql import PLAYS_IN_WINDOW, TRACK_DECADES
from replaylab.sources.schemas import PLAYS

DECADE_TREND = f"""
SELECT CAST(date_trunc('month', date_time_played) AS DATE) AS month, decade, count(*) AS total_plays
FROM ({TRACK_DECADES}) GROUP BY ALL"""

AUDIO_REQUEST_BACKLOG = f"""
WITH played AS (SELECT song_id, listener_id, unique_id FROM plays UNION
                SELECT song_id, listener_id, unique_id FROM ({POLL_PLAYS}) WHERE unique_id IS NOT NULL),
measured AS (SELECT song_id FROM audio_features UNION SELECT song_id FROM audio_responses WHERE response[1] IS NOT NULL)
SELECT song_id, count(*) AS plays FROM played ANTI JOIN measured USING (song_id) GROUP BY song_id"""

POLL_COVERAGE = f"""
WITH one AS (SELECT poll_id, any_value(listener_id) AS listener_id, any_value(fetched_at) AS fetched_at,
                    any_value(len(items)) AS n FROM polls GROUP BY poll_id),
linked AS (SELECT *, lag(poll_id) OVER (PARTITION BY listener_id ORDER BY fetched_at, poll_id) AS previous FROM one),
keys AS (SELECT DISTINCT poll_id, unique_id FROM ({POLL_PLAYS}) WHERE unique_id IS NOT NULL),
counted AS (SELECT l.poll_id, count(k.unique_id) AS held, count(b.unique_id) AS shared FROM linked l
            LEFT JOIN keys k ON k.poll_id = l.poll_id
            LEFT JOIN keys b ON b.poll_id = l.previous AND b.unique_id = k.unique_id GROUP BY l.poll_id)
SELECT listener_id, poll_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, previous, held - shared, shared,
       previous IS NOT NULL AND n >= 50 AND shared = 0
FROM linked JOIN counted USING (poll_id)"""

REPAIRED_PLAYS = f"""
SELECT {", ".join(PLAYS.names)} FROM plays
QUALIFY row_number() OVER (PARTITION BY listener_id, unique_id ORDER BY date_time_inserted NULLS LAST, {
    ", ".join(f"{c} NULLS LAST" for c in PLAYS.names)}) = 1"""

LISTENER_AUDIO_TREND = f"""
SELECT listener_id, CAST(date_trunc('week', date_time_played) AS DATE) AS week_start, count(*) AS plays,
       {", ".join(f"avg(CAST(f.{m} AS DOUBLE)) AS {m}" for m in PLAY_FEATURE_MEASURES)}
FROM (SELECT DISTINCT * FROM plays) p JOIN audio_features f ON p.song_id = f.song_id GROUP BY ALL"""

# Template: fill in the report date with weekly_sql.render.
LISTENER_GENRE_PROFILE = f"""
WITH week AS ({PLAYS_IN_WINDOW}),
links AS (SELECT DISTINCT song_id, catalog_id FROM song_links),
genres AS ({TRACK_GENRES.replace("{", "{{").replace("}", "}}")}),
tagged AS (SELECT w.listener_id, unnest(CASE WHEN len(g.genres) > 0 THEN g.genres ELSE [NULL] END) AS genre
           FROM week w LEFT JOIN links l ON l.song_id = w.song_id LEFT JOIN genres g ON g.id = l.catalog_id),
totals AS (SELECT listener_id, count(*) AS total FROM week GROUP BY listener_id)
SELECT listener_id, genre, count(*) AS plays, count(*) / any_value(total) AS share
FROM tagged JOIN totals USING (listener_id) GROUP BY listener_id, genre"""
