"""Reference SQL (DuckDB dialect) for the warehouse checks and extracts."""

from __future__ import annotations

WAREHOUSE_KEY_VIOLATIONS = """
SELECT 'plays' AS table_name, 'null_key' AS violation, NULL::VARCHAR AS key_value, count(*) AS n FROM plays
  WHERE listener_id IS NULL OR unique_id IS NULL OR song_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'plays', 'duplicate', CAST(listener_id AS VARCHAR) || '|' || unique_id, count(*) FROM plays
  WHERE listener_id IS NOT NULL AND unique_id IS NOT NULL GROUP BY listener_id, unique_id HAVING count(*) >= 2
UNION ALL SELECT 'albums', 'null_key', NULL, count(*) FROM albums WHERE album_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'albums', 'duplicate', album_id, count(*) FROM albums WHERE album_id IS NOT NULL
  GROUP BY album_id HAVING count(*) >= 2
UNION ALL SELECT 'artists', 'null_key', NULL, count(*) FROM artists WHERE artist_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'artists', 'duplicate', artist_id, count(*) FROM artists WHERE artist_id IS NOT NULL
  GROUP BY artist_id HAVING count(*) >= 2
UNION ALL SELECT 'audio_features', 'null_key', NULL, count(*) FROM audio_features WHERE song_id IS NULL
  HAVING count(*) > 0
UNION ALL SELECT 'audio_features', 'duplicate', song_id, count(*) FROM audio_features WHERE song_id IS NOT NULL
  GROUP BY song_id HAVING count(*) >= 2"""

ORPHAN_PLAY_REFERENCES = """
WITH dp AS (SELECT DISTINCT * FROM plays)
SELECT 'album' AS reference,
       count(*) FILTER (WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums)) AS missing_rows,
       count(*) FILTER (WHERE album_id IS NULL) AS null_rows,
       count(DISTINCT album_id) FILTER (WHERE album_id NOT IN (SELECT album_id FROM albums)) AS missing_ids
FROM dp
UNION ALL
SELECT 'artist',
       count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)),
       count(*) FILTER (WHERE artist_id IS NULL),
       count(DISTINCT artist_id) FILTER (WHERE artist_id NOT IN (SELECT artist_id FROM artists))
FROM dp
UNION ALL
SELECT 'audio',
       count(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM audio_features)),
       count(*) FILTER (WHERE song_id IS NULL),
       count(DISTINCT song_id) FILTER (WHERE song_id NOT IN (SELECT song_id FROM audio_features))
FROM dp"""

LAST_N_PLAYS = """
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY date_time_played DESC NULLS LAST,
       unique_id ASC NULLS LAST, song_id ASC NULLS LAST, song_name ASC NULLS LAST, duration_ms ASC NULLS LAST,
       url ASC NULLS LAST, album_id ASC NULLS LAST, artist_id ASC NULLS LAST,
       date_time_inserted ASC NULLS LAST, play_date ASC NULLS LAST) - 1 AS INTEGER) AS pos,
       unique_id, song_id, song_name, date_time_played
FROM (SELECT DISTINCT * FROM plays)
QUALIFY pos < 50"""

_PF = ("f.acousticness, f.danceability, f.energy, f.liveness, f.loudness, f.tempo, f.valence, f.speechiness")

PLAY_FEATURES = """
SELECT p.listener_id, p.unique_id, p.song_name, """ + _PF + """
FROM (SELECT DISTINCT * FROM plays) p JOIN audio_features f ON p.song_id = f.song_id"""

EXPORT_PLAY_FEATURES_CSV = """
SELECT p.song_name, """ + _PF + """
FROM (SELECT DISTINCT * FROM plays) p JOIN audio_features f ON p.song_id = f.song_id"""

EXPORT_RECENT_AUDIO_CSV = """
WITH latest AS (SELECT * FROM polls QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY poll_id DESC) = 1),
items AS (SELECT listener_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS idx, unnest(items) AS item
          FROM latest),
fr AS (SELECT song_id, response[1] AS r FROM (SELECT DISTINCT * FROM audio_responses) WHERE response[1] IS NOT NULL),
lookup AS (SELECT song_id, r.* FROM fr QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY
           r.acousticness ASC NULLS FIRST, r.danceability ASC NULLS FIRST, r.energy ASC NULLS FIRST,
           r.liveness ASC NULLS FIRST, r.loudness ASC NULLS FIRST, r.tempo ASC NULLS FIRST,
           r.valence ASC NULLS FIRST, r.speechiness ASC NULLS FIRST, r.instrumentalness ASC NULLS FIRST) = 1)
SELECT i.listener_id, i.idx, l.song_id, l.acousticness, l.danceability, l.energy, l.liveness, l.loudness,
       l.tempo, l.valence
FROM items i JOIN lookup l ON i.item.track.id = l.song_id
WHERE i.idx < 20"""
