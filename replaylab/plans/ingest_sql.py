"""Reference SQL (DuckDB dialect) for the poll flattening and load jobs.

Templates read the landed and stored tables registered as views under their
names. Measures are rounded from their shortest decimal text (as landed),
half away from zero. A song with disagreeing responses is measured by its least response
(fields compared in table order, NULL first), as the Spark lookup does.
"""

from __future__ import annotations

MEASURES = ("acousticness", "danceability", "energy", "liveness", "loudness", "tempo", "valence",
            "speechiness", "instrumentalness")

_MEASURE_LIST = ", ".join(MEASURES)
_ORDER_MEASURES = ", ".join(f"{m} ASC NULLS FIRST" for m in MEASURES)
_CONFORMED = ", ".join(
    f"CAST(CAST({m} AS VARCHAR) AS DECIMAL({p},{s})) AS {m}" for m, (p, s) in zip(
        MEASURES, [(5, 4), (5, 3), (5, 3), (5, 3), (5, 2), (5, 2), (5, 3), (6, 5), (6, 5)]))

# Distinct polls, one row per element with its 0-based position.
ITEMS_CTE = """
dp AS (SELECT * FROM polls QUALIFY row_number() OVER (PARTITION BY poll_id) = 1),
items AS (SELECT listener_id, poll_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
                 unnest(items) AS item FROM dp)"""

LOCAL_TIME = ("timezone('America/New_York', timezone('UTC', CAST(replace(item.played_at, 'Z', '') AS TIMESTAMP)))")

FACTS_CTE = ITEMS_CTE + """,
facts AS (
  SELECT listener_id, poll_id, pos, item.track.id AS song_id, item.track.name AS song_name,
         item.track.duration_ms AS duration_ms, item.track.external_urls.site AS url,
         """ + LOCAL_TIME + """ AS date_time_played,
         item.track.album.id AS album_id, item.track.album.artists[1].id AS artist_id
  FROM items WHERE item.track.id IS NOT NULL),
keyed AS (
  SELECT *, song_id || '-' || CAST(epoch_ms(date_time_played) // 1000 AS VARCHAR) AS unique_id FROM facts)"""

POLL_ITEMS = "WITH" + ITEMS_CTE + """
SELECT listener_id, poll_id, pos, item.played_at AS played_at, item.track.id AS song_id,
       item.track.name AS song_name, item.track.duration_ms AS duration_ms, item.track.album.id AS album_id
FROM items"""

POLL_PLAYS = "WITH" + FACTS_CTE + """
SELECT listener_id, poll_id, pos, unique_id, song_id, song_name, duration_ms, url, date_time_played,
       album_id, artist_id
FROM keyed"""

POLL_ALBUMS = "WITH" + ITEMS_CTE + """
SELECT item.track.album.id AS album_id, item.track.album.name AS album_name,
       item.track.album.release_date AS release_date, item.track.album.external_urls.site AS url,
       item.track.album.images[2].url AS image_url
FROM items WHERE item.track.id IS NOT NULL AND item.track.album.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item.track.album.id ORDER BY poll_id, pos) = 1"""

POLL_ARTISTS = "WITH" + ITEMS_CTE + """
SELECT item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name,
       item.track.artists[1].external_urls.site AS url
FROM items WHERE item.track.id IS NOT NULL AND item.track.artists[1].id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item.track.artists[1].id ORDER BY poll_id, pos) = 1"""

FEATURE_ROWS_CTE = """
fr AS (SELECT song_id, """ + ", ".join(f"response[1].{m} AS {m}" for m in MEASURES) + """
       FROM (SELECT DISTINCT * FROM audio_responses) WHERE response[1] IS NOT NULL),
lookup AS (SELECT * FROM fr
           QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY """ + _ORDER_MEASURES + """) = 1)"""

AUDIO_FEATURE_ROWS = "WITH" + FEATURE_ROWS_CTE + "\nSELECT * FROM fr"

CONFORMED_AUDIO_FEATURES = "WITH" + FEATURE_ROWS_CTE + "\nSELECT DISTINCT song_id, " + _CONFORMED + " FROM fr"

ENRICHED_POLL_ITEMS = "WITH" + ITEMS_CTE + "," + FEATURE_ROWS_CTE + """
SELECT i.listener_id, i.poll_id, i.pos, i.item.track.id AS song_id, """ + ", ".join(f"l.{m}" for m in MEASURES) + """
FROM items i JOIN lookup l ON i.item.track.id = l.song_id"""

UNREPEATED_POLL_SONGS = "WITH" + ITEMS_CTE + "," + FEATURE_ROWS_CTE + """,
once AS (SELECT * FROM items WHERE item.track.id IS NOT NULL
         QUALIFY count(*) OVER (PARTITION BY poll_id, item.track.id) = 1)
SELECT i.listener_id, i.poll_id, i.pos, i.item.track.id AS song_id, """ + ", ".join(f"l.{m}" for m in MEASURES) + """
FROM once i JOIN lookup l ON i.item.track.id = l.song_id"""

FIRST_PLAYS_CTE = FACTS_CTE + """,
firsts AS (SELECT listener_id, unique_id, song_id, song_name, duration_ms, url, date_time_played,
                  album_id, artist_id, CAST(date_time_played AS DATE) AS play_date
           FROM keyed QUALIFY row_number() OVER (PARTITION BY listener_id, unique_id ORDER BY poll_id, pos) = 1),
new_plays AS (SELECT * FROM firsts f
              WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.listener_id = f.listener_id
                                AND p.unique_id = f.unique_id))"""

NEW_PLAYS = "WITH" + FIRST_PLAYS_CTE + "\nSELECT * FROM new_plays"

NEW_ALBUMS = "WITH pa AS (" + POLL_ALBUMS + """)
SELECT * FROM pa WHERE NOT EXISTS (SELECT 1 FROM albums a WHERE a.album_id = pa.album_id)"""

NEW_ARTISTS = "WITH pa AS (" + POLL_ARTISTS + """)
SELECT * FROM pa WHERE NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = pa.artist_id)"""

NEW_AUDIO_CTE = ITEMS_CTE + "," + FEATURE_ROWS_CTE + """,
once AS (SELECT DISTINCT item.track.id AS song_id FROM items WHERE item.track.id IS NOT NULL
         GROUP BY poll_id, item.track.id HAVING count(*) = 1),
new_audio AS (SELECT l.song_id, """ + _CONFORMED + """ FROM once o JOIN lookup l ON o.song_id = l.song_id
              WHERE NOT EXISTS (SELECT 1 FROM audio_features f WHERE f.song_id = o.song_id))"""

LOAD_AUDIO_FEATURES_BATCH = "WITH" + NEW_AUDIO_CTE + "\nSELECT * FROM new_audio"

INGEST_POLLS_BATCH = "WITH" + FIRST_PLAYS_CTE + "," + NEW_AUDIO_CTE.replace("\ndp AS", "\ndp2 AS").replace(
    "FROM dp)", "FROM dp2)").replace("items AS (", "items2 AS (").replace("FROM items ", "FROM items2 ") + """
SELECT 'plays' AS "table", count(*) AS rows_added FROM new_plays
UNION ALL SELECT 'albums', count(*) FROM (""" + NEW_ALBUMS + """)
UNION ALL SELECT 'artists', count(*) FROM (""" + NEW_ARTISTS + """)
UNION ALL SELECT 'audio_features', count(*) FROM new_audio"""

INGEST_POLLS_STREAM = INGEST_POLLS_BATCH

DAILY_LISTENING_STREAM = "WITH" + FACTS_CTE + """,
firsts AS (SELECT listener_id, duration_ms, CAST(date_time_played AS DATE) AS play_date FROM keyed
           QUALIFY row_number() OVER (PARTITION BY listener_id, unique_id ORDER BY poll_id, pos) = 1)
SELECT listener_id, play_date, count(*) AS plays,
       CAST(CAST(sign(sum(duration_ms)) * ((abs(sum(duration_ms)) + 300) // 600) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS minutes
FROM firsts GROUP BY listener_id, play_date"""
