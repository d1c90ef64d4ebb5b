"""Reference SQL (DuckDB) for the jobs on changing names."""

from __future__ import annotations

from replaylab.plans.ingest_sql import NEW_PLAYS

ALL_POLLS = "(SELECT * FROM polls UNION ALL SELECT * FROM later_polls)"

SEEN_CTE = f"""
it AS (SELECT poll_id, fetched_at, generate_subscripts(items, 1) AS pos, unnest(items) AS item FROM {ALL_POLLS}),
seen AS (SELECT 'album' AS dimension, item.track.album.id AS id, item.track.album.name AS name, item.track.album.external_urls.site AS url,
                CAST(fetched_at AS TIMESTAMP) AS fetched_at, poll_id, pos
         FROM it WHERE item.track.id IS NOT NULL AND item.track.album.id IS NOT NULL
         UNION ALL
         SELECT 'artist', item.track.artists[1].id, item.track.artists[1].name, item.track.artists[1].external_urls.site,
                CAST(fetched_at AS TIMESTAMP), poll_id, pos
         FROM it WHERE item.track.id IS NOT NULL AND item.track.artists[1].id IS NOT NULL),
stored AS (SELECT 'album' AS dimension, album_id AS id, album_name AS name, url FROM albums
           UNION ALL SELECT 'artist', artist_id, artist_name, url FROM artists)"""

STALE_DIMENSION_NAMES = "WITH" + SEEN_CTE + """,
latest AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY fetched_at DESC, poll_id DESC, pos) = 1)
SELECT dimension, id, s.name AS stored_name, l.name AS polled_name, s.url AS stored_url, l.url AS polled_url
FROM stored s JOIN latest l USING (dimension, id) WHERE s.name IS DISTINCT FROM l.name OR s.url IS DISTINCT FROM l.url"""

HISTORY_CTE = SEEN_CTE + """,
series AS (SELECT dimension, id, name, url, NULL AS since FROM stored UNION ALL
           (SELECT dimension, id, name, url, fetched_at FROM seen
            QUALIFY row_number() OVER (PARTITION BY dimension, id, fetched_at ORDER BY poll_id DESC, pos) = 1)),
marked AS (SELECT *, row_number() OVER w AS n, name IS DISTINCT FROM lag(name) OVER w OR url IS DISTINCT FROM lag(url) OVER w AS changed
           FROM series WINDOW w AS (PARTITION BY dimension, id ORDER BY since NULLS FIRST)),
history AS (SELECT dimension, id, name, url, CASE WHEN n > 1 THEN since END AS valid_from,
                   lead(since) OVER (PARTITION BY dimension, id ORDER BY since NULLS FIRST) AS valid_to
            FROM marked WHERE n = 1 OR changed)"""

DIMENSION_NAME_HISTORY = "WITH" + HISTORY_CTE + "\nSELECT * FROM history"

_NAME_THEN = """(SELECT max_by(struct_pack(n := name), coalesce(valid_from, TIMESTAMP '0001-01-01')) FROM history
  WHERE dimension = '{0}' AND id = p.{0}_id
    AND (valid_from IS NULL OR timezone('America/New_York', timezone('UTC', valid_from)) <= p.date_time_played)).n AS {0}_name"""

PLAYS_WITH_NAMES_THEN = f"""WITH{HISTORY_CTE},
p AS (SELECT listener_id, unique_id, date_time_played, album_id, artist_id FROM (SELECT DISTINCT * FROM plays) UNION ALL
      SELECT listener_id, unique_id, date_time_played, album_id, artist_id
      FROM ({NEW_PLAYS.replace("FROM polls", f"FROM {ALL_POLLS}")}) WHERE date_time_played IS NOT NULL)
SELECT listener_id, unique_id, date_time_played, album_id, {_NAME_THEN.format("album")}, artist_id, {_NAME_THEN.format("artist")} FROM p"""
