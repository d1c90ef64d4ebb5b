"""Reference SQL (DuckDB dialect) for the catalogue and feature jobs."""

from __future__ import annotations

SINGLE = r"'([^']*)'"
DOUBLE = r'"([^"]*)"'

_SINGLE_SQL = SINGLE.replace("'", "''")
_DOUBLE_SQL = DOUBLE

PARSED_CTE = f"""
pgl AS (SELECT artists, list_transform(regexp_extract_all(genres, '{_SINGLE_SQL}', 1), lambda g: replace(g, ' ', '_')) AS genres
        FROM artist_genres),
cat AS (SELECT *, CASE WHEN len(regexp_extract_all(coalesce(artists, ''), '{_SINGLE_SQL}', 1)) = 0
                       THEN regexp_extract_all(coalesce(artists, ''), '{_DOUBLE_SQL}', 1)
                       ELSE regexp_extract_all(coalesce(artists, ''), '{_SINGLE_SQL}', 1) END AS artists_upd
        FROM track_catalog),
cta AS (SELECT id, unnest(CASE WHEN len(artists_upd) = 0 THEN [NULL::VARCHAR] ELSE artists_upd END) AS artist FROM cat),
tag AS (SELECT cta.id, cta.artist, pgl.genres FROM cta JOIN pgl ON cta.artist = pgl.artists),
tg AS (SELECT id, list_sort(list_distinct(flatten(list(genres)))) AS genres FROM tag GROUP BY id),
cwg AS (SELECT c.id, c.name, c.artists, c.release_date, c.popularity, split_part(c.release_date, '-', 1) AS year,
               coalesce(tg.genres, []::VARCHAR[]) AS genres
        FROM track_catalog c LEFT JOIN tg ON c.id = tg.id)"""

PARSED_GENRE_LISTS = "WITH" + PARSED_CTE + "\nSELECT * FROM pgl"
PARSED_ARTIST_LISTS = "WITH" + PARSED_CTE + "\nSELECT id, name, artists_upd FROM cat"
CATALOG_TRACK_ARTISTS = "WITH" + PARSED_CTE + "\nSELECT * FROM cta"
TRACK_ARTIST_GENRES = "WITH" + PARSED_CTE + "\nSELECT * FROM tag"
TRACK_GENRES = "WITH" + PARSED_CTE + "\nSELECT * FROM tg"
CATALOG_WITH_GENRES = "WITH" + PARSED_CTE + "\nSELECT * FROM cwg"

UNPARSED_ARTIST_ROWS = f"""
SELECT CAST(row_number() OVER (ORDER BY id, name NULLS LAST, artists NULLS LAST) AS INTEGER) AS pos, id, name, artists
FROM track_catalog
WHERE len(regexp_extract_all(coalesce(artists, ''), '{_SINGLE_SQL}', 1)) = 0
QUALIFY pos <= 5"""

SORTED_CATALOG = "WITH" + PARSED_CTE + """
SELECT row_number() OVER (ORDER BY artists_song DESC NULLS LAST, release_date DESC NULLS LAST, id) AS pos,
       id, name, artists_song, release_date
FROM (SELECT id, name, release_date, artists_upd[1] || name AS artists_song FROM cat)"""

POPULARITY_SUMMARY = """
SELECT count(popularity) AS n, avg(popularity::DOUBLE) AS mean, stddev_samp(popularity::DOUBLE) AS std,
       min(popularity)::DOUBLE AS min,
       quantile_cont(popularity::DOUBLE, 0.25) AS p25, quantile_cont(popularity::DOUBLE, 0.5) AS p50,
       quantile_cont(popularity::DOUBLE, 0.75) AS p75, max(popularity)::DOUBLE AS max
FROM track_catalog"""

LOOKUP_CATALOG_TRACK = "SELECT * FROM track_catalog WHERE name = (SELECT min(name) FROM track_catalog)"

# Every row of catalog_with_genres is one document (copies included).
GENRE_TFIDF = "WITH" + PARSED_CTE + r""",
docs AS (SELECT row_number() OVER () AS doc, id, genres FROM cwg),
toks AS (SELECT doc, id, unnest(regexp_extract_all(lower(array_to_string(genres, ' ')), '[\p{L}\p{N}_]{2,}', 0)) AS token
         FROM docs),
tf AS (SELECT doc, id, token, count(*) AS tf FROM toks GROUP BY doc, id, token),
df AS (SELECT token, count(DISTINCT doc) AS df FROM tf GROUP BY token),
w AS (SELECT tf.doc, tf.id, tf.token,
             tf.tf * (ln((1 + (SELECT count(*) FROM docs)) / (1 + df.df)) + 1) AS w
      FROM tf JOIN df ON tf.token = df.token)
SELECT id, 'genre|' || token AS feature, any_value(value) AS value
FROM (SELECT id, token, w / sqrt(sum(w * w) OVER (PARTITION BY doc)) AS value FROM w)
GROUP BY id, token"""

RELEASE_YEAR_ONE_HOT = "WITH" + PARSED_CTE + """
SELECT DISTINCT id, 'year|' || year AS feature, 0.5::DOUBLE AS value FROM cwg WHERE year IS NOT NULL"""

_MEASURES = ("acousticness", "danceability", "energy", "liveness", "loudness", "tempo", "valence",
             "speechiness", "instrumentalness")

SCALED_AUDIO_MEASURES = """
WITH long AS (SELECT id, unnest([""" + ", ".join(f"'{m}'" for m in _MEASURES) + """]) AS feature,
                     unnest([""" + ", ".join(_MEASURES) + """]) AS x
              FROM track_catalog),
b AS (SELECT feature, min(x) FILTER (WHERE NOT isnan(x)) AS lo, max(x) FILTER (WHERE NOT isnan(x)) AS hi
      FROM long GROUP BY feature)
SELECT DISTINCT id, long.feature,
       CASE WHEN x IS NULL OR isnan(x) THEN NULL WHEN hi = lo THEN 0.0
            ELSE (x - lo) / (hi - lo) * 0.2 END AS value
FROM long JOIN b ON long.feature = b.feature"""

CATALOG_FEATURE_SET = ("SELECT * FROM (" + GENRE_TFIDF + ")\nUNION ALL SELECT * FROM (" + SCALED_AUDIO_MEASURES
                       + ")\nUNION ALL SELECT * FROM (" + RELEASE_YEAR_ONE_HOT + ")")

# Brute-force cosine over every pair of tracks sharing a feature (the reference for the blocked search).
SIMILAR_CATALOG_TRACKS = "WITH fs AS (" + CATALOG_FEATURE_SET + """),
v AS (SELECT id, feature, sum(value) AS value FROM fs WHERE value IS NOT NULL AND value <> 0 GROUP BY id, feature),
n AS (SELECT id, sqrt(sum(value * value)) AS norm FROM v GROUP BY id HAVING sqrt(sum(value * value)) > 0),
u AS (SELECT v.id, v.feature, v.value / n.norm AS value FROM v JOIN n ON v.id = n.id),
pairs AS (SELECT a.id, b.id AS other_id, sum(a.value * b.value) AS sim
          FROM u a JOIN u b ON a.feature = b.feature AND a.id <> b.id GROUP BY a.id, b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY round(sim * 1e9) DESC, other_id) AS INTEGER) AS rank,
       other_id, sim AS similarity
FROM pairs QUALIFY rank <= 10"""
