"""Reference SQL (DuckDB dialect) for the weekly reports, used to test the jobs.

Each constant is a template over the warehouse tables registered as views
under their names. ``render`` fills in the report date, ``k`` and whether
the report is per listener. Rounding is done in integer hundredths, so the
reference never depends on floating-point division.
"""

from __future__ import annotations

import datetime as dt

# Window of the week ending on the report date: distinct plays strictly after
# (as_of - 7 days) 00:00 and strictly before (as_of + 1 day) 00:00.
WINDOW_CTE = """
w AS (
  SELECT DISTINCT * FROM plays
  WHERE date_time_played > TIMESTAMP '{start} 00:00:00'
    AND date_time_played < TIMESTAMP '{end} 00:00:00'
)"""

# Exact rounding half up of an integer millisecond sum to 2 places.
MINUTES_EXPR = ("CAST(CAST(sign(sum(duration_ms)) * ((abs(sum(duration_ms)) + 300) // 600) AS DECIMAL(18,0))"
                " * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))")
HOURS_EXPR = ("CAST(CAST(sign(sum(duration_ms)) * ((abs(sum(duration_ms)) + 18000) // 36000) AS DECIMAL(18,0))"
              " * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))")

PLAYS_IN_WINDOW = "WITH" + WINDOW_CTE + "\nSELECT * FROM w"

HOURS_LISTENED = "WITH" + WINDOW_CTE + """
SELECT {by_comma} """ + HOURS_EXPR + """ AS total_time_listened_hrs
FROM w {group_by}"""

TOP_SONGS_BY_MINUTES = "WITH" + WINDOW_CTE + """,
g AS (SELECT {by_comma} song_name, """ + MINUTES_EXPR + """ AS min_duration
      FROM w GROUP BY {by_comma} song_name)
SELECT {by_comma} CAST(row_number() OVER ({part} ORDER BY min_duration DESC NULLS FIRST,
       song_name ASC NULLS LAST) AS INTEGER) AS rank, song_name, min_duration
FROM g QUALIFY rank <= {k}"""

TOP_SONGS_BY_PLAYS = "WITH" + WINDOW_CTE + """,
g AS (SELECT {by_comma} w.song_name, a.artist_name, CAST(count(*) AS INTEGER) AS times_played
      FROM w JOIN artists a ON w.artist_id = a.artist_id
      GROUP BY {by_comma} w.song_name, a.artist_name)
SELECT {by_comma} CAST(row_number() OVER ({part} ORDER BY times_played DESC, song_name ASC NULLS LAST,
       artist_name ASC NULLS LAST) AS INTEGER) AS rank, song_name, artist_name, times_played
FROM g QUALIFY rank <= {k}"""

TOP_ARTISTS = "WITH" + WINDOW_CTE + """,
g AS (SELECT {by_comma} a.artist_name, CAST(count(*) AS INTEGER) AS number_plays
      FROM w JOIN artists a ON w.artist_id = a.artist_id
      GROUP BY {by_comma} a.artist_name)
SELECT {by_comma} CAST(row_number() OVER ({part} ORDER BY number_plays DESC,
       artist_name ASC NULLS LAST) AS INTEGER) AS rank, artist_name, number_plays
FROM g QUALIFY rank <= {k}"""

TOP_ALBUMS = "WITH" + WINDOW_CTE + """,
g AS (SELECT {by_comma} al.album_name, CAST(count(*) AS INTEGER) AS number_plays
      FROM w JOIN albums al ON w.album_id = al.album_id
      GROUP BY {by_comma} al.album_name)
SELECT {by_comma} CAST(row_number() OVER ({part} ORDER BY number_plays DESC,
       album_name ASC NULLS LAST) AS INTEGER) AS rank, album_name, number_plays
FROM g QUALIFY rank <= {k}"""

TOP_ALBUMS_WITH_ART = "WITH" + WINDOW_CTE + """,
g AS (SELECT {by_comma} al.album_name, al.url AS album_url, al.image_url AS album_cover,
             CAST(count(*) AS INTEGER) AS number_plays
      FROM w JOIN albums al ON w.album_id = al.album_id
      GROUP BY {by_comma} al.album_name, al.url, al.image_url)
SELECT {by_comma} CAST(row_number() OVER ({part} ORDER BY number_plays DESC, album_name ASC NULLS LAST,
       album_url ASC NULLS LAST, album_cover ASC NULLS LAST) AS INTEGER) AS rank,
       album_name, album_url, album_cover, number_plays
FROM g QUALIFY rank <= {k}"""

DECADE_EXPR = """CASE WHEN TRY_CAST(split_part(release_date, '-', 1) AS INTEGER) BETWEEN 1940 AND 2029
  THEN CAST(TRY_CAST(split_part(release_date, '-', 1) AS INTEGER)
            - TRY_CAST(split_part(release_date, '-', 1) AS INTEGER) % 10 AS VARCHAR) || '''s'
  ELSE 'Other' END"""

TRACK_DECADES = """
SELECT al.album_id, al.album_name, al.release_date, p.listener_id, p.unique_id, p.date_time_played,
       p.song_name, TRY_CAST(split_part(al.release_date, '-', 1) AS INTEGER) AS release_year,
       """ + DECADE_EXPR + """ AS decade
FROM (SELECT DISTINCT * FROM plays) p JOIN albums al ON p.album_id = al.album_id"""

TOP_DECADES = "WITH" + WINDOW_CTE + """,
g AS (SELECT {by_comma} """ + DECADE_EXPR + """ AS decade, CAST(count(*) AS INTEGER) AS total_plays
      FROM w JOIN albums al ON w.album_id = al.album_id
      GROUP BY ALL)
SELECT {by_comma} CAST(row_number() OVER ({part} ORDER BY total_plays DESC, decade ASC) AS INTEGER) AS rank,
       decade, total_plays
FROM g"""

# Distinct (song, artist, measure) triples ranked by the measure.
RANK_BY_MEASURE = "WITH" + WINDOW_CTE + """,
g AS (SELECT DISTINCT {by_comma} w.song_name, a.artist_name, f.{measure}
      FROM w JOIN artists a ON w.artist_id = a.artist_id
             JOIN audio_features f ON w.song_id = f.song_id)
SELECT {by_comma} CAST(row_number() OVER ({part} ORDER BY {measure} {direction},
       song_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS rank,
       song_name, artist_name, {measure}
FROM g QUALIFY rank <= {k}"""

TOP_DANCEABLE_WITH_ART = "WITH" + WINDOW_CTE + """,
g AS (SELECT {by_comma} w.song_name, a.artist_name, f.danceability, min(al.album_id) AS pick
      FROM w JOIN artists a ON w.artist_id = a.artist_id
             JOIN audio_features f ON w.song_id = f.song_id
             LEFT JOIN albums al ON w.album_id = al.album_id
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER ({part} ORDER BY danceability DESC NULLS FIRST,
             song_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS rank
      FROM g QUALIFY rank <= {k})
SELECT {r_by_comma} r.rank, r.song_name, r.artist_name, r.danceability,
       al.url AS album_url, al.image_url AS album_cover
FROM r LEFT JOIN albums al ON r.pick = al.album_id"""


def render(template: str, as_of: dt.date, k: int | None = None, per_listener: bool = False,
           **fields: str) -> str:
    """Fill a template for one report date (and listener grouping)."""
    start = as_of - dt.timedelta(days=7)
    end = as_of + dt.timedelta(days=1)
    return template.format(
        start=start.isoformat(), end=end.isoformat(),
        k=2_147_483_647 if k is None else k,
        by_comma="listener_id," if per_listener else "",
        r_by_comma="r.listener_id," if per_listener else "",
        group_by="GROUP BY listener_id" if per_listener else "",
        part="PARTITION BY listener_id" if per_listener else "",
        **fields,
    )


def rank_by_measure(as_of: dt.date, measure: str, k: int, ascending: bool, per_listener: bool = False) -> str:
    direction = "ASC NULLS LAST" if ascending else "DESC NULLS FIRST"
    return render(RANK_BY_MEASURE, as_of, k, per_listener, measure=measure, direction=direction)
