"""Reference SQL (DuckDB dialect) for the weekly digest and the history backfills."""

from __future__ import annotations

import datetime as dt

from replaylab.plans import weekly_sql as W

_SECTIONS = {
    "top_songs": (W.TOP_SONGS_BY_MINUTES, 5, ("song_name", "min_duration")),
    "top_pairs": (W.TOP_SONGS_BY_PLAYS, 5, ("song_name", "artist_name", "times_played")),
    "top_artists": (W.TOP_ARTISTS, 5, ("artist_name", "number_plays")),
    "top_decades": (W.TOP_DECADES, None, ("decade", "total_plays")),
    "top_albums": (W.TOP_ALBUMS, 10, ("album_name", "number_plays")),
    "top_danceable": (W.TOP_DANCEABLE_WITH_ART, 5,
                      ("song_name", "artist_name", "danceability", "album_url", "album_cover")),
    "album_art": (W.TOP_ALBUMS_WITH_ART, 4, ("album_name", "album_url", "album_cover", "number_plays")),
}


def weekly_digest(as_of: dt.date) -> str:
    """One row per listener with plays in the window, each section a list of structs in rank order."""
    ctes = [f"h AS ({W.render(W.HOURS_LISTENED, as_of, per_listener=True)})"]
    cols = []
    for name, (template, k, fields) in _SECTIONS.items():
        ctes.append(f"{name} AS ({W.render(template, as_of, k, True)})")
        packed = ", ".join(f"{f} := s.{f}" for f in ("rank", *fields))
        cols.append(f"coalesce((SELECT list(struct_pack({packed}) ORDER BY s.rank) FROM {name} s "
                    f"WHERE s.listener_id = h.listener_id), []) AS {name}")
    start = as_of - dt.timedelta(days=6)
    return ("WITH " + ",\n".join(ctes) + f"\nSELECT h.listener_id, DATE '{start}' AS period_start, "
            f"DATE '{as_of}' AS period_end, h.total_time_listened_hrs AS hours,\n  " + ",\n  ".join(cols)
            + "\nFROM h")


# Report dates last, last - 7, ... down to first; each window spans eight dates.
HISTORY_CTE = """
d AS (SELECT CAST(unnest(generate_series(DATE '{last}', DATE '{first}', -INTERVAL 7 DAY)) AS DATE) AS as_of),
dp AS (SELECT DISTINCT * FROM plays),
t AS (SELECT dp.*, d.as_of FROM dp JOIN d
      ON dp.date_time_played > CAST(d.as_of - INTERVAL 7 DAY AS TIMESTAMP)
     AND dp.date_time_played < CAST(d.as_of + INTERVAL 1 DAY AS TIMESTAMP))"""

WEEKLY_LISTENING_HISTORY = "WITH" + HISTORY_CTE + """
SELECT listener_id, as_of, """ + W.HOURS_EXPR + """ AS total_time_listened_hrs
FROM t GROUP BY listener_id, as_of"""

WEEKLY_TOP_SONGS_HISTORY = "WITH" + HISTORY_CTE + """,
g AS (SELECT listener_id, as_of, song_name, """ + W.MINUTES_EXPR + """ AS min_duration
      FROM t GROUP BY listener_id, as_of, song_name)
SELECT listener_id, as_of, CAST(row_number() OVER (PARTITION BY listener_id, as_of ORDER BY min_duration DESC NULLS FIRST,
       song_name ASC NULLS LAST) AS INTEGER) AS rank, song_name, min_duration
FROM g QUALIFY rank <= {k}"""


def history(template: str, first: dt.date, last: dt.date, k: int = 5) -> str:
    return template.format(first=first.isoformat(), last=last.isoformat(), k=k)
