"""Weekly reports as SQL table functions of a report date.

``register`` creates temporary views over the warehouse tables and one
temporary table function per report, overall and per listener, e.g.::

    SELECT * FROM top_artists(DATE '2024-03-17')
    SELECT * FROM listener_top_songs_by_minutes(DATE '2024-03-17')

The bodies are plain Spark SQL, so they are optimised like any other query
(the window filter reaches the Parquet scan, ranking uses per-group limits).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from replaylab.plans.weekly import REPORT_DATE, track_decades
from replaylab.sources.tables import TableFolder
from replaylab.sources.warehouse import TABLES

WINDOW = """w AS (
  SELECT DISTINCT * FROM plays
  WHERE play_date BETWEEN date_sub(as_of, 7) AND as_of
    AND date_time_played > CAST(date_sub(as_of, 7) AS TIMESTAMP_NTZ)
    AND date_time_played < CAST(date_add(as_of, 1) AS TIMESTAMP_NTZ))"""

MINUTES = "CAST(round(CAST(sum(duration_ms) AS DECIMAL(20,0)) / CAST(60000 AS DECIMAL(7,0)), 2) AS DECIMAL(18,2))"
HOURS = "CAST(round(CAST(sum(duration_ms) AS DECIMAL(20,0)) / CAST(3600000 AS DECIMAL(7,0)), 2) AS DECIMAL(18,2))"
YEAR = "try_cast(split_part(release_date, '-', 1) AS INT)"
DECADE = (f"CASE WHEN {YEAR} BETWEEN 1940 AND 2029 THEN concat(CAST({YEAR} - {YEAR} % 10 AS STRING), \"'s\") "
          "ELSE 'Other' END")

# name -> (output columns, grouped query over w, ranking order, k); {by} is "listener_id, " or "".
REPORTS = {
    "top_songs_by_minutes": (
        "song_name STRING, min_duration DECIMAL(18,2)",
        f"SELECT {{by}}song_name, {MINUTES} AS min_duration FROM w GROUP BY {{by}}song_name",
        "min_duration DESC NULLS FIRST, song_name ASC NULLS LAST", 5),
    "top_songs_by_plays": (
        "song_name STRING, artist_name STRING, times_played INT",
        "SELECT {by}w.song_name, a.artist_name, CAST(count(*) AS INT) AS times_played FROM w "
        "JOIN artists a ON w.artist_id = a.artist_id GROUP BY {by}w.song_name, a.artist_name",
        "times_played DESC, song_name ASC NULLS LAST, artist_name ASC NULLS LAST", 5),
    "top_artists": (
        "artist_name STRING, number_plays INT",
        "SELECT {by}a.artist_name, CAST(count(*) AS INT) AS number_plays FROM w "
        "JOIN artists a ON w.artist_id = a.artist_id GROUP BY {by}a.artist_name",
        "number_plays DESC, artist_name ASC NULLS LAST", 5),
    "top_albums": (
        "album_name STRING, number_plays INT",
        "SELECT {by}al.album_name, CAST(count(*) AS INT) AS number_plays FROM w "
        "JOIN albums al ON w.album_id = al.album_id GROUP BY {by}al.album_name",
        "number_plays DESC, album_name ASC NULLS LAST", 10),
    "top_albums_with_art": (
        "album_name STRING, album_url STRING, album_cover STRING, number_plays INT",
        "SELECT {by}al.album_name, al.url AS album_url, al.image_url AS album_cover, "
        "CAST(count(*) AS INT) AS number_plays FROM w JOIN albums al ON w.album_id = al.album_id "
        "GROUP BY {by}al.album_name, al.url, al.image_url",
        "number_plays DESC, album_name ASC NULLS LAST, album_url ASC NULLS LAST, album_cover ASC NULLS LAST", 3),
    "top_decades": (
        "decade STRING, total_plays INT",
        f"SELECT {{by}}{DECADE} AS decade, CAST(count(*) AS INT) AS total_plays FROM w "
        f"JOIN albums al ON w.album_id = al.album_id GROUP BY {{by}}{DECADE}",
        "total_plays DESC, decade ASC", None),
    "top_danceable": (
        "song_name STRING, artist_name STRING, danceability DECIMAL(5,3)",
        "SELECT DISTINCT {by}w.song_name, a.artist_name, f.danceability FROM w "
        "JOIN artists a ON w.artist_id = a.artist_id JOIN audio_features f ON w.song_id = f.song_id",
        "danceability DESC NULLS FIRST, song_name ASC NULLS LAST, artist_name ASC NULLS LAST", 5),
    "top_loudness": (
        "song_name STRING, artist_name STRING, loudness DECIMAL(5,2)",
        "SELECT DISTINCT {by}w.song_name, a.artist_name, f.loudness FROM w "
        "JOIN artists a ON w.artist_id = a.artist_id JOIN audio_features f ON w.song_id = f.song_id",
        "loudness ASC NULLS LAST, song_name ASC NULLS LAST, artist_name ASC NULLS LAST", 5),
    "top_valence": (
        "song_name STRING, artist_name STRING, valence DECIMAL(5,3)",
        "SELECT DISTINCT {by}w.song_name, a.artist_name, f.valence FROM w "
        "JOIN artists a ON w.artist_id = a.artist_id JOIN audio_features f ON w.song_id = f.song_id",
        "valence DESC NULLS FIRST, song_name ASC NULLS LAST, artist_name ASC NULLS LAST", 10),
}


def function_sql(name: str, per_listener: bool) -> str:
    """The CREATE statement of one report function."""
    columns, grouped, order, k = REPORTS[name]
    by = "listener_id, " if per_listener else ""
    part = "PARTITION BY listener_id " if per_listener else ""
    out_cols = ", ".join(c.split()[0] for c in columns.split(", "))
    limit = "" if k is None else f" WHERE rank <= {k}"
    fname = ("listener_" if per_listener else "") + name
    ret = ("listener_id BIGINT, " if per_listener else "") + "rank INT, " + columns
    body = (f"WITH {WINDOW}, g AS ({grouped.format(by=by)}), "
            f"r AS (SELECT *, CAST(row_number() OVER ({part}ORDER BY {order}) AS INT) AS rank FROM g) "
            f"SELECT {by}rank, {out_cols} FROM r{limit}")
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(as_of DATE) RETURNS TABLE ({ret}) RETURN {body}"


def hours_sql(per_listener: bool) -> str:
    if per_listener:
        return ("CREATE OR REPLACE TEMPORARY FUNCTION listener_hours_listened(as_of DATE) "
                "RETURNS TABLE (listener_id BIGINT, total_time_listened_hrs DECIMAL(18,2)) "
                f"RETURN WITH {WINDOW} SELECT listener_id, {HOURS} AS total_time_listened_hrs "
                "FROM w GROUP BY listener_id")
    return ("CREATE OR REPLACE TEMPORARY FUNCTION hours_listened(as_of DATE) "
            "RETURNS TABLE (total_time_listened_hrs DECIMAL(18,2)) "
            f"RETURN WITH {WINDOW} SELECT {HOURS} AS total_time_listened_hrs FROM w")


def danceable_with_art_sql(per_listener: bool, k: int = 5) -> str:
    """The most danceable triples, each with the link and cover of the least known album played."""
    by = "listener_id, " if per_listener else ""
    part = "PARTITION BY listener_id " if per_listener else ""
    fname = ("listener_" if per_listener else "") + "top_danceable_with_art"
    ret = (("listener_id BIGINT, " if per_listener else "") + "rank INT, song_name STRING, artist_name STRING, "
           "danceability DECIMAL(5,3), album_url STRING, album_cover STRING")
    r_by = "r.listener_id, " if per_listener else ""
    body = (f"WITH {WINDOW}, "
            f"g AS (SELECT {by.replace('listener_id', 'w.listener_id')}w.song_name, a.artist_name, f.danceability, "
            "min(al.album_id) AS pick FROM w JOIN artists a ON w.artist_id = a.artist_id "
            "JOIN audio_features f ON w.song_id = f.song_id LEFT JOIN albums al ON w.album_id = al.album_id "
            f"GROUP BY {by.replace('listener_id', 'w.listener_id')}w.song_name, a.artist_name, f.danceability), "
            f"r AS (SELECT *, CAST(row_number() OVER ({part}ORDER BY danceability DESC NULLS FIRST, "
            "song_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS INT) AS rank FROM g) "
            f"SELECT {r_by}r.rank, r.song_name, r.artist_name, r.danceability, al.url AS album_url, "
            f"al.image_url AS album_cover FROM r LEFT JOIN albums al ON r.pick = al.album_id WHERE r.rank <= {k}")
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(as_of DATE) RETURNS TABLE ({ret}) RETURN {body}"


def publish_track_decades(spark: SparkSession, tables_dir: str) -> None:
    """Create the view ``track_decades``: stored plays with their release year and decade."""
    track_decades(spark, tables_dir).createOrReplaceTempView("track_decades")


def decade_trend_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the view ``track_decades`` and counts its plays per month and decade."""
    publish_track_decades(spark, tables_dir)
    return spark.sql("""
        SELECT trunc(CAST(date_time_played AS DATE), 'month') AS month, decade, count(*) AS total_plays
        FROM track_decades GROUP BY ALL""")


def register(spark: SparkSession, tables_dir: str) -> list[str]:
    """Create the warehouse views and every report function; returns the function names."""
    t = TableFolder(spark, tables_dir)
    for table in TABLES:
        t.warehouse(table).createOrReplaceTempView(table)
    publish_track_decades(spark, tables_dir)
    names = []
    for per_listener in (False, True):
        spark.sql(hours_sql(per_listener))
        names.append(("listener_" if per_listener else "") + "hours_listened")
        for name in REPORTS:
            spark.sql(function_sql(name, per_listener))
            names.append(("listener_" if per_listener else "") + name)
        spark.sql(danceable_with_art_sql(per_listener))
        names.append(("listener_" if per_listener else "") + "top_danceable_with_art")
    return names


def report_sql_functions(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Registers the report functions and calls each by name from SQL: (report, row as JSON)."""
    calls = [f"SELECT '{name}' AS report, to_json(struct(*)) AS row FROM {name}(DATE '{as_of.isoformat()}')"
             for name in register(spark, tables_dir)]
    return spark.sql(" UNION ALL ".join(calls))
