"""Weekly digest per listener, and its renderings as an HTML message and short posts.

The digest gathers every per-listener report into one row per listener. The
sections are unioned into one long frame (one struct column per section) and
collected with a single ``groupBy(listener_id)``: one shuffle instead of a
join per section, and each listener's lists are bounded by the report sizes.
Rendering uses built-in string functions only, so it stays in the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.operators import reports as R

LISTENER = ("listener_id",)

# Section name -> (report columns after rank).
SECTIONS = {
    "top_songs": ("song_name", "min_duration"),
    "top_pairs": ("song_name", "artist_name", "times_played"),
    "top_artists": ("artist_name", "number_plays"),
    "top_decades": ("decade", "total_plays"),
    "top_albums": ("album_name", "number_plays"),
    "top_danceable": ("song_name", "artist_name", "danceability", "album_url", "album_cover"),
    "album_art": ("album_name", "album_url", "album_cover", "number_plays"),
}


def weekly_digest(window: DataFrame, artists: DataFrame, albums: DataFrame, features: DataFrame,
                  as_of: dt.date | str, label_days: int = 7, sections: Sequence[str] = tuple(SECTIONS)) -> DataFrame:
    """One row per listener with plays in the window: dated period, hours and the chosen ranked sections."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    parts = {
        "top_songs": R.top_songs_by_minutes(window, 5, LISTENER),
        "top_pairs": R.top_songs_by_plays(window, artists, 5, LISTENER),
        "top_artists": R.top_artists(window, artists, 5, LISTENER),
        "top_decades": R.top_decades(window, albums, LISTENER),
        "top_albums": R.top_albums(window, albums, 10, LISTENER),
        "top_danceable": R.top_danceable_with_art(window, artists, features, albums, 5, LISTENER),
        "album_art": R.top_albums_with_art(window, albums, 4, LISTENER),
    }
    parts = {name: parts[name] for name in sections}
    hours = R.hours_listened(window, LISTENER)
    struct_types = {name: df.select(F.struct("rank", *SECTIONS[name]).alias("s")).schema["s"].dataType
                    for name, df in parts.items()}
    hours_type = hours.schema["total_time_listened_hrs"].dataType

    def widen(df: DataFrame, own: str | None) -> DataFrame:
        cols = [F.col("listener_id")]
        cols.append(F.col("total_time_listened_hrs") if own is None else F.lit(None).cast(hours_type))
        for name in sections:
            if name == own:
                cols.append(F.struct("rank", *SECTIONS[name]).alias(name))
            else:
                cols.append(F.lit(None).cast(struct_types[name]).alias(name))
        return df.select(cols[0], cols[1].alias("hours"), *cols[2:])

    long = widen(hours, None)
    for name, df in parts.items():
        long = long.unionByName(widen(df, name))
    digest = long.groupBy("listener_id").agg(
        F.max("hours").alias("hours"),
        *[F.array_sort(F.collect_list(name)).alias(name) for name in sections],
    )
    return digest.select(
        "listener_id",
        F.lit(d - dt.timedelta(days=label_days - 1)).alias("period_start"),
        F.lit(d).alias("period_end"),
        "hours", *sections,
    )


def escape_html(value: Column) -> Column:
    """Text with &, <, > and " escaped; NULL becomes empty text."""
    v = value.cast("string")
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        v = F.replace(v, F.lit(ch), F.lit(ent))
    return F.coalesce(v, F.lit(""))


def _table(section: str, title: str, headers: tuple[str, ...], fields: tuple[str, ...]) -> Column:
    head = "".join(f"<th>{h}</th>" for h in headers)

    def row(x: Column) -> Column:
        cells = [F.lit("<tr>")]
        for f in fields:
            cells += [F.lit("<td>"), escape_html(x[f]), F.lit("</td>")]
        cells.append(F.lit("</tr>"))
        return F.concat(*cells)

    body = F.array_join(F.transform(F.col(section), row), "")
    return F.concat(F.lit(f"<h3>{title}</h3><table><tr>{head}</tr>"), body, F.lit("</table>"))


def digest_html(digest: DataFrame, as_of: dt.date | str) -> DataFrame:
    """listener_id, subject, plain text and HTML of each listener's digest; data values escaped."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    # Subject line of the weekly message: a fixed title and the report date.
    subject = F.lit(f"Weekly Roundup - {d.isoformat()}")
    text = F.concat(F.lit("Your listening week from "), F.date_format("period_start", "yyyy-MM-dd"),
                    F.lit(" to "), F.date_format("period_end", "yyyy-MM-dd"), F.lit("."))
    hours = F.coalesce(F.col("hours").cast("string"), F.lit("0.00"))
    covers = F.array_join(F.transform(F.col("album_art"), lambda a: F.concat(
        F.lit('<a href="'), escape_html(a["album_url"]), F.lit('"><img src="'), escape_html(a["album_cover"]),
        F.lit('" alt="'), escape_html(a["album_name"]), F.lit('" width="150"></a>'))), "")
    first = F.get(F.col("top_danceable"), 0)
    dance = F.when(first.isNotNull(), F.concat(
        F.lit("<p>Most danceable song: "), escape_html(first["song_name"]), F.lit(" by "),
        escape_html(first["artist_name"]), F.lit("</p>"))).otherwise(F.lit(""))
    html = F.concat(
        F.lit("<html><body><h2>Your week in music</h2><p>"), escape_html(F.col("period_start")), F.lit(" to "),
        escape_html(F.col("period_end")), F.lit("</p><p>Hours listened: "), escape_html(hours), F.lit("</p>"),
        F.lit("<div>"), covers, F.lit("</div>"),
        _table("top_songs", "Top songs by minutes", ("#", "Song", "Minutes"), ("rank", "song_name", "min_duration")),
        _table("top_pairs", "Top songs by plays", ("#", "Song", "Artist", "Plays"),
               ("rank", "song_name", "artist_name", "times_played")),
        _table("top_artists", "Top artists", ("#", "Artist", "Plays"), ("rank", "artist_name", "number_plays")),
        _table("top_decades", "Decades", ("#", "Decade", "Plays"), ("rank", "decade", "total_plays")),
        _table("top_albums", "Top albums", ("#", "Album", "Plays"), ("rank", "album_name", "number_plays")),
        _table("top_danceable", "Most danceable", ("#", "Song", "Artist", "Danceability"),
               ("rank", "song_name", "artist_name", "danceability")),
        dance, F.lit("</body></html>"),
    )
    return digest.select("listener_id", subject.alias("subject"), text.alias("text"), html.alias("html"))


# The sections that the posts are made of.
POST_SECTIONS = ("top_songs", "album_art")


def social_posts(digest: DataFrame) -> DataFrame:
    """Two short posts per listener: hours and the numbered top songs; then the top album's link."""
    songs = F.array_join(F.transform(F.col("top_songs"), lambda s: F.concat(
        s["rank"].cast("string"), F.lit(". "), F.coalesce(s["song_name"], F.lit("")))), "\n")
    hours = F.coalesce(F.col("hours").cast("string"), F.lit("0.00"))
    post1 = F.concat(F.lit("I listened to "), hours, F.lit(" hours of music this week. My top songs:\n"), songs)
    top_album = F.get(F.col("album_art"), 0)
    post2 = F.when(top_album.isNotNull() & (top_album["rank"] == 1),
                   F.concat(F.lit("Album of the week: "), F.coalesce(top_album["album_url"], F.lit(""))))
    posts = F.filter(F.array(F.struct(F.lit(1).alias("post_no"), post1.alias("text")),
                             F.struct(F.lit(2).alias("post_no"), post2.alias("text"))),
                     lambda p: p["text"].isNotNull())
    return digest.select("listener_id", F.explode(posts).alias("p")).select(
        "listener_id", F.col("p.post_no").alias("post_no"), F.col("p.text").alias("text"))
