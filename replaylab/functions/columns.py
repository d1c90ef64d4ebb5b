"""Column -> Column helpers shared by the loads, reports and catalogue jobs.

All of them are built-in expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replaylab.sources.schemas import MEASURE_DECIMALS

# Wall clock on which plays are stored.
PLAY_TIME_ZONE = "America/New_York"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def localize_played_at(played_at: Column | str, tz: str = PLAY_TIME_ZONE) -> Column:
    """ISO-8601 UTC text (``...Z``, with or without fraction) -> local wall clock (timestamp_ntz).

    The instant is read without a zone and moved from UTC to ``tz``, so the
    result does not depend on the session time zone; milliseconds are kept.
    Text that is no time gives NULL.
    """
    utc_wall = F.regexp_replace(_col(played_at), "Z$", "").try_cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def epoch_seconds_ntz(local_ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock time (floor for later times)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, _col(local_ts))


def play_unique_id(song_id: Column | str, local_ts: Column | str) -> Column:
    """The play key: song id, ``-``, whole seconds since 1970 on the local wall clock.

    ``concat`` (not ``concat_ws``) keeps a NULL part NULL.
    """
    return F.concat(_col(song_id), F.lit("-"), epoch_seconds_ntz(local_ts).cast("string"))


def release_year_text(release_date: Column | str) -> Column:
    """Text of a partial date before its first ``-`` (all of it when there is none)."""
    return F.split_part(_col(release_date), F.lit("-"), F.lit(1))


def release_year(release_date: Column | str) -> Column:
    """The release year as an int; NULL when the text is not an integer."""
    return release_year_text(release_date).try_cast("int")


def decade_label(year: Column | str) -> Column:
    """Years 1940-2029 -> ``1940's`` ... ``2020's``; anything else, NULL included -> ``Other``."""
    y = _col(year)
    return (F.when(y.between(1940, 2029), F.concat((y - y % 10).cast("string"), F.lit("'s")))
            .otherwise(F.lit("Other")))


# Quoted-list patterns of the catalogue exports: a single-quoted item, and
# the shortest double-quoted item used when a name holds an apostrophe
# (line breaks included, hence a negated class rather than a lazy dot).
SINGLE_QUOTED = r"'([^']*)'"
DOUBLE_QUOTED = r'"([^"]*)"'
EITHER_QUOTED = r"""'([^']*)'|"([^"]*)\""""


def single_quoted_items(text: Column | str) -> Column:
    """Every text between a single quote and the next one, scanning left to right."""
    return F.regexp_extract_all(_col(text), F.lit(SINGLE_QUOTED), 1)


def parse_genres(text: Column | str) -> Column:
    """A stringified genre list -> array of genres with spaces turned into ``_``."""
    return F.transform(single_quoted_items(text), lambda g: F.replace(g, F.lit(" "), F.lit("_")))


def parse_artists(text: Column | str, mixed_quotes: bool = False) -> Column:
    """A stringified artist list -> array of names.

    Single-quoted names are taken; only when there are none, double-quoted
    ones. With ``mixed_quotes`` both kinds are read in one left-to-right scan.
    A NULL text gives an empty array.
    """
    t = F.coalesce(_col(text), F.lit(""))
    if mixed_quotes:
        pairs = F.regexp_extract_all(t, F.lit(EITHER_QUOTED), 0)
        return F.transform(pairs, lambda s: F.substring(s, F.lit(2), F.length(s) - 2))
    single = single_quoted_items(t)
    double = F.regexp_extract_all(t, F.lit(DOUBLE_QUOTED), 1)
    return F.when(F.size(single) == 0, double).otherwise(single)


def artist_song_key(artists: Column | str, name: Column | str) -> Column:
    """First artist immediately followed by the title; NULL if either is missing."""
    return F.concat(F.get(_col(artists), 0), _col(name))


def rounded_quotient(total: Column | str, divisor: int, scale: int = 2) -> Column:
    """``total / divisor`` rounded half up to ``scale`` places as decimal(18, scale).

    The integer total is divided once in decimal arithmetic (never per row and
    never in floating point), so e.g. 180002+180002+180296 ms give 9.01 minutes.
    """
    # Wider types would make Spark round the quotient to six places first.
    exact = _col(total).cast("decimal(20,0)") / F.lit(divisor).cast("decimal(7,0)")
    return F.round(exact, scale).cast(f"decimal(18,{scale})")


def minutes(total_ms: Column | str) -> Column:
    return rounded_quotient(total_ms, 60_000)


def hours(total_ms: Column | str) -> Column:
    return rounded_quotient(total_ms, 3_600_000)


def conform_measure(value: Column | str, measure: str) -> Column:
    """Round a measure half away from zero to the decimal the warehouse declares.

    A value that does not fit the declared precision becomes NULL instead of
    failing the load.
    """
    p, s = MEASURE_DECIMALS[measure]
    return _col(value).try_cast(f"decimal({p},{s})")
