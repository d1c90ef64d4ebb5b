"""Declared schemas of landed responses, warehouse tables and catalogue exports.

Landed JSON/Parquet is always read with these schemas: inference over nested
responses is slow on large landings and a missing key must give NULL, never
a different schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LINK = T.StructType([T.StructField("site", T.StringType())])

TRACK_ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_urls", _LINK),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("external_urls", _LINK),
    T.StructField("images", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    T.StructField("artists", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("external_urls", _LINK),
    T.StructField("artists", T.ArrayType(TRACK_ARTIST)),
    T.StructField("album", ALBUM),
])

POLL_ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", TRACK),
])

# One landed response of the "recently played" endpoint (up to 50 items, newest first).
POLLS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(POLL_ITEM)),
])

# The nine measures the warehouse stores, in the order the table declares them.
MEASURES = (
    "acousticness", "danceability", "energy", "liveness", "loudness",
    "tempo", "valence", "speechiness", "instrumentalness",
)

AUDIO_RESPONSE_ELEMENT = T.StructType(
    [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField(f, T.LongType()) for f in ("key", "mode", "duration_ms", "time_signature")]
)

# One landed response of the audio-features endpoint.
AUDIO_RESPONSES = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("response", T.ArrayType(AUDIO_RESPONSE_ELEMENT)),
])

# Declared decimals of the stored measures. speechiness and instrumentalness
# are widened to (6,5) so that a measure of exactly 1.0 fits.
MEASURE_DECIMALS = {
    "acousticness": (5, 4),
    "danceability": (5, 3),
    "energy": (5, 3),
    "liveness": (5, 3),
    "loudness": (5, 2),
    "tempo": (5, 2),
    "valence": (5, 3),
    "speechiness": (6, 5),
    "instrumentalness": (6, 5),
}

PLAYS = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("date_time_played", T.TimestampNTZType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("date_time_inserted", T.TimestampNTZType()),
    T.StructField("play_date", T.DateType()),
])

ALBUMS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("image_url", T.StringType()),
])

ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("url", T.StringType()),
])

AUDIO_FEATURES = T.StructType(
    [T.StructField("song_id", T.StringType())]
    + [T.StructField(m, T.DecimalType(*MEASURE_DECIMALS[m])) for m in MEASURES]
)

WAREHOUSE = {
    "plays": PLAYS,
    "albums": ALBUMS,
    "artists": ARTISTS,
    "audio_features": AUDIO_FEATURES,
}

# Key columns of each warehouse table (plays also requires song_id).
WAREHOUSE_KEYS = {
    "plays": ("listener_id", "unique_id"),
    "albums": ("album_id",),
    "artists": ("artist_id",),
    "audio_features": ("song_id",),
}

TRACK_CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.LongType()),
        T.StructField("artists", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# Which catalogue track a played song is.
SONG_LINKS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("catalog_id", T.StringType()),
])

ARTIST_GENRES = T.StructType([
    T.StructField("artists", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("followers", T.LongType()),
])
