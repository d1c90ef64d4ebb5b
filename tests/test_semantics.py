"""Hand-computed cases for the behaviours that are easy to get subtly wrong."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from replaylab.functions.columns import decade_label, localize_played_at, play_unique_id, release_year
from replaylab.operators import audio as A
from replaylab.operators import loads as L
from replaylab.operators import polls as P
from replaylab.operators import reports as R
from replaylab.sources import schemas

AS_OF = dt.date(2024, 1, 30)


def _plays(spark, rows):
    """Made-up plays rows: (listener, key, song, name, ms, local time, album, artist)."""
    full = [(lid, key, song, name, ms, f"https://x.test/{song}", ts, album, artist,
             dt.datetime(2024, 2, 1), ts.date()) for lid, key, song, name, ms, ts, album, artist in rows]
    return spark.createDataFrame(full, schemas.PLAYS)


def _poll(spark, listener, poll_id, items):
    """A made-up landed poll; items are (played_at, song_id, album_id, duration)."""
    def item(played_at, song, album, ms):
        artists = [{"id": "ar1", "name": "Artist", "external_urls": {"site": "https://x.test/ar1"}}]
        alb = {"id": album, "name": "Album", "release_date": "2001", "external_urls": {"site": "https://x.test/a"},
               "images": [{"url": "big"}, {"url": "mid"}], "artists": [{"id": "ar1"}]}
        track = {"id": song, "name": f"Song {song}", "duration_ms": ms, "external_urls": {"site": "t"},
                 "artists": artists, "album": alb}
        return {"played_at": played_at, "track": track}
    return (listener, poll_id, dt.datetime(2024, 1, 31), [item(*i) for i in items])


def test_local_time_and_play_key(spark):
    df = spark.createDataFrame([("2024-01-25T03:04:56.789Z",), ("2024-01-25T03:04:56Z",)], "s string")
    rows = df.select(localize_played_at("s").alias("t"), play_unique_id(F.lit("s1"), localize_played_at("s")).alias("k")).collect()
    assert rows[0].t == dt.datetime(2024, 1, 24, 22, 4, 56, 789000) and rows[0].k == "s1-1706133896"
    assert rows[1].t == dt.datetime(2024, 1, 24, 22, 4, 56) and rows[1].k == "s1-1706133896"


def test_repeated_local_hour_keeps_first_play(spark):
    polls = spark.createDataFrame([_poll(spark, 1, 10, [("2023-11-05T06:30:00.250Z", "s1", "al1", 1000),
                                                        ("2023-11-05T05:30:00.250Z", "s1", "al1", 2000)])],
                                  schemas.POLLS)
    plays = P.first_plays(polls).collect()
    assert len(plays) == 1
    assert plays[0].unique_id == "s1-1699147800" and plays[0].duration_ms == 1000


def test_late_offline_play_and_rerun(spark):
    stored = _plays(spark, [(1, "s1-1706133896", "s1", "Song s1", 1000, dt.datetime(2024, 1, 24, 22, 4, 56), "al1", "ar1")])
    polls = spark.createDataFrame([_poll(spark, 1, 10, [("2024-01-25T03:04:56.789Z", "s1", "al1", 1000),
                                                        ("2023-01-25T03:00:00Z", "s2", "al1", 1000)])],
                                  schemas.POLLS)
    new = L.new_plays(polls, stored).collect()
    assert [r.song_id for r in new] == ["s2"]
    assert new[0].play_date == dt.date(2023, 1, 24)


def test_window_bounds(spark):
    rows = [(1, f"k{i}", f"s{i}", f"n{i}", 60000, ts, "al", "ar") for i, ts in enumerate([
        dt.datetime(2024, 1, 23), dt.datetime(2024, 1, 23, 0, 0, 0, 1000),
        dt.datetime(2024, 1, 30, 23, 59, 59), dt.datetime(2024, 1, 31)])]
    got = {r.song_id for r in R.plays_in_window(_plays(spark, rows), AS_OF).collect()}
    assert got == {"s1", "s2"}


def test_minutes_divide_the_exact_sum_once(spark):
    ts = dt.datetime(2024, 1, 29)
    rows = [(1, f"k{i}", f"s{i}", "Same", ms, ts, "al", "ar") for i, ms in enumerate([180002, 180002, 180296])]
    out = R.top_songs_by_minutes(R.plays_in_window(_plays(spark, rows), AS_OF)).collect()
    assert [(r.rank, r.song_name, r.min_duration) for r in out] == [(1, "Same", decimal.Decimal("9.01"))]


def test_empty_week_gives_one_null_hours_row(spark):
    rows = [(1, "k", "s", "n", 1000, dt.datetime(2023, 1, 1), "al", "ar")]
    window = R.plays_in_window(_plays(spark, rows), AS_OF)
    assert [tuple(r) for r in R.hours_listened(window).collect()] == [(None,)]
    assert R.top_songs_by_minutes(window).count() == 0


def test_ties_break_by_name_and_loudness_sorts_ascending(spark):
    ts = dt.datetime(2024, 1, 29)
    rows = [(1, f"k{i}", f"s{i}", f"song{i}", 1000, ts, "al", f"ar{i}") for i in range(6)]
    plays = _plays(spark, rows)
    artists = spark.createDataFrame([(f"ar{i}", f"Artist {5 - i}", "u") for i in range(6)], schemas.ARTISTS)
    top = R.top_artists(R.plays_in_window(plays, AS_OF), artists).collect()
    assert [r.artist_name for r in top] == [f"Artist {i}" for i in range(5)]
    feats = spark.createDataFrame(
        [(f"s{i}", None, None, None, None, decimal.Decimal(v), None, None, None, None)
         for i, v in enumerate(["-3", "-12", "-30", "-1", "-2", "-4"])], schemas.AUDIO_FEATURES)
    loud = R.top_loudness(R.plays_in_window(plays, AS_OF), artists, feats).collect()
    assert [float(r.loudness) for r in loud] == [-30.0, -12.0, -4.0, -3.0, -2.0]


def test_albums_sharing_a_name(spark):
    ts = dt.datetime(2024, 1, 29)
    plays = _plays(spark, [(1, "k1", "s1", "a", 1000, ts, "al1", "ar"), (1, "k2", "s2", "b", 1000, ts, "al2", "ar")])
    albums = spark.createDataFrame([("al1", "Same", "1999", "u1", "c1"), ("al2", "Same", "1999", "u2", "c2")],
                                   schemas.ALBUMS)
    window = R.plays_in_window(plays, AS_OF)
    assert R.top_albums(window, albums).count() == 1
    assert R.top_albums_with_art(window, albums).count() == 2


def test_release_decades(spark):
    df = spark.createDataFrame([("1939",), ("1940-01",), ("2029-12-31",), ("2030",), ("",), (None,), ("0000",)],
                               "d string")
    got = [r.x for r in df.select(decade_label(release_year("d")).alias("x")).collect()]
    assert got == ["Other", "1940's", "2020's", "Other", "Other", "Other", "Other"]


def test_measures_round_half_away_from_zero(spark):
    element = {"acousticness": 0.5, "danceability": 0.5, "energy": 0.5, "liveness": 0.5, "loudness": -5.125,
               "tempo": 120.0, "valence": 0.5, "speechiness": 0.05, "instrumentalness": 1.0,
               "key": 1, "mode": 1, "duration_ms": 1, "time_signature": 4}
    responses = spark.createDataFrame([("s1", [element]), ("s2", [None]), ("s3", [])], schemas.AUDIO_RESPONSES)
    rows = A.conformed_audio_features(responses).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.loudness, r.speechiness, r.instrumentalness) == (
        decimal.Decimal("-5.13"), decimal.Decimal("0.05000"), decimal.Decimal("1.00000"))


def test_repeated_song_in_a_poll_is_dropped(spark):
    polls = spark.createDataFrame([_poll(spark, 1, 10, [("2024-01-25T03:00:00Z", "A", "al", 1),
                                                        ("2024-01-25T02:00:00Z", "B", "al", 1),
                                                        ("2024-01-25T01:00:00Z", "A", "al", 1)])], schemas.POLLS)
    element = {"acousticness": 0.1}
    responses = spark.createDataFrame([("A", [element]), ("B", [element])], schemas.AUDIO_RESPONSES)
    assert [r.song_id for r in A.unrepeated_enriched_items(polls, responses).collect()] == ["B"]


def test_album_keeps_second_image_and_first_sighting(spark):
    polls = spark.createDataFrame([_poll(spark, 1, 20, [("2024-01-25T03:00:00Z", "A", "al", 1)]),
                                   _poll(spark, 1, 10, [("2024-01-24T03:00:00Z", "B", "al", 1)])], schemas.POLLS)
    rows = P.poll_albums(polls).collect()
    assert len(rows) == 1 and rows[0].image_url == "mid"


def test_landed_json_reads_like_parquet(spark, data_root, scratch):
    from replaylab.sources.tables import read_polls
    parquet = read_polls(spark, f"{data_root}/odd/polls.parquet")
    parquet.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch}/polls-json")
    json_rows = read_polls(spark, f"{scratch}/polls-json", fmt="json")
    assert {r.malformed_line for r in json_rows.select("poll_id", "malformed_line").collect()} == {None}
    json_rows = json_rows.drop("malformed_line")
    assert parquet.exceptAll(json_rows).count() == 0 and json_rows.exceptAll(parquet).count() == 0
