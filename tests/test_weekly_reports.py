"""Weekly reports against their reference SQL, overall and per listener."""

from __future__ import annotations

import pytest

from replaylab.plans import weekly as W
from replaylab.plans import weekly_sql as S
from tests.oracle import assert_same

AS_OF = W.REPORT_DATE

CASES = [
    ("plays_in_window", lambda sp, d: W.plays_in_window(sp, d), S.render(S.PLAYS_IN_WINDOW, AS_OF)),
    ("hours", lambda sp, d: W.hours_listened(sp, d), S.render(S.HOURS_LISTENED, AS_OF)),
    ("hours_l", lambda sp, d: W.listener_hours_listened(sp, d), S.render(S.HOURS_LISTENED, AS_OF, per_listener=True)),
    ("minutes", lambda sp, d: W.top_songs_by_minutes(sp, d), S.render(S.TOP_SONGS_BY_MINUTES, AS_OF, 5)),
    ("minutes_l", lambda sp, d: W.listener_top_songs_by_minutes(sp, d),
     S.render(S.TOP_SONGS_BY_MINUTES, AS_OF, 5, True)),
    ("pairs", lambda sp, d: W.top_songs_by_plays(sp, d), S.render(S.TOP_SONGS_BY_PLAYS, AS_OF, 5)),
    ("pairs_l", lambda sp, d: W.listener_top_songs_by_plays(sp, d), S.render(S.TOP_SONGS_BY_PLAYS, AS_OF, 5, True)),
    ("artists", lambda sp, d: W.top_artists(sp, d), S.render(S.TOP_ARTISTS, AS_OF, 5)),
    ("artists_l", lambda sp, d: W.listener_top_artists(sp, d), S.render(S.TOP_ARTISTS, AS_OF, 5, True)),
    ("albums", lambda sp, d: W.top_albums(sp, d), S.render(S.TOP_ALBUMS, AS_OF, 10)),
    ("albums_l", lambda sp, d: W.listener_top_albums(sp, d), S.render(S.TOP_ALBUMS, AS_OF, 10, True)),
    ("art", lambda sp, d: W.top_albums_with_art(sp, d), S.render(S.TOP_ALBUMS_WITH_ART, AS_OF, 3)),
    ("art_l", lambda sp, d: W.listener_top_albums_with_art(sp, d), S.render(S.TOP_ALBUMS_WITH_ART, AS_OF, 4, True)),
    ("decades", lambda sp, d: W.top_decades(sp, d), S.render(S.TOP_DECADES, AS_OF)),
    ("decades_l", lambda sp, d: W.listener_top_decades(sp, d), S.render(S.TOP_DECADES, AS_OF, per_listener=True)),
    ("track_decades", lambda sp, d: W.track_decades(sp, d), S.TRACK_DECADES),
    ("dance", lambda sp, d: W.top_danceable(sp, d), S.rank_by_measure(AS_OF, "danceability", 5, False)),
    ("dance_l", lambda sp, d: W.listener_top_danceable(sp, d), S.rank_by_measure(AS_OF, "danceability", 5, False, True)),
    ("loud", lambda sp, d: W.top_loudness(sp, d), S.rank_by_measure(AS_OF, "loudness", 5, True)),
    ("loud_l", lambda sp, d: W.listener_top_loudness(sp, d), S.rank_by_measure(AS_OF, "loudness", 5, True, True)),
    ("valence", lambda sp, d: W.top_valence(sp, d), S.rank_by_measure(AS_OF, "valence", 10, False)),
    ("valence_l", lambda sp, d: W.listener_top_valence(sp, d), S.rank_by_measure(AS_OF, "valence", 10, False, True)),
    ("dance_art", lambda sp, d: W.top_danceable_with_art(sp, d), S.render(S.TOP_DANCEABLE_WITH_ART, AS_OF, 5)),
    ("dance_art_l", lambda sp, d: W.listener_top_danceable_with_art(sp, d),
     S.render(S.TOP_DANCEABLE_WITH_ART, AS_OF, 5, True)),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, data_root, name, job, sql):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert_same(job(spark, tables), tables, sql)


def test_reports_on_the_enriched_week_equal_plain_reports(spark, data_root):
    from replaylab.operators import reports as RO
    from replaylab.sources.tables import TableFolder
    from tests.oracle import spark_rows

    t = TableFolder(spark, f"{data_root}/odd")
    plain = RO.plays_in_window(t.plays(), AS_OF)
    rich = RO.enrich_window(plain, t.artists(), t.albums(), t.audio_features())
    by = ("listener_id",)
    for report in (
        lambda w: RO.top_songs_by_plays(w, t.artists(), 5, by),
        lambda w: RO.top_artists(w, t.artists(), 5, by),
        lambda w: RO.top_albums(w, t.albums(), 10, by),
        lambda w: RO.top_albums_with_art(w, t.albums(), 4, by),
        lambda w: RO.top_decades(w, t.albums(), by),
        lambda w: RO.top_loudness(w, t.artists(), t.audio_features(), 5, True, by),
        lambda w: RO.top_danceable_with_art(w, t.artists(), t.audio_features(), t.albums(), 5, by),
    ):
        assert spark_rows(report(rich)) == spark_rows(report(plain))


def test_listener_rows_equal_the_report_on_that_listeners_plays(spark, data_root):
    from pyspark.sql import functions as F

    from replaylab.operators import reports as RO
    from replaylab.sources.tables import TableFolder
    from tests.oracle import spark_rows

    t = TableFolder(spark, f"{data_root}/odd")
    window = RO.plays_in_window(t.plays(), AS_OF)
    busiest = [r.listener_id for r in window.groupBy("listener_id").count()
               .orderBy(F.desc("count"), "listener_id").limit(3).collect()]
    reports = [
        lambda w, by: RO.top_songs_by_minutes(w, 5, by),
        lambda w, by: RO.top_artists(w, t.artists(), 5, by),
        lambda w, by: RO.top_decades(w, t.albums(), by),
        lambda w, by: RO.top_danceable_with_art(w, t.artists(), t.audio_features(), t.albums(), 5, by),
    ]
    for report in reports:
        per_listener = report(window, ("listener_id",))
        for lid in busiest:
            mine = per_listener.where(F.col("listener_id") == lid).drop("listener_id")
            alone = report(window.where(F.col("listener_id") == lid), ())
            assert spark_rows(mine) == spark_rows(alone)
