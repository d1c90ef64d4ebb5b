"""Reports called by name from SQL equal the DataFrame reports."""

from __future__ import annotations

import pytest

from replaylab.plans import sql_functions as Q
from replaylab.plans import weekly as W
from tests.oracle import spark_rows

DAY = W.REPORT_DATE
PAIRS = [
    ("hours_listened", lambda sp, d: W.hours_listened(sp, d)),
    ("listener_hours_listened", lambda sp, d: W.listener_hours_listened(sp, d)),
    ("top_songs_by_minutes", lambda sp, d: W.top_songs_by_minutes(sp, d)),
    ("listener_top_songs_by_minutes", lambda sp, d: W.listener_top_songs_by_minutes(sp, d)),
    ("top_songs_by_plays", lambda sp, d: W.top_songs_by_plays(sp, d)),
    ("listener_top_songs_by_plays", lambda sp, d: W.listener_top_songs_by_plays(sp, d)),
    ("top_artists", lambda sp, d: W.top_artists(sp, d)),
    ("listener_top_artists", lambda sp, d: W.listener_top_artists(sp, d)),
    ("top_albums", lambda sp, d: W.top_albums(sp, d)),
    ("listener_top_albums", lambda sp, d: W.listener_top_albums(sp, d)),
    ("top_albums_with_art", lambda sp, d: W.top_albums_with_art(sp, d)),
    ("listener_top_albums_with_art", lambda sp, d: W.top_albums_with_art(sp, d, k=3, by=("listener_id",))),
    ("top_decades", lambda sp, d: W.top_decades(sp, d)),
    ("listener_top_decades", lambda sp, d: W.listener_top_decades(sp, d)),
    ("top_danceable", lambda sp, d: W.top_danceable(sp, d)),
    ("listener_top_danceable", lambda sp, d: W.listener_top_danceable(sp, d)),
    ("top_loudness", lambda sp, d: W.top_loudness(sp, d)),
    ("listener_top_loudness", lambda sp, d: W.listener_top_loudness(sp, d)),
    ("top_valence", lambda sp, d: W.top_valence(sp, d)),
    ("listener_top_valence", lambda sp, d: W.listener_top_valence(sp, d)),
    ("top_danceable_with_art", lambda sp, d: W.top_danceable_with_art(sp, d)),
    ("listener_top_danceable_with_art", lambda sp, d: W.listener_top_danceable_with_art(sp, d)),
]


@pytest.fixture(scope="module")
def registered(spark, data_root):
    tables = f"{data_root}/odd"
    names = Q.register(spark, tables)
    return tables, names


@pytest.mark.parametrize("name,job", PAIRS, ids=[p[0] for p in PAIRS])
def test_sql_function_equals_dataframe_report(spark, registered, name, job):
    tables, names = registered
    assert name in names
    via_sql = spark.sql(f"SELECT * FROM {name}(DATE '{DAY.isoformat()}')")
    via_df = job(spark, tables)
    assert via_sql.columns == via_df.columns
    assert spark_rows(via_sql) == spark_rows(via_df)
