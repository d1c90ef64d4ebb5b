"""Poll flattening and incremental loads against their reference SQL, plus load laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replaylab.plans import ingest as I
from replaylab.plans import ingest_sql as S
from replaylab.plans import streams
from replaylab.sources.tables import TableFolder
from tests.oracle import assert_same, spark_rows

CASES = [
    ("poll_items", I.poll_items, S.POLL_ITEMS),
    ("poll_plays", I.poll_plays, S.POLL_PLAYS),
    ("poll_albums", I.poll_albums, S.POLL_ALBUMS),
    ("poll_artists", I.poll_artists, S.POLL_ARTISTS),
    ("audio_feature_rows", I.audio_feature_rows, S.AUDIO_FEATURE_ROWS),
    ("conformed_audio_features", I.conformed_audio_features, S.CONFORMED_AUDIO_FEATURES),
    ("enriched_poll_items", I.enriched_poll_items, S.ENRICHED_POLL_ITEMS),
    ("unrepeated_poll_songs", I.unrepeated_poll_songs, S.UNREPEATED_POLL_SONGS),
    ("new_plays", I.new_plays, S.NEW_PLAYS),
    ("new_albums", I.new_albums, S.NEW_ALBUMS),
    ("new_artists", I.new_artists, S.NEW_ARTISTS),
    ("load_audio_features_batch", I.load_audio_features_batch, S.LOAD_AUDIO_FEATURES_BATCH),
    ("ingest_polls_batch", I.ingest_polls_batch, S.INGEST_POLLS_BATCH),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_load_query_matches_reference(spark, data_root, name, job, sql):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert_same(job(spark, tables), tables, sql)


def test_second_load_adds_nothing(spark, data_root):
    tables = f"{data_root}/odd"
    t = TableFolder(spark, tables)
    wh = I.snapshot_warehouse(spark, tables)
    first = dict(spark_rows(I.load(t.polls(), t.audio_responses(), wh)))
    assert first["plays"] > 0
    again = dict(spark_rows(I.load(t.polls(), t.audio_responses(), wh)))
    assert set(again.values()) == {0}
    # Every stored key is unique after the load (the snapshot's own repeats aside).
    added = wh.appended("plays")
    assert added.count() == added.select("listener_id", "unique_id").distinct().count()


def test_stream_matches_batch(spark, data_root):
    tables = f"{data_root}/sf0.01"
    streamed = streams.ingest_polls_stream(spark, tables)
    assert_same(streamed, tables, S.INGEST_POLLS_STREAM)


def test_daily_stream_matches_reference(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert_same(streams.daily_listening_stream(spark, tables), tables, S.DAILY_LISTENING_STREAM)


def test_poll_items_keys_are_unique(spark, data_root):
    items = I.poll_items(spark, f"{data_root}/odd")
    assert items.count() == items.select("poll_id", "pos").distinct().count()
    assert items.where(F.col("pos") < 0).count() == 0
