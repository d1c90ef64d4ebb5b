"""Streams over poll files landing in rounds, out of order, with restarts from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from replaylab.plans import ingest_sql as S
from replaylab.sources.tables import TableFolder, read_polls
from replaylab.streaming import polls as ST
from tests.oracle import assert_same


def _land(polls, folder: str, groups: list[int]) -> None:
    """Land the polls whose poll_id falls in the given groups (of four) as new files."""
    part = polls.where(F.pmod(F.col("poll_id"), F.lit(4)).isin(groups))
    part.write.mode("append").parquet(folder)


def test_daily_stream_with_restarts_equals_reference(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    polls = read_polls(spark, TableFolder(spark, tables).path("polls"))
    landing = f"{scratch}/landing"
    for groups in ([3], [0, 2], [1]):
        _land(polls, landing, groups)
        stream = ST.read_poll_stream(spark, landing, max_files_per_trigger=1)
        ST.start_daily_counts(stream, f"{scratch}/sightings", f"{scratch}/daily", f"{scratch}/ckpt").awaitTermination()
    daily = ST.current_daily_counts(spark.read.schema(ST.DAILY_SCHEMA).parquet(f"{scratch}/daily"))
    assert_same(daily, tables, S.DAILY_LISTENING_STREAM)


def test_daily_stream_logs_repeated_plays_once(spark, data_root, scratch):
    polls = read_polls(spark, TableFolder(spark, f"{data_root}/sf0.001").path("polls"))
    landing = f"{scratch}/landing"
    for _ in range(2):
        _land(polls, landing, [0, 1, 2, 3])
        stream = ST.read_poll_stream(spark, landing)
        ST.start_daily_counts(stream, f"{scratch}/sightings", f"{scratch}/daily", f"{scratch}/ckpt").awaitTermination()
    log = spark.read.schema(ST.CANDIDATE_SCHEMA).parquet(f"{scratch}/sightings")
    assert log.count() == log.select("listener_id", "unique_id").distinct().count() > 0
