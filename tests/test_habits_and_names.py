"""Daily totals, sessions and name histories against reference SQL, plus the laws they keep."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from replaylab.operators import names as N
from replaylab.operators import sessions as S
from replaylab.plans import habits, habits_sql, names, names_sql
from replaylab.sources.schemas import PLAYS
from replaylab.sources.tables import TableFolder
from tests.oracle import assert_same, spark_rows

CASES = [
    (habits.daily_play_totals, habits_sql.DAILY_PLAY_TOTALS),
    (habits.listening_sessions, habits_sql.LISTENING_SESSIONS),
    (habits.songs_played_next, habits_sql.SONGS_PLAYED_NEXT),
    (names.stale_dimension_names, names_sql.STALE_DIMENSION_NAMES),
    (names.dimension_name_history, names_sql.DIMENSION_NAME_HISTORY),
    (names.plays_with_names_then, names_sql.PLAYS_WITH_NAMES_THEN),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference(spark, data_root, job, sql):
    for folder in ("sf0.01", "odd"):
        assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def _plays(spark, times):
    rows = [(listener, f"{listener}-{i}", song, None, ms, None, at, None, None, None, at.date()) for i, (listener, at, song, ms) in enumerate(times)]
    return spark.createDataFrame(rows, PLAYS)


def test_sessions_run_on_over_several_days(spark):
    start, rng = dt.datetime(2024, 1, 1, 23, 50), random.Random(4)
    # Two days and more without a gap, then single plays; ties and repeats among them.
    times = [(1, start + dt.timedelta(minutes=30 * i), f"s{i % 7}", 90_000) for i in range(120)]
    at = start + dt.timedelta(days=5)
    for _ in range(400):
        at += dt.timedelta(minutes=rng.choice([0, 3, 29, 30, 31, 600]))
        times.append((rng.choice([1, 1, 2]), at, rng.choice("abc"), rng.choice([None, 61_000])))
    expected = {}
    for listener in (1, 2):
        last = None
        for _, t, song, ms in sorted((x for x in times if x[0] == listener), key=lambda x: x[1]):
            if last is None or t - last > dt.timedelta(minutes=30):
                songs = expected[listener, t] = []
            songs.append(song)
            last = t
    found = S.listening_sessions(_plays(spark, times).union(_plays(spark, times))).collect()
    assert {(r.listener_id, r.started_at): (r.plays, r.songs) for r in found} == {k: (len(v), len(set(v))) for k, v in expected.items()}


def test_stale_names_are_those_whose_history_ends_otherwise(spark, data_root):
    tables = f"{data_root}/sf0.01"
    t = TableFolder(spark, tables)
    last = names.dimension_name_history(spark, tables).where("valid_to IS NULL")
    stored = N.stored_names(t.albums(), t.artists())
    changed = stored.join(last.select("dimension", "id", F.struct("name", "url").alias("last")), ["dimension", "id"]).where(
        ~F.struct("name", "url").eqNullSafe(F.col("last")))
    assert spark_rows(changed.select("dimension", "id")) == spark_rows(names.stale_dimension_names(spark, tables).select("dimension", "id"))
