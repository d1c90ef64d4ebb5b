"""Plan checks: reports stay in the JVM, the week filter reaches the scan, per-listener limits run early."""

from __future__ import annotations

import os

from replaylab.plans import weekly as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(W.plays_in_window(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters" in plan and "date_time_played" in plan.split("PushedFilters")[1].split("]")[0]


def test_reports_have_no_python_evaluation(spark, data_root):
    for job in (W.listener_top_songs_by_minutes, W.listener_top_danceable_with_art, W.top_decades):
        plan = _plan(job(spark, f"{data_root}/sf0.01"))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_per_listener_top_k_limits_before_the_shuffle(spark, data_root):
    df = W.listener_top_artists(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_new_plays_reads_only_the_batch_dates(spark, data_root, scratch):
    from replaylab.operators import loads as L
    from replaylab.plans.ingest import land
    from replaylab.sources.tables import TableFolder, read_warehouse_table
    t = TableFolder(spark, f"{data_root}/sf0.01")
    t.plays().write.partitionBy("play_date").parquet(f"{scratch}/plays")
    stored = read_warehouse_table(spark, f"{scratch}/plays", "plays")
    df = L.new_plays(t.polls(), stored)
    df.write.format("noop").mode("overwrite").save()
    assert "dynamicpruningexpression(play_date" in _plan(df)
    # The load takes the dates from its written items.
    df = L.plays_to_load(land(t.polls())[0], stored)
    df.write.format("noop").mode("overwrite").save()
    assert "dynamicpruningexpression(play_date" in _plan(df)
