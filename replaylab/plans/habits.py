"""Jobs on listening habits: daily totals, sessions, and which song follows which."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.operators import loads as L
from replaylab.operators import sessions as S
from replaylab.operators.daily_totals import DailyTotals
from replaylab.plans.ingest import land, snapshot_warehouse
from replaylab.session import materialize, scratch_path
from replaylab.sources.tables import TableFolder
from replaylab.sources.warehouse import Warehouse


def add_plays(polls: DataFrame, warehouse: Warehouse, totals: DailyTotals) -> int:
    """Store the new plays of ``polls`` and count the dates they fall on afresh; returns their number.

    If a run stops between the two steps, ``totals.add(warehouse.read("plays"))`` makes up for it.
    """
    fresh = L.plays_to_load(land(polls)[0], warehouse.read("plays"))
    fresh = materialize(fresh.withColumn("date_time_inserted", F.localtimestamp()), "new-plays")
    n = fresh.count()
    if n:
        warehouse.append("plays", fresh)
        totals.add(warehouse.read("plays"), fresh)
    return n


def daily_play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the stored plays by date, brought up to date with the landed polls."""
    warehouse = snapshot_warehouse(spark, tables_dir)
    totals = DailyTotals(spark, scratch_path(spark, "daily-totals"))
    totals.add(warehouse.read("plays"))
    add_plays(TableFolder(spark, tables_dir).polls(), warehouse, totals)
    return totals.current()


def listening_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = S.GAP_MINUTES) -> DataFrame:
    """Each listener's plays as sessions, split wherever more than the gap lies between two plays."""
    return S.listening_sessions(TableFolder(spark, tables_dir).plays(), gap_minutes)


def songs_played_next(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The songs most often played right after each song."""
    return S.songs_played_next(TableFolder(spark, tables_dir).plays(), k)
