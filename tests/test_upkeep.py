"""Upkeep, trend and refresh jobs against reference SQL and against the jobs they build on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replaylab.plans import digest, sql_functions, upkeep, weekly
from replaylab.plans import upkeep_sql as S
from replaylab.plans.ingest import load
from replaylab.plans.weekly_sql import render
from replaylab.sources.tables import TableFolder
from tests.oracle import assert_same, spark_rows

JOBS = {
    "decades": (sql_functions.decade_trend_view, S.DECADE_TREND),
    "backlog": (upkeep.audio_request_backlog, S.AUDIO_REQUEST_BACKLOG),
    "coverage": (upkeep.poll_coverage, S.POLL_COVERAGE),
    "repaired": (upkeep.repaired_plays, S.REPAIRED_PLAYS),
    "audio": (upkeep.listener_audio_trend, S.LISTENER_AUDIO_TREND),
    "genres": (upkeep.listener_genre_profile, render(S.LISTENER_GENRE_PROFILE, weekly.REPORT_DATE)),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    job, sql = JOBS[name]
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_repair_and_quarantine_hold_exactly_the_stored_rows(spark, data_root, scratch):
    plays = TableFolder(spark, f"{data_root}/odd").plays()
    kept = upkeep.repaired_plays(spark, f"{data_root}/odd", f"{scratch}/out")
    both = kept.unionByName(spark.read.parquet(f"{scratch}/out/quarantine"))
    assert both.exceptAll(plays).count() == plays.exceptAll(both).count() == 0
    assert kept.count() == plays.select("listener_id", "unique_id").distinct().count()


def test_album_history_of_one_date_equals_that_weeks_report(spark, data_root):
    tables = f"{data_root}/odd"
    history = digest.weekly_album_art_history(spark, tables).where(F.col("as_of") == F.lit(weekly.REPORT_DATE))
    assert spark_rows(history.drop("as_of")) == spark_rows(weekly.listener_top_albums_with_art(spark, tables))


def test_every_report_function_answers(spark, data_root):
    found = {r.report for r in sql_functions.report_sql_functions(spark, f"{data_root}/sf0.001").select("report").distinct().collect()}
    assert found == set(sql_functions.register(spark, f"{data_root}/sf0.001"))


def test_forgotten_listeners_leave_no_rows(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    before = {n: spark.read.parquet(f"{tables}/{n}.parquet") for n in upkeep.LISTENER_TABLES}
    known = [r[0] for r in before["plays"].select("listener_id").distinct().orderBy("listener_id").limit(3).collect()]
    report = upkeep.forget_listeners(spark, tables, [*known, known[0], None, -5], f"{scratch}/new").collect()
    assert len(report) == 3 * 4 and {r.rows_removed for r in report if r.listener_id == -5} == {0}
    for name, rows in before.items():
        left, stay = spark.read.parquet(f"{scratch}/new/{name}.parquet"), rows.where(~rows.listener_id.isin(known))
        assert left.exceptAll(stay).count() == stay.exceptAll(left).count() == 0
        assert sum(r.rows_removed for r in report if r.table_name == name) == rows.count() - stay.count()
    assert {r.rows_removed for r in upkeep.forget_listeners(spark, f"{scratch}/new", known).collect()} == {0}
    assert upkeep.forget_listeners(spark, tables, []).count() == 0
