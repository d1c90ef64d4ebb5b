"""Polls landed as a folder, plays without a readable time, rounding limits, and line breaks in exports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from replaylab.functions.columns import hours
from replaylab.operators.polls import first_plays
from replaylab.plans import streams
from replaylab.sources.tables import read_polls, read_track_catalog


def _folder_with(sf_small: str, scratch: str, polls) -> str:
    """The small tables with the polls as a folder of several files."""
    for name in os.listdir(sf_small):
        if name != "polls.parquet":
            os.symlink(f"{sf_small}/{name}", f"{scratch}/{name}")
    polls.repartition(3).write.parquet(f"{scratch}/polls.parquet")
    return scratch


def test_daily_counts_of_a_folder_equal_those_of_a_file(spark, sf_small, scratch):
    polls = read_polls(spark, f"{sf_small}/polls.parquet")
    folder = _folder_with(sf_small, scratch, polls)
    expected = streams.daily_listening_stream(spark, sf_small)
    found = streams.daily_listening_stream(spark, folder)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0


def test_daily_counts_without_polls_are_empty(spark, sf_small, scratch):
    folder = _folder_with(sf_small, scratch, read_polls(spark, f"{sf_small}/polls.parquet").limit(0))
    assert streams.daily_listening_stream(spark, folder).count() == 0


def test_items_without_a_readable_time_are_left_out(spark, sf_small):
    polls = read_polls(spark, f"{sf_small}/polls.parquet").limit(1)
    # Deliberately broken play times, made up for the test.
    for bad in (F.lit(None).cast("string"), F.lit("yesterday")):
        broken = polls.withColumn("items", F.transform("items", lambda i: i.withField("played_at", bad)))
        assert first_plays(broken).count() == 0
    assert first_plays(polls).count() > 0


def test_hours_are_rounded_once(spark):
    rows = spark.createDataFrame([(17_999,), (18_000,), (3_617_999,)], "ms long")
    assert [str(r[0]) for r in rows.select(hours("ms")).collect()] == ["0.00", "0.01", "1.00"]


def test_titles_with_line_breaks_survive_a_csv_export(spark, sf_small, scratch):
    catalog = read_track_catalog(spark, f"{sf_small}/track_catalog.parquet").limit(3)
    odd = catalog.withColumn("name", F.lit(' two\nlines, "quoted" '))
    odd.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv")
    back = read_track_catalog(spark, f"{scratch}/csv", fmt="csv")
    assert [r.name for r in back.collect()] == [' two\nlines, "quoted" '] * 3


def test_exports_without_line_breaks_are_read_in_parallel(spark, sf_mid, scratch):
    catalog = read_track_catalog(spark, f"{sf_mid}/track_catalog.parquet").where("name NOT LIKE '%\n%' OR name IS NULL")
    (catalog.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        back = read_track_catalog(spark, f"{scratch}/csv", fmt="csv")
        assert back.rdd.getNumPartitions() > 1
        text = [f.name for f in catalog.schema if f.dataType.typeName() == "string"]
        given = catalog.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
        assert back.exceptAll(given).count() == given.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
