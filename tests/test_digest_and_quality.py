"""Digest, renderings, backfills, warehouse checks, exports and database round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from replaylab.operators import digest as D
from replaylab.operators import reports as R
from replaylab.plans import digest as PD
from replaylab.plans.weekly import REPORT_DATE
from replaylab.sources import schemas
from tests.oracle import  spark_rows


def test_digest_sections_equal_listener_reports(spark, data_root):
    tables = f"{data_root}/sf0.01"
    digest = PD.weekly_digest(spark, tables)
    songs = digest.select("listener_id", F.inline("top_songs"))
    expected = R.top_songs_by_minutes(R.plays_in_window(spark.read.parquet(f"{tables}/plays.parquet"), REPORT_DATE),
                                      5, ("listener_id",))
    assert spark_rows(songs) == spark_rows(expected)


def _made_up_plays(spark):
    # Made-up warehouse rows: one listener, a title with HTML characters.
    plays = spark.createDataFrame(
        [(1, "s1-1", "s1", "<b>&", 120000, "u1", dt.datetime(2024, 3, 15, 10), "al1", "ar1",
          dt.datetime(2024, 3, 16), dt.date(2024, 3, 15)),
         (1, "s2-1", "s2", 'say "hi"', 60000, "u2", dt.datetime(2024, 3, 16, 10), "al1", "ar1",
          dt.datetime(2024, 3, 16), dt.date(2024, 3, 16))], schemas.PLAYS)
    albums = spark.createDataFrame([("al1", "A & B", "1999", "https://x.test/a?x=1&y=2", "https://x.test/c.jpg")],
                                   schemas.ALBUMS)
    artists = spark.createDataFrame([("ar1", "Art <i>", "https://x.test/ar1")], schemas.ARTISTS)
    features = spark.createDataFrame([("s1",) + (None,) * 9], schemas.AUDIO_FEATURES)
    return plays, albums, artists, features


def test_html_escapes_values_and_renders_existing_rows(spark):
    plays, albums, artists, features = _made_up_plays(spark)
    as_of = dt.date(2024, 3, 17)
    digest = D.weekly_digest(R.plays_in_window(plays, as_of), artists, albums, features, as_of)
    row = D.digest_html(digest, as_of).first()
    assert row.subject == "Weekly Roundup - 2024-03-17"
    assert "2024-03-11" in row.text and "2024-03-17" in row.text
    assert "&lt;b&gt;&amp;" in row.html and "<b>&" not in row.html
    assert "say &quot;hi&quot;" in row.html
    assert "Hours listened: 0.05" in row.html
    assert row.html.count("<img") == 1
    posts = {r.post_no: r.text for r in D.social_posts(digest).collect()}
    assert set(posts) == {1, 2}
    assert "0.05" in posts[1] and "1. <b>&" in posts[1] and "2. say \"hi\"" in posts[1]
    assert "https://x.test/a?x=1&y=2" in posts[2]


def test_digest_outputs_are_written(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    html = PD.weekly_digest_html(spark, tables, out_dir=f"{scratch}/html")
    posts = PD.weekly_social_posts(spark, tables, out_dir=f"{scratch}/posts")
    n = PD.weekly_digest(spark, tables).count()
    assert html.count() == n > 0
    assert posts.where("post_no = 1").count() == n
    assert glob.glob(f"{scratch}/html/*.json") and glob.glob(f"{scratch}/posts/*.json")


def test_publish_week_writes_all_outputs(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    counts = dict(spark_rows(PD.publish_week(spark, tables, f"{scratch}/week")))
    n = PD.weekly_digest(spark, tables).count()
    assert counts["digest"] == counts["html"] == n > 0
    assert counts["posts"] >= n
