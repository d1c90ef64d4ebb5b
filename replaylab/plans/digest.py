"""Weekly digest jobs: the gathered digest, its HTML rendering, the posts and the backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from replaylab.operators import digest as D
from replaylab.operators import history as H
from replaylab.operators import reports as R
from replaylab.operators.daily_totals import week_of_totals
from replaylab.plans.ingest import load, snapshot_warehouse
from replaylab.plans.weekly import REPORT_DATE
from replaylab.session import materialize, scratch_path
from replaylab.sources.tables import TableFolder
from replaylab.sources.warehouse import TABLES, Warehouse

# Backfill range of the registered history jobs: every weekly report date of
# the stored history up to the scheduled report date.
HISTORY_FIRST = dt.date(2024, 1, 1)


def digest_of(tables: dict[str, DataFrame], as_of=REPORT_DATE) -> DataFrame:
    """The digest of every listener, from one deduplicated, dimension-joined copy of the week.

    The week's distinct plays, joined once to artists, albums and measures,
    are written to the shared folder: every section would otherwise repeat
    the de-duplication shuffle (each pushes its own join filters beneath it)
    and its own dimension joins.
    """
    return _digest_of_week(R.plays_in_window(tables["plays"], as_of), tables, as_of)


def digest_of_totals(totals: DataFrame, tables: dict[str, DataFrame], as_of=REPORT_DATE) -> DataFrame:
    """The same digest, added up from daily totals without reading single plays."""
    return _digest_of_week(week_of_totals(totals, as_of), tables, as_of)


def _digest_of_week(week: DataFrame, tables: dict[str, DataFrame], as_of) -> DataFrame:
    artists, albums, features = (R.one_per_key(tables[n]) for n in ("artists", "albums", "audio_features"))
    week = R.enrich_window(week, artists, albums, features)
    return D.weekly_digest(materialize(week, "week"), artists, albums, features, as_of)


def build_digest(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The digest of the stored tables in ``tables_dir``."""
    t = TableFolder(spark, tables_dir)
    return digest_of({name: t.warehouse(name) for name in TABLES}, as_of)


def weekly_refresh(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the landed polls, then build every listener's digest from the updated warehouse.

    Without a ``warehouse`` the new rows go to a fresh one on top of the stored
    tables, which stay as they are.
    """
    t = TableFolder(spark, tables_dir)
    warehouse = warehouse or snapshot_warehouse(spark, tables_dir)
    load(t.polls(), t.audio_responses(), warehouse)
    return digest_of({name: warehouse.read(name) for name in TABLES}, as_of)


def weekly_digest(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return build_digest(spark, tables_dir, as_of)


def weekly_digest_html(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Renders every listener's digest and writes one JSON record per listener to the new folder ``out_dir``."""
    rendered = D.digest_html(build_digest(spark, tables_dir, as_of), as_of)
    out_dir = out_dir or scratch_path(spark, "digests")
    rendered.write.mode("errorifexists").json(out_dir)
    return spark.read.schema(rendered.schema).json(out_dir)


def weekly_social_posts(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Renders the two weekly posts per listener and writes them to the new folder ``out_dir``."""
    t = TableFolder(spark, tables_dir)
    week = materialize(R.plays_in_window(t.plays(), as_of), "week")
    posts = D.social_posts(D.weekly_digest(week, t.artists(), t.albums(), t.audio_features(), as_of, sections=D.POST_SECTIONS))
    out_dir = out_dir or scratch_path(spark, "posts")
    posts.write.mode("errorifexists").json(out_dir)
    return spark.read.schema(posts.schema).json(out_dir)


def weekly_listening_history(spark: SparkSession, tables_dir: str, first=HISTORY_FIRST, last=REPORT_DATE) -> DataFrame:
    return H.weekly_hours_history(TableFolder(spark, tables_dir).plays(), first, last)


def weekly_top_songs_history(spark: SparkSession, tables_dir: str, first=HISTORY_FIRST, last=REPORT_DATE,
                             k: int = 5) -> DataFrame:
    return H.weekly_top_songs_history(TableFolder(spark, tables_dir).plays(), first, last, k)


def weekly_album_art_history(spark: SparkSession, tables_dir: str, first=HISTORY_FIRST, last=REPORT_DATE,
                             k: int = 4) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return H.weekly_album_art_history(t.plays(), t.albums(), first, last, k)


def publish_week(spark: SparkSession, tables_dir: str, out_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The scheduled weekly run: build the digest once, then write it, its HTML and the posts.

    Writes ``<out_dir>/digest`` (Parquet), ``<out_dir>/html`` and ``<out_dir>/posts`` (JSON
    records, one per listener or post) and returns the number of records in each. Every
    run needs folders of its own; existing ones are never replaced.
    """
    digest = materialize(build_digest(spark, tables_dir, as_of), "digest")
    outputs = {
        "digest": (digest, "parquet"),
        "html": (D.digest_html(digest, as_of), "json"),
        "posts": (D.social_posts(digest), "json"),
    }
    counts = []
    for name, (df, fmt) in outputs.items():
        df.write.mode("errorifexists").format(fmt).save(f"{out_dir}/{name}")
        counts.append((name, spark.read.format(fmt).load(f"{out_dir}/{name}").count()))
    return spark.createDataFrame(counts, "output string, records bigint")
