"""Jobs on names and links of albums and artists that change after they were stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replaylab.operators import loads as L
from replaylab.operators import names as N
from replaylab.session import materialize
from replaylab.sources.tables import TableFolder


def stale_dimension_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored albums and artists that the latest polls show under another name or link."""
    t = TableFolder(spark, tables_dir)
    return N.stale_names(N.stored_names(t.albums(), t.artists()), N.sightings(t.polls().union(t.later_polls())))


def dimension_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and link of albums and artists, with the time each was valid.

    The history is written for the first polls and then extended by the later ones.
    """
    t = TableFolder(spark, tables_dir)
    history = N.first_history(N.stored_names(t.albums(), t.artists()))
    for polls in (t.polls(), t.later_polls()):
        history = materialize(N.extend_history(history, N.sightings(polls)), "name-history")
    return history


def plays_with_names_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored or polled play with the album and artist name of its time."""
    t = TableFolder(spark, tables_dir)
    polled = L.new_plays(t.polls().union(t.later_polls()), t.plays())
    plays = t.plays().distinct().select(polled.columns).union(polled)
    return N.names_then(plays, dimension_name_history(spark, tables_dir))
