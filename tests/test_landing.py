"""Polls are read once per load, measures are looked up by bucket, and lines that can't be parsed are kept."""

from __future__ import annotations

import re

from replaylab.operators.audio import MeasureLookup, one_response_per_song
from replaylab.operators.polls import landed_items
from replaylab.sources.tables import TableFolder

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_reads_only_the_buckets_asked_for(spark, data_root, scratch):
    responses = TableFolder(spark, f"{data_root}/odd").audio_responses()
    expected = one_response_per_song(responses)
    # Added in two parts, with repeats: the least row of each song counts.
    lookup = MeasureLookup(spark, f"{scratch}/measures").add(responses.where("song_id < 'm'")).add(responses)
    found = lookup.of(expected.select("song_id"))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    one = expected.select("song_id").limit(1).collect()
    single = lookup.of(spark.createDataFrame(one + [("no such song",)], "song_id string"))
    assert [r.song_id for r in single.collect()] == [one[0].song_id]
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (IN|=)", _plan(single))


def _landed_as_json(spark, data_root, scratch):
    """Landed tables as JSON Lines, each with two broken lines made up for the test."""
    t = TableFolder(spark, f"{data_root}/sf0.001")
    broken = ['{"poll_id": 1, "items": [{"played_at": "2024-', "no json at all"]
    for name, table in (("polls", t.polls()), ("responses", t.audio_responses())):
        table.write.option("timestampFormat", TIMESTAMPS).json(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/broken.json", "w") as file:
            file.write("\n".join(broken + broken[:1]))
    return t, broken
