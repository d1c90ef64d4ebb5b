"""Audio-feature responses: flattening, rounding to stored decimals, lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaylab.functions.columns import conform_measure
from replaylab.operators.polls import distinct_polls
from replaylab.session import materialize
from replaylab.sources.schemas import MEASURES
from replaylab.sources.warehouse import read_partitions

AUDIO_EXPORT_MEASURES = ("acousticness", "danceability", "energy", "liveness", "loudness", "tempo", "valence")


def audio_feature_rows(responses: DataFrame) -> DataFrame:
    """song_id and the nine measures of element 0 of each distinct response that carries data.

    Empty responses and ``[null]`` give no row; NULL single measures are kept.
    """
    first = F.get(F.col("response"), 0)
    return (responses.distinct()
            .where(first.isNotNull())
            .select("song_id", *[first[m].alias(m) for m in MEASURES]))


def conform_audio_features(features: DataFrame) -> DataFrame:
    """Round each measure half away from zero to its declared decimal, by name."""
    return features.select("song_id", *[conform_measure(F.col(m), m).alias(m) for m in MEASURES])


def conformed_audio_features(responses: DataFrame) -> DataFrame:
    """Distinct rounded rows of the landed responses."""
    return conform_audio_features(audio_feature_rows(responses)).distinct()


def one_response_per_song(responses: DataFrame) -> DataFrame:
    """A lookup with exactly one measure row per song (the least row when responses disagree).

    Keeping the lookup unique means a join on it never multiplies plays.
    ``min`` of a struct folds map-side, so a song landed many times is cheap.
    """
    return least_measures(audio_feature_rows(responses))


def least_measures(rows: DataFrame) -> DataFrame:
    """One row of measures per song_id: the least."""
    packed = F.struct(*[F.col(m) for m in MEASURES])
    return (rows.groupBy("song_id").agg(F.min(packed).alias("m"))
            .select("song_id", *[F.col(f"m.{m}").alias(m) for m in MEASURES]))


def poll_song_items(polls: DataFrame) -> DataFrame:
    """listener_id, poll_id, pos, song_id of every distinct polled item with a track id."""
    # Song ids are picked before copies are removed, so only they are read and shuffled.
    songs = polls.select("listener_id", "poll_id", F.col("items.track.id").alias("song_ids"))
    return (distinct_polls(songs).select("listener_id", "poll_id", F.posexplode("song_ids").alias("pos", "song_id"))
            .where(F.col("song_id").isNotNull()))


def attach_measures(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Items joined to one measure row per song; items without measures drop out.

    An equi-join on song_id: adaptive execution broadcasts the lookup when it
    is small and splits hot songs when it is not.
    """
    return items.join(one_response_per_song(responses), "song_id", "inner").select(
        *[c for c in items.columns], *MEASURES)


def enriched_poll_items(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Every distinct polled item whose song has landed measures, with those measures."""
    return attach_measures(poll_song_items(polls), responses)


def unrepeated_enriched_items(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Enriched items, minus every row of a song repeated within its poll."""
    return attach_measures(unrepeated_poll_songs(poll_song_items(polls)), responses)


def unrepeated_poll_songs(items: DataFrame, repeats: str = "drop") -> DataFrame:
    """Drop every row of a song that occurs more than once within the same poll.

    ``repeats="first"`` keeps the first occurrence instead. The window is
    bounded by one poll (at most 50 items), so it never gathers a large group.
    """
    w = Window.partitionBy("poll_id", "song_id")
    if repeats == "drop":
        return items.withColumn("_n", F.count(F.lit(1)).over(w)).where("_n = 1").drop("_n")
    if repeats == "first":
        return (items.withColumn("_r", F.row_number().over(w.orderBy("pos")))
                .where("_r = 1").drop("_r"))
    raise ValueError("repeats must be 'drop' or 'first'")


def measures_to_load(items: DataFrame, responses: DataFrame | MeasureLookup, stored: DataFrame) -> DataFrame:
    """Rows to append to audio_features: songs of ``landed_items`` without stored measures.

    A song qualifies when it occurs exactly once in at least one poll, is not
    stored yet and has a response with data; measures are rounded to the
    table's decimals and written by name.
    """
    once = items.where("once").select("song_id").distinct()
    fresh = once.join(stored.select("song_id"), "song_id", "left_anti")
    found = responses.of(fresh) if isinstance(responses, MeasureLookup) else fresh.join(one_response_per_song(responses), "song_id")
    return conform_audio_features(found)


MEASURE_BUCKETS = 64


class MeasureLookup:
    """Measures by song, stored in buckets, so that a lookup of a few songs reads only their buckets.

    Responses are reduced to one row per song when they are added; nothing is
    aggregated again but the rows of the songs asked for. Responses can be added at any
    time; where several disagree, the least row counts, as in ``one_response_per_song``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = MEASURE_BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.schema = f"song_id string, {', '.join(f'{m} double' for m in MEASURES)}, bucket int"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("song_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def add(self, responses: DataFrame) -> MeasureLookup:
        rows = one_response_per_song(responses).where("song_id IS NOT NULL").withColumn("bucket", self._bucket())
        rows.repartition("bucket").sortWithinPartitions("bucket", "song_id").write.mode("append").partitionBy("bucket").parquet(self.path)
        return self

    def of(self, songs: DataFrame) -> DataFrame:
        """song_id and measures of the ``songs`` (song_id) that have any."""
        songs = materialize(songs.select("song_id"), "songs-to-look-up")
        buckets = [r.bucket for r in songs.select(self._bucket()).distinct().collect()]  # at most as many as there are buckets
        stored = read_partitions(self.spark, self.path, self.schema).where(F.col("bucket").isin(buckets))
        return least_measures(stored.join(songs, "song_id", "left_semi"))
