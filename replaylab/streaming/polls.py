"""Streaming loads: poll files are picked up as they land.

No watermark is used: a poll returns the latest plays however old they are,
so a play months late must still be accepted. Duplicates are absorbed by
idempotent writes (anti joins against the stored keys, or newer rows for the
affected dates), which also makes a replayed micro-batch harmless after
a restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replaylab.functions.columns import PLAY_TIME_ZONE, minutes
from replaylab.operators.audio import MeasureLookup
from replaylab.operators.polls import explode_items, fact_columns
from replaylab.operators.ranking import keep_first
from replaylab.plans.ingest import load, set_aside_responses
from replaylab.session import scratch_path
from replaylab.sources import schemas
from replaylab.sources.tables import landing_format
from replaylab.sources.warehouse import Warehouse, read_partitions


def read_poll_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll files of ``folder`` (optionally only names matching ``pattern``) as a stream."""
    reader = landing_format(spark.readStream, schemas.POLLS, fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def start_ingest(polls: DataFrame, responses: DataFrame | MeasureLookup, warehouse: Warehouse, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run the batch load on every micro-batch of a poll stream.

    Audio responses are stored by song once, before the stream starts (or come so
    stored); a micro-batch then reads only the buckets of the songs it adds.
    """
    if isinstance(responses, DataFrame):
        set_aside_responses(responses, warehouse)
        responses = MeasureLookup(warehouse.spark, scratch_path(warehouse.spark, "measures")).add(responses)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load(batch, responses, warehouse)

    writer = polls.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


DAILY_SCHEMA = "listener_id bigint, plays bigint, minutes decimal(18,2), batch_id bigint, play_date date"
CANDIDATE_SCHEMA = ("listener_id bigint, unique_id string, poll_id bigint, pos int, "
                    "duration_ms int, play_date date")


# Files that the rows of one date are spread over, by listener.
FILES_PER_DATE = 4


def _bucket() -> Column:
    return F.pmod(F.xxhash64("listener_id"), F.lit(FILES_PER_DATE))


def play_candidates(polls: DataFrame) -> DataFrame:
    """Every polled play with its sighting (poll_id, pos), local date and duration."""
    facts = fact_columns(explode_items(polls), PLAY_TIME_ZONE)
    return facts.select("listener_id", "unique_id", "poll_id", "pos", "duration_ms",
                        F.to_date("date_time_played").alias("play_date"))


def daily_counts(candidates: DataFrame) -> DataFrame:
    """Plays and minutes per listener and local date; each play counted once, from its first sighting."""
    first = keep_first(candidates, ["listener_id", "unique_id"], ["poll_id", "pos"])
    return (first.groupBy("listener_id", "play_date")
            .agg(F.count(F.lit(1)).alias("plays"), minutes(F.sum("duration_ms")).alias("minutes"))
            .select("listener_id", "plays", "minutes", "play_date"))


def unseen_sightings(candidates: DataFrame, logged: DataFrame) -> DataFrame:
    """Candidates that come before every logged sighting of the same play, or whose play is not logged yet."""
    key = ["listener_id", "unique_id"]
    earliest = logged.groupBy(*key).agg(F.min(F.struct("poll_id", "pos")).alias("seen"))
    return (candidates.join(earliest, key, "left")
            .where(F.col("seen").isNull() | (F.struct("poll_id", "pos") < F.col("seen"))).drop("seen"))


def current_daily_counts(daily: DataFrame) -> DataFrame:
    """listener_id, play_date, plays and minutes as the latest micro-batch that touched them left them."""
    latest = daily.groupBy("listener_id", "play_date").agg(F.max_by(F.struct("plays", "minutes"), "batch_id").alias("row"))
    return latest.select("listener_id", "play_date", "row.plays", "row.minutes")


def start_daily_counts(polls: DataFrame, sightings_path: str, daily_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep per-listener, per-date plays and minutes up to date from a poll stream.

    Each micro-batch appends the sightings it adds to a log partitioned by local
    date, then appends new rows for the listeners and dates it touched, counted
    from that log. Nothing stored is ever rewritten: :func:`current_daily_counts`
    reads the latest row of each. Plays that overlapping polls repeat are logged
    once. The result never depends on arrival order, and replaying a batch
    appends the same values. Both folders belong to one ``checkpoint``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = keep_first(play_candidates(batch), ["listener_id", "unique_id"], ["poll_id", "pos"]).persist()
        try:
            # The distinct local dates of one micro-batch: a short list (bounded by the
            # calendar), used as a static partition filter on the sightings log.
            dates = [r.play_date for r in candidates.select("play_date").distinct().collect()]
            if not dates:
                return

            def logged() -> DataFrame:
                return read_partitions(spark, sightings_path, CANDIDATE_SCHEMA).where(F.col("play_date").isin(dates))

            unseen = unseen_sightings(candidates, logged())
            unseen.repartition("play_date", _bucket()).write.mode("append").partitionBy("play_date").parquet(sightings_path)
            touched = candidates.select("listener_id", "play_date").distinct()
            daily = daily_counts(logged().join(touched, ["listener_id", "play_date"], "left_semi"))
            (daily.withColumn("batch_id", F.lit(batch_id)).repartition("play_date", _bucket())
             .write.mode("append").partitionBy("play_date").parquet(daily_path))
        finally:
            candidates.unpersist()

    writer = polls.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
