"""Loading landed polls into the warehouse: the batch load and its building blocks."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from replaylab.operators import audio as A
from replaylab.operators import loads as L
from replaylab.operators import polls as P
from replaylab.operators.audio import MeasureLookup
from replaylab.session import materialize, scratch_path
from replaylab.sources.tables import MALFORMED_LINE, TableFolder
from replaylab.sources.warehouse import TABLES, Warehouse

log = logging.getLogger(__name__)

RESULT_SCHEMA = "table string, rows_added bigint"


def land(polls: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """The items of a batch of polls as one written table, and what was met on the way: items, skipped and malformed.

    The polls are read once; the counts are observed while the table is written.
    ``skipped`` items have no track id or no readable play time, ``malformed`` lines
    could not be parsed.
    """
    met = Observation()
    whole = F.col(MALFORMED_LINE).isNull()
    items = P.landed_items(polls).observe(
        met, F.count_if(whole).alias("items"), F.count_if(whole & F.col("unique_id").isNull()).alias("skipped"), F.count_if(~whole).alias("malformed"))
    return materialize(items, "landed-items"), met.get


def load(polls: DataFrame, responses: DataFrame | MeasureLookup, warehouse: Warehouse,
         inserted_at: Column | None = None) -> DataFrame:
    """Append the new rows of a batch of polls to all four tables; returns rows added per table.

    The polls are flattened once into a table of items, from which all four tables
    take their new rows. These are materialised (written to the shared checkpoint
    folder) and counted before they are appended: the anti join would otherwise be
    re-evaluated against a table that already holds them. The four tables
    depend only on their own stored keys, so they load as concurrent jobs.
    A rerun adds nothing; a rerun after a partial failure completes the
    missing tables. Lines that could not be parsed go to the warehouse's quarantine.
    """
    spark = polls.sparkSession
    items, met = land(polls)
    if met["malformed"]:
        warehouse.set_aside("polls", items.where(F.col(MALFORMED_LINE).isNotNull()).select(MALFORMED_LINE))
    set_aside_responses(responses, warehouse)
    stored = {t: warehouse.read(t) for t in TABLES}
    fresh = L.rows_to_load(items, responses, stored, inserted_at)

    def load_table(table: str) -> tuple[str, int]:
        rows = materialize(fresh[table], f"new-{table}")
        n = rows.count()
        if n:
            warehouse.append(table, rows)
        return table, n

    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        counts = list(pool.map(load_table, TABLES))
    log.info("landed %(items)d items, skipped %(skipped)d without a track id or a readable play time, set aside %(malformed)d malformed lines", met)
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def set_aside_responses(responses: DataFrame | MeasureLookup, warehouse: Warehouse) -> None:
    """Quarantine the lines of audio responses that could not be parsed."""
    if isinstance(responses, DataFrame) and MALFORMED_LINE in responses.columns:
        malformed = materialize(responses.where(F.col(MALFORMED_LINE).isNotNull()).select("song_id", MALFORMED_LINE), "unparsed-responses")
        warehouse.set_aside("audio_responses", malformed.select(MALFORMED_LINE))


def snapshot_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse in the shared scratch folder on top of the stored tables in ``tables_dir``."""
    t = TableFolder(spark, tables_dir)
    return Warehouse(spark, scratch_path(spark, "warehouse"), {n: t.path(n) for n in TABLES})


# Registered jobs over a folder of tables.

def poll_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.poll_items(TableFolder(spark, tables_dir).polls())


def poll_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.poll_plays(TableFolder(spark, tables_dir).polls())


def poll_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.poll_albums(TableFolder(spark, tables_dir).polls())


def poll_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.poll_artists(TableFolder(spark, tables_dir).polls())


def audio_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audio_feature_rows(TableFolder(spark, tables_dir).audio_responses())


def conformed_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.conformed_audio_features(TableFolder(spark, tables_dir).audio_responses())


def enriched_poll_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return A.enriched_poll_items(t.polls(), t.audio_responses())


def unrepeated_poll_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return A.unrepeated_enriched_items(t.polls(), t.audio_responses())


def new_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return L.new_plays(t.polls(), t.plays())


def new_albums(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return L.new_albums(t.polls(), t.albums())


def new_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return L.new_artists(t.polls(), t.artists())


def load_audio_features_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the measures of polled songs without stored ones; returns the appended rows."""
    t = TableFolder(spark, tables_dir)
    wh = snapshot_warehouse(spark, tables_dir)
    rows = L.new_audio_features(t.polls(), t.audio_responses(), wh.read("audio_features"))
    rows = materialize(rows, "new-audio_features")
    wh.append("audio_features", rows)
    return wh.appended("audio_features")


def ingest_polls_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the landed polls on top of the stored tables; returns rows added per table."""
    t = TableFolder(spark, tables_dir)
    return load(t.polls(), t.audio_responses(), snapshot_warehouse(spark, tables_dir))
