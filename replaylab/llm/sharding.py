"""Shards of shuffled documents by a two-pass external shuffle.

The first pass scatters the documents by a seeded hash into buckets small enough
for one task's memory. The second gives every bucket a Fisher-Yates permutation
of its rows. Buckets stand one after another in one global order, which is dealt
out to the shards in turn, so shard sizes differ by at most one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylab.llm.frames import record, unpack
from replaylab.session import materialize

BUCKET_BYTES = 16 << 20
# Bytes of a row besides its text.
ROW_BYTES = 64


def _bucket_table(rows: DataFrame, seed: int) -> DataFrame:
    """One row per bucket: bucket, the global position of its first row, and a permutation of its rows."""
    counts = rows.groupBy("bucket").agg(F.count("*").cast("int").alias("n"))
    # One row per bucket, not per document, passes through this running sum.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(counts.select("bucket", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "bucket-starts")
    # shuffle() draws from one generator per partition, so sorted rows in a fixed
    # number of partitions make its permutations repeatable.
    parts = max(1, math.ceil(starts.count() / 64))
    ordered = starts.repartition(parts, "bucket").sortWithinPartitions("bucket")
    return materialize(ordered.select("bucket", "start", F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), seed).alias("places")), "buckets")


def shuffle_into_shards(documents: DataFrame, shards: int = 16, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document with its ``shard`` (0 to shards - 1) and ``slot`` (its place there, without gaps from 0).

    The order depends on doc_id, text and seed only, so reruns on the same rows
    agree; equal rows are interchangeable. Rows with a NULL doc_id or text are
    placed like any other. Columns named shard or slot are replaced. An empty
    table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    total = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    scatter = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = documents.select(record(documents), scatter.alias("scatter")).withColumn("bucket", F.pmod(F.xxhash64("scatter"), F.lit(buckets)))
    table = _bucket_table(rows, seed)
    ranked = rows.withColumn("nth", F.row_number().over(Window.partitionBy("bucket").orderBy("scatter")))
    place = F.col("start") + F.element_at("places", F.col("nth"))
    placed = ranked.join(table, "bucket").withColumn("place", place)
    return unpack(placed, shard=F.pmod("place", F.lit(shards)).cast("int"), slot=F.floor(F.col("place") / shards).cast("long"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard under ``path``, its files in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
