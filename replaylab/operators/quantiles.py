"""Quantiles of data that arrive in parts, from stored sketches that can be merged.

Every part of the data, such as one export or one year, is reduced to a sketch of a
few kilobytes when it is added. Quantiles of any selection of parts come from their
merged sketches, so earlier parts are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.sources.warehouse import read_partitions

# Size of a sketch: ranks are then within 1% of the number of values, with ample margin.
SKETCH_SIZE = 1600
SCHEMA = "part string, n bigint, sketch binary, version int"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


class QuantileStore:
    """Sketches of one numeric column under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _stored(self) -> DataFrame:
        return read_partitions(self.spark, self.path, SCHEMA)

    def add(self, rows: DataFrame, value: str, part: Column) -> None:
        """Sketch ``value`` for each ``part`` of ``rows``; a part that is stored already is replaced. NULL values don't count."""
        version = (self._stored().agg(F.max("version")).first()[0] or 0) + 1
        number = F.col(value).cast("double")
        (rows.where(number.isNotNull()).groupBy(part.cast("string").alias("part"))
         .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(number, F.lit(SKETCH_SIZE)).alias("sketch"))
         .withColumn("version", F.lit(version)).write.mode("append").parquet(self.path))

    def parts(self) -> DataFrame:
        """part, n and sketch of every part, as last added."""
        latest = self._stored().groupBy("part").agg(F.max_by(F.struct("n", "sketch"), "version").alias("row"))
        return latest.select("part", "row.n", "row.sketch")


def merged(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One sketch over all ``parts``, or over those of each group."""
    return parts.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def with_quartiles(sketches: DataFrame) -> DataFrame:
    """``sketches`` with p25, p50 and p75 in place of the sketch; each is a value that occurs. NULL where nothing was counted."""
    counted = F.col("n") > 0
    return sketches.withColumns({name: F.when(counted, F.kll_sketch_get_quantile_double("sketch", F.lit(q))) for name, q in QUARTILES.items()}).drop("sketch")
