"""Readers for landed responses, warehouse tables and catalogue exports.

Every reader takes an explicit path. A path may name a Parquet file or
folder (the default), or a folder of JSON Lines / CSV files with ``fmt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaylab.sources import schemas


# Beside what a line of JSON holds, readers return the line itself if it can't be parsed.
MALFORMED_LINE = "malformed_line"


def landing_format(reader, schema: T.StructType, fmt: str):
    """Set up a batch or stream reader for landed files; JSON Lines get the column MALFORMED_LINE."""
    if fmt == "parquet":
        return reader.schema(schema).format(fmt)
    if fmt == "json":
        schema = T.StructType([*schema.fields, T.StructField(MALFORMED_LINE, T.StringType())])
        return reader.schema(schema).format(fmt).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED_LINE)
    raise ValueError(f"unsupported format {fmt!r}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; columns missing in the files come back NULL."""
    return landing_format(spark.read, schema, fmt).load(path)


def read_polls(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed poll responses: listener_id, poll_id, fetched_at, items."""
    return read_declared(spark, path, schemas.POLLS, fmt)


def read_audio_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed audio-feature responses: song_id, response."""
    return read_declared(spark, path, schemas.AUDIO_RESPONSES, fmt)


def read_warehouse_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One of the four warehouse tables, with its declared column types."""
    return read_declared(spark, path, schemas.WAREHOUSE[table])


def read_track_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The song catalogue export; CSV exports are read by header with declared types."""
    if fmt == "csv":
        return read_catalog_csv(spark, path, schemas.TRACK_CATALOG)
    return read_declared(spark, path, schemas.TRACK_CATALOG)


def read_artist_genres(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The artist-genre export; CSV exports are read by header with declared types."""
    if fmt == "csv":
        return read_catalog_csv(spark, path, schemas.ARTIST_GENRES)
    return read_declared(spark, path, schemas.ARTIST_GENRES)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the CSV files runs over several lines.

    Its first line then has an odd number of quotes, doubled ones included. Such files
    can only be parsed from their beginning, each by one task.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return spark.read.text(path).where(quotes % 2 == 1).limit(1).count() > 0


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a catalogue CSV export by its header row.

    Quoted fields use doubled quotes for a literal quote (``escape='"'``), as
    spreadsheet exports write them; Spark's default backslash escape would
    split names such as ``"O""Neil"``. With a schema, empty fields are NULL. Without a schema the column types are
    inferred, which costs an extra pass over the file. A file whose fields hold no line
    breaks is read by several tasks.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("multiLine", has_quoted_line_breaks(spark, path)).option("mode", "PERMISSIVE"))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    # Columns are matched by header name, never by position: read the text,
    # then cast each declared column by name (unparseable values become NULL).
    raw = reader.csv(path)
    return raw.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields])


class TableFolder:
    """A folder holding one ``<name>.parquet`` per table, as the jobs read them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def polls(self) -> DataFrame:
        return read_polls(self.spark, self.path("polls"))

    def later_polls(self) -> DataFrame:
        return read_polls(self.spark, self.path("later_polls"))

    def audio_responses(self) -> DataFrame:
        return read_audio_responses(self.spark, self.path("audio_responses"))

    def warehouse(self, table: str) -> DataFrame:
        return read_warehouse_table(self.spark, self.path(table), table)

    def plays(self) -> DataFrame:
        return self.warehouse("plays")

    def albums(self) -> DataFrame:
        return self.warehouse("albums")

    def artists(self) -> DataFrame:
        return self.warehouse("artists")

    def audio_features(self) -> DataFrame:
        return self.warehouse("audio_features")

    def track_catalog(self) -> DataFrame:
        return read_track_catalog(self.spark, self.path("track_catalog"))

    def song_links(self) -> DataFrame:
        return read_declared(self.spark, self.path("song_links"), schemas.SONG_LINKS)

    def artist_genres(self) -> DataFrame:
        return read_artist_genres(self.spark, self.path("artist_genres"))
