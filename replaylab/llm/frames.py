"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_RUN = r"[^\x20\x09-\x0D]+"


def record(df: DataFrame) -> Column:
    """The whole row as one struct, so that helper columns never clash with its columns."""
    return F.struct("*").alias("record")


def unpack(df: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``record`` plus ``results``; a result replaces an input column of the same name."""
    taken = {name.lower() for name in results}
    fields = [F.col("record").getField(name).alias(name)
              for name in df.schema["record"].dataType.names if name.lower() not in taken]
    return df.select(*fields, *[value.alias(name) for name, value in results.items()])


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
