"""Song catalogue preparation: list parsing, artist genres, summaries and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.session import materialize
from replaylab.functions.columns import (artist_song_key, parse_artists, parse_genres, release_year_text,
                                         single_quoted_items)


def parsed_genre_lists(artist_genres: DataFrame) -> DataFrame:
    """artists as stored, genres parsed into an array (spaces -> underscores)."""
    return artist_genres.select("artists", parse_genres("genres").alias("genres"))


def parsed_artist_lists(catalog: DataFrame, mixed_quotes: bool = False) -> DataFrame:
    """id, name and the parsed artist list ``artists_upd`` of every catalogue row."""
    return catalog.select("id", "name", parse_artists("artists", mixed_quotes).alias("artists_upd"))


def unparsed_artist_rows(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The first k rows (by id) whose artist text holds no single-quoted name."""
    none_found = F.size(single_quoted_items(F.coalesce(F.col("artists"), F.lit("")))) == 0
    rows = catalog.where(none_found)
    others = [F.asc_nulls_last(c) for c in rows.columns if c != "id"]
    top = rows.orderBy(F.asc("id"), *others).limit(k)
    ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(F.asc("id"), *others)).cast("int"))
    return ranked.select("pos", "id", "name", "artists")


def number_sorted(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Number rows 1..n in a global sort order without gathering them in one task.

    The frame is range-partitioned and sorted; each row's index inside its
    partition comes from ``monotonically_increasing_id`` (partition id in the
    upper bits) and the partition's offset from a tiny per-partition count
    table. The numbered frame is materialised so the sort, the counts and the
    ids all come from one evaluation.
    """
    # A last sort key unique per input row lets range partitioning split runs of
    # equal keys (e.g. many copies of one row) across tasks; equal rows may swap.
    spread = df.withColumn("_tie", F.monotonically_increasing_id())
    tagged = materialize(spread.orderBy(*order, F.asc("_tie")).drop("_tie")
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "sorted")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(pos_col, F.col("_offset") + local + 1).drop("_pid", "_mid", "_offset")


def sorted_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue rows numbered by first-artist-plus-title, then release date, both descending."""
    keyed = catalog.select(
        "id", "name", "release_date",
        artist_song_key(parse_artists("artists"), F.col("name")).alias("artists_song"))
    order = [F.desc_nulls_last("artists_song"), F.desc_nulls_last("release_date"), F.asc("id")]
    return number_sorted(keyed, order).select("pos", "id", "name", "artists_song", "release_date")


def catalog_track_artists(catalog: DataFrame) -> DataFrame:
    """One row per (track row, parsed artist); an empty list gives one row with a NULL artist."""
    return catalog.select("id", F.explode_outer(parse_artists("artists")).alias("artist"))


def track_artist_genres(catalog: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Track artists joined to their genre lists by exact name; unmatched artists drop out."""
    genres = parsed_genre_lists(artist_genres).withColumnRenamed("artists", "artist")
    return catalog_track_artists(catalog).join(genres, "artist", "inner").select("id", "artist", "genres")


def track_genres(catalog: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Per track id with a matched artist, the sorted set of its artists' genres.

    Copies of a catalogue row are folded before the artists are exploded, and
    genres are made distinct per id before they are collected, so the list
    gathered per id is bounded by its number of distinct genres.
    """
    tracks = catalog.select("id", "artists").distinct()
    matched = track_artist_genres(tracks, artist_genres)
    pairs = matched.select("id", F.explode_outer("genres").alias("genre")).distinct()
    return pairs.groupBy("id").agg(F.array_sort(F.collect_list("genre")).alias("genres"))


def catalog_with_genres(catalog: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Every catalogue row with its consolidated genres (empty when none) and release-year text."""
    tg = track_genres(catalog, artist_genres)
    j = catalog.join(tg, "id", "left")
    return j.select(
        "id", "name", "artists", "release_date", "popularity",
        release_year_text("release_date").alias("year"),
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
    )


def value_positions(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with the 0-based range [start, end) they hold in sorted order.

    Equal values are counted map-side, the distinct values are range-sorted,
    and running counts come from per-partition offsets, so no task ever holds
    more than its share of the distinct values.
    """
    counts = (df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
              .groupBy("x").agg(F.count(F.lit(1)).alias("c")))
    tagged = materialize(counts.orderBy("x").withColumn("_pid", F.spark_partition_id()), "value-counts")
    totals = tagged.groupBy("_pid").agg(F.sum("c").alias("_n"))
    offsets = totals.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    running = F.sum("c").over(Window.partitionBy("_pid").orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    ends = tagged.withColumn("_run", running).join(F.broadcast(offsets), "_pid")
    return ends.select("x", "c", (F.col("_offset") + F.col("_run")).alias("end")).withColumn(
        "start", F.col("end") - F.col("c"))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles interpolated between neighbours at 0-based position q(n-1), as one row.

    Only the values at the two neighbouring positions of each quantile are
    picked out of the positioned distinct values; all NULL when there are none.
    """
    pos = value_positions(df, col)
    n = pos.agg(F.sum("c")).scalar()
    picks = []
    for q, name in zip(qs, names):
        at = F.lit(q) * (n - 1)
        lo, hi = F.floor(at), F.ceil(at)
        picks += [F.max(F.when((F.col("start") <= lo) & (lo < F.col("end")), F.col("x"))).alias(f"{name}_lo"),
                  F.max(F.when((F.col("start") <= hi) & (hi < F.col("end")), F.col("x"))).alias(f"{name}_hi"),
                  F.first(at - lo).alias(f"{name}_frac")]
    row = pos.agg(*picks)
    return row.select(*[(F.col(f"{m}_lo") + F.col(f"{m}_frac") * (F.col(f"{m}_hi") - F.col(f"{m}_lo"))).alias(m)
                        for m in names])


def describe(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of a numeric column.

    The quartiles are exact and computed without gathering the distinct
    values in one place (see :func:`exact_quantiles`).
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                   F.min(x).alias("min"), F.max(x).alias("max"), F.lit(1).alias("_one"))
    quartiles = exact_quantiles(df, col, (0.25, 0.5, 0.75), ("p25", "p50", "p75")).withColumn("_one", F.lit(1))
    return stats.join(quartiles, "_one").select("n", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_quartiles(df: DataFrame, col: str, rank_error: float = 0.001) -> DataFrame:
    """Quartiles within ``rank_error * n`` ranks of the exact ones, from a mergeable sketch.

    ``percentile_approx`` keeps a fixed-size summary per partition, so the
    cost does not grow with the number of distinct values.
    """
    accuracy = int(round(1.0 / rank_error))
    q = F.percentile_approx(F.col(col).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return df.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def lookup_tracks(catalog: DataFrame, col: str, value: Column | str) -> DataFrame:
    """All rows whose ``col`` equals ``value`` exactly (NULL never matches)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return catalog.where(F.col(col) == v)
