"""Catalogue jobs over a folder holding the track and artist-genre exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.functions.columns import release_year_text
from replaylab.operators import catalog as C
from replaylab.operators import features as X
from replaylab.operators import quantiles as Q
from replaylab.operators.quantiles import QuantileStore
from replaylab.session import checkpoint_root, materialize, scratch_path
from replaylab.sources.tables import TableFolder


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def parsed_genre_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parsed_genre_lists(_tables(spark, tables_dir).artist_genres())


def parsed_artist_lists(spark: SparkSession, tables_dir: str, mixed_quotes: bool = False) -> DataFrame:
    return C.parsed_artist_lists(_tables(spark, tables_dir).track_catalog(), mixed_quotes)


def unparsed_artist_rows(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return C.unparsed_artist_rows(_tables(spark, tables_dir).track_catalog(), k)


def sorted_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return C.sorted_catalog(_tables(spark, tables_dir).track_catalog())


def catalog_track_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.catalog_track_artists(_tables(spark, tables_dir).track_catalog())


def track_artist_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return C.track_artist_genres(t.track_catalog(), t.artist_genres())


def track_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return C.track_genres(t.track_catalog(), t.artist_genres())


def catalog_with_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return C.catalog_with_genres(t.track_catalog(), t.artist_genres())


def popularity_summary(spark: SparkSession, tables_dir: str, col: str = "popularity") -> DataFrame:
    return C.describe(_tables(spark, tables_dir).track_catalog(), col)


def popularity_quartiles_approx(spark: SparkSession, tables_dir: str, col: str = "popularity") -> DataFrame:
    return C.approx_quartiles(_tables(spark, tables_dir).track_catalog(), col)


def popularity_by_release_year(spark: SparkSession, tables_dir: str, store: QuantileStore | None = None) -> DataFrame:
    """Tracks and approximate quartiles of popularity per release year, and over all years (year NULL).

    Each year is kept as a sketch in ``store``, from which the totals are merged.
    """
    store = store or QuantileStore(spark, scratch_path(spark, "popularity-sketches"))
    catalog = _tables(spark, tables_dir).track_catalog()
    store.add(catalog, "popularity", F.coalesce(release_year_text("release_date"), F.lit("unknown")))
    years = Q.with_quartiles(store.parts()).withColumnRenamed("part", "year")
    return Q.with_quartiles(Q.merged(store.parts())).where("n > 0").select(F.lit(None).cast("string").alias("year"), "n", *Q.QUARTILES).union(years)


def lookup_catalog_track(spark: SparkSession, tables_dir: str, col: str = "name", value=None) -> DataFrame:
    """Rows whose ``col`` equals ``value``; by default the catalogue's first title in code-point order."""
    catalog = _tables(spark, tables_dir).track_catalog()
    if value is None:
        value = catalog.select(F.min(col)).scalar()
    return C.lookup_tracks(catalog, col, value)


def genres_and_years(t: TableFolder) -> DataFrame:
    """id, genres and year of every catalogue row, written once: term weights read them several times."""
    tracks = C.catalog_with_genres(t.track_catalog(), t.artist_genres())
    return materialize(tracks.select("id", "genres", "year"), "genres")


def features_of(t: TableFolder) -> DataFrame:
    """All content features of the catalogue."""
    catalog = t.track_catalog()
    return X.feature_set(genres_and_years(t), X.float_columns(catalog), catalog)


def genre_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.genre_tfidf(genres_and_years(_tables(spark, tables_dir)))


def release_year_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    years = _tables(spark, tables_dir).track_catalog().select("id", release_year_text("release_date").alias("year"))
    return X.one_hot(years, "year", "year", 0.5)


def scaled_audio_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = _tables(spark, tables_dir).track_catalog()
    return X.minmax_scale(catalog, X.float_columns(catalog), 0.2)


def catalog_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_of(_tables(spark, tables_dir))
