"""Catalogue preparation and content features against reference SQL and worked examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from replaylab.functions.columns import parse_artists, parse_genres
from replaylab.operators import catalog as C
from replaylab.plans import catalog as P
from replaylab.plans import catalog_sql as S
from tests.oracle import assert_same, duck_rows

CASES = [
    ("parsed_genre_lists", P.parsed_genre_lists, S.PARSED_GENRE_LISTS),
    ("parsed_artist_lists", P.parsed_artist_lists, S.PARSED_ARTIST_LISTS),
    ("unparsed_artist_rows", P.unparsed_artist_rows, S.UNPARSED_ARTIST_ROWS),
    ("sorted_catalog", P.sorted_catalog, S.SORTED_CATALOG),
    ("catalog_track_artists", P.catalog_track_artists, S.CATALOG_TRACK_ARTISTS),
    ("track_artist_genres", P.track_artist_genres, S.TRACK_ARTIST_GENRES),
    ("track_genres", P.track_genres, S.TRACK_GENRES),
    ("catalog_with_genres", P.catalog_with_genres, S.CATALOG_WITH_GENRES),
    ("popularity_summary", P.popularity_summary, S.POPULARITY_SUMMARY),
    ("lookup_catalog_track", P.lookup_catalog_track, S.LOOKUP_CATALOG_TRACK),
    ("genre_tfidf", P.genre_tfidf, S.GENRE_TFIDF),
    ("release_year_one_hot", P.release_year_one_hot, S.RELEASE_YEAR_ONE_HOT),
    ("scaled_audio_measures", P.scaled_audio_measures, S.SCALED_AUDIO_MEASURES),
    ("catalog_feature_set", P.catalog_feature_set, S.CATALOG_FEATURE_SET),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_catalog_query_matches_reference(spark, data_root, name, job, sql):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        assert_same(job(spark, tables), tables, sql)


def test_quoted_lists(spark):
    # Made-up list texts covering both quoting styles.
    df = spark.createDataFrame(
        [(1, "['A', 'B']"), (2, '["O\'Neil"]'), (3, "[]"), (4, '["O\'Neil", \'B\']'), (5, None)], "k int, t string")
    got = {r.k: (r.a, r.m) for r in df.select("k", parse_artists("t").alias("a"),
                                            parse_artists("t", mixed_quotes=True).alias("m")).collect()}
    assert got[1] == (["A", "B"], ["A", "B"])
    assert got[2] == (["O'Neil"], ["O'Neil"])
    assert got[3] == ([], [])
    assert got[4] == (['Neil", '], ["O'Neil", "B"])
    assert got[5] == ([], [])
    g = spark.createDataFrame([("['dance pop', 'k-pop']",)], "t string").select(parse_genres("t")).first()[0]
    assert g == ["dance_pop", "k-pop"]


def test_describe_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "popularity long")
    r = C.describe(df, "popularity").first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25) and r.n == 4


def test_approx_quartiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = P.popularity_quartiles_approx(spark, tables).first()
    values = sorted(v for (v,) in duck_rows(tables, "SELECT popularity FROM track_catalog WHERE popularity IS NOT NULL"))
    n = len(values)
    for q, v in zip((0.25, 0.5, 0.75), (got.p25, got.p50, got.p75)):
        lo, hi = values.index(v) + 1, n - values[::-1].index(v)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_tfidf_rows_have_unit_norm(spark, data_root):
    tf = P.genre_tfidf(spark, f"{data_root}/odd")
    norms = tf.groupBy("id").agg(F.sum(F.col("value") ** 2).alias("s")).collect()
    assert norms and all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in norms)


def test_sorted_catalog_positions_are_dense(spark, data_root):
    out = P.sorted_catalog(spark, f"{data_root}/sf0.01")
    n = out.count()
    assert out.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first() == (1, n, n)


def test_csv_exports_read_by_header(spark, data_root, scratch):
    from replaylab.sources.tables import read_artist_genres, read_track_catalog
    tables = f"{data_root}/odd"
    catalog = read_track_catalog(spark, f"{tables}/track_catalog.parquet")
    genres = read_artist_genres(spark, f"{tables}/artist_genres.parquet")
    # Exports put the columns in another order; the reader must go by the header.
    shuffled = list(reversed(catalog.columns))
    (catalog.select(*shuffled).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/tracks"))
    (genres.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/genres"))
    back = read_track_catalog(spark, f"{scratch}/tracks", fmt="csv")
    assert back.columns == catalog.columns
    filled = {c: "" for c in ("name", "artists", "release_date")}
    assert back.fillna(filled).exceptAll(catalog.fillna(filled)).count() == 0
    gback = read_artist_genres(spark, f"{scratch}/genres", fmt="csv")
    assert gback.exceptAll(genres).count() == 0 and genres.exceptAll(gback).count() == 0
