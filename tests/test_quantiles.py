"""Stored sketches against exact ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from replaylab.operators import quantiles as Q
from replaylab.plans.catalog import popularity_by_release_year
from replaylab.sources.tables import TableFolder


def assert_close(row, values):
    """Each quartile occurs among the values, within 1% of its rank."""
    values = sorted(values)
    assert row.n == len(values)
    for name, q in Q.QUARTILES.items():
        low, high = bisect_left(values, row[name]), bisect_right(values, row[name])
        assert low < high and low <= (q + 0.01) * len(values) and high >= (q - 0.01) * len(values)


def test_new_exports_update_quartiles_without_the_old_ones(spark, scratch):
    store = Q.QuantileStore(spark, f"{scratch}/sketches")
    assert Q.with_quartiles(Q.merged(store.parts())).first().p50 is None
    values = {}
    for export, (low, n) in {"first": (0, 200_000), "second": (150_000, 50_000), "third": (-9_000, 3_000), "first again": (7, 100_000)}.items():
        part = export.split()[0]
        rows = spark.range(low, low + n).select((F.col("id") * 7919 % 1_000_003).alias("x")).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
        store.add(rows, "x", F.lit(part))  # the same part again replaces what was known of it
        values[part] = [r.x for r in rows.where("x IS NOT NULL").collect()]
        assert_close(Q.with_quartiles(Q.merged(store.parts())).first(), [v for part in values.values() for v in part])
    for row in Q.with_quartiles(store.parts()).collect():
        assert_close(row, values[row.part])


def test_popularity_by_release_year(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        rows = TableFolder(spark, tables).track_catalog().where("popularity IS NOT NULL").select("release_date", "popularity").collect()
        found = {r.year: r for r in popularity_by_release_year(spark, tables).collect()}
        years = {(r.release_date or "unknown").split("-")[0] for r in rows}
        assert set(found) == years | {None}
        for year, row in found.items():
            assert_close(row, [r.popularity for r in rows if year in (None, (r.release_date or "unknown").split("-")[0])])
