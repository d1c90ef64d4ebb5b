"""Shared building blocks: first-row-per-key, ranked top-k, and key difference.

All of them are skew-safe: ``keep_first`` and ``new_rows`` aggregate or join
on the key with map-side partial aggregation, and ``top_k`` limits each
partition before the shuffle (``WindowGroupLimit``), so a key holding a large
share of the rows never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the least ``order`` tuple.

    ``min_by`` is a declarative aggregate, so copies of a key collapse in the
    map-side partial aggregation; ``dropDuplicates`` would keep an arbitrary row.
    Rows whose ``order`` tuple ties are treated as interchangeable.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in rest])
    rank = F.struct(*[F.col(c) for c in order])
    first = df.groupBy(*key).agg(F.min_by(packed, rank).alias("_first"))
    return first.select(*key, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, by: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """Rank rows by ``order`` (1 = first) and keep the first ``k``, overall or per ``by`` group.

    ``order`` must make the ranking total (break ties on the output columns)
    so the result is deterministic. ``k=None`` ranks every row.
    """
    by = list(by)
    if not by:
        if k is not None:
            # TakeOrderedAndProject: each partition keeps k rows, the driver merges k * partitions.
            df = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def new_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key matches no row of ``stored`` (exact comparison)."""
    return batch.join(stored.select(*key), list(key), "left_anti")
