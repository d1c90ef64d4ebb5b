"""Connected components of a graph given as pairs of integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.session import materialize

# Up to this number of links, the least neighbours are sent to every task, so that a node with
# very many links is spread over tasks. Counted, as links pack into files far smaller than their rows.
MAX_BROADCAST_LINKS = 200_000


def _point_to_least(edges: DataFrame, join: str = "merge") -> DataFrame:
    """Link every larger neighbour of a node to the least id among the node and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least.hint(join), "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b"))


def _gather_smaller(edges: DataFrame, join: str = "merge") -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    joined = down.join(least.hint(join), "a")
    return (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (two integer columns) with the least id it can reach.

    The two steps above alternate until each node points straight at the least
    id of its component; every round at least halves the longest path. Rounds are
    written to the shared checkpoint folder, so they survive lost executors. Pairs
    with a NULL end and pairs of equal ends are ignored; without pairs the result
    is empty.
    """
    a, b = edges.columns
    current = materialize(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a <> b").distinct(), "links")
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        join = "broadcast" if now[0] <= MAX_BROADCAST_LINKS else "merge"
        current = materialize(_gather_smaller(_point_to_least(current, join).distinct(), join), "links")
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
