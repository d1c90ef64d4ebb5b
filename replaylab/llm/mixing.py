"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are dealt into blocks by a seeded hash. A source's target
fixes how many blocks are drawn, whole passes over the source first. The drawn
blocks are split among the output shards by a tree: at every node each half
receives a random share of every source's blocks, drawn without replacement, so
quotas add up exactly. Each shard then takes its own stretch of the source's
permuted blocks and shuffles their documents locally.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.frames import WORD_RUN, record, unpack
from replaylab.session import materialize

# The block drawing runs in Python workers, which need not have this package
# installed: ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS_PER_SOURCE = 4096
MAX_PASSES = 3
# A source of few documents is drawn anew up to so many times, until what it still
# misses is within this share of its target.
DRAWS = 200
CLOSE = 0.001


def source_targets(sizes: dict, weights: dict, total: float | None = None, max_passes: int = MAX_PASSES) -> dict:
    """Words to take from each source: shares of ``total`` by weight, none above ``max_passes`` times its size.

    What a source cannot give is shared out again among the others by weight.
    ``total`` is the size of all sources unless given.
    """
    left = float(sum(sizes.values()) if total is None else total)
    targets, open_sources = {}, [s for s in sizes if weights[s] > 0]
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if unit * weights[s] > max_passes * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(max_passes * sizes[s]) if full else unit * weights[s]
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return {s: targets.get(s, 0.0) for s in sizes}


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shards, sources): how many of each source's ``blocks`` each shard receives."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(blocks - drawn, shards - left, rng)])


def _draw_blocks(seed: int):
    def draw(blocks: pd.DataFrame) -> pd.DataFrame:
        """Whole passes over one source's blocks, then permuted blocks as long as they fit what is left."""
        blocks = blocks.sort_values("block")
        words, numbers = blocks["words"].to_numpy(), blocks["block"].to_numpy()
        size, target = int(words.sum()), float(blocks["target"].iloc[0])
        passes = int(target // size) if size else 0
        left = target - passes * size
        rng = np.random.default_rng([seed, int(blocks["source_no"].iloc[0])])
        drawn = [rng.permutation(len(words)) for _ in range(passes)]
        extra, missing = [], left
        for _ in range(DRAWS):
            chosen, open_words = [], left
            for i in rng.permutation(len(words)):
                if 0 < words[i] <= open_words:
                    chosen.append(i)
                    open_words -= words[i]
            if open_words < missing:
                extra, missing = chosen, open_words
            if missing <= CLOSE * target:
                break
        order = np.concatenate([*drawn, np.array(extra, dtype=np.int64)]).astype(np.int64)
        return pd.DataFrame({"source_no": blocks["source_no"].iloc[0], "block": numbers[order], "nth": np.arange(len(order))})
    return draw


def plan_mix(documents: DataFrame, weights: dict | None = None, shards: int = 16, seed: int = 29,
             max_passes: int = MAX_PASSES) -> DataFrame:
    """Every document as ``record`` with size, source_size, target and ``shards``: one entry per copy the mix takes.

    Sizes count words. Sources without a weight get 1, 2, 3 in turn, by code
    point, NULL last; sources and their targets, one row each, are the only
    thing held by the driver. Documents without words are never taken. Rows that
    repeat are drawn together. An empty table gives an empty result.
    """
    rows = documents.select(
        record(documents), F.col("source").alias("origin"), F.coalesce(F.regexp_count("text", F.lit(WORD_RUN)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS_PER_SOURCE)).alias("block"))
    spark = documents.sparkSession
    blocks = materialize(rows.groupBy("origin", "block").agg(F.sum("size").alias("words")), "source-blocks")
    sizes = {r["origin"]: r["words"] for r in blocks.groupBy("origin").agg(F.sum("words").alias("words")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (weights or {}).get(s, i % 3 + 1) for i, s in enumerate(names)}
    targets = source_targets(sizes, weights, max_passes=max_passes)
    sources = spark.createDataFrame(
        [(i, s, sizes[s], targets[s]) for i, s in enumerate(names)], "source_no int, name string, source_size long, target double")
    drawn = materialize(
        blocks.join(F.broadcast(sources), F.col("origin").eqNullSafe(F.col("name"))).select("source_no", "block", "words", "target")
        .groupBy("source_no").applyInPandas(_draw_blocks(seed), "source_no int, block long, nth long"), "drawn-blocks")
    counts = dict(drawn.groupBy("source_no").count().collect())
    quotas = split_quotas(np.array([counts.get(i, 0) for i in range(len(names))], dtype=np.int64), shards, np.random.default_rng(seed))
    ends = spark.createDataFrame([(i, np.cumsum(quotas[:, i]).tolist()) for i in range(len(names))], "source_no int, ends array<long>")
    taken = (drawn.join(F.broadcast(ends), "source_no")
             .select("source_no", "block", F.size(F.filter("ends", lambda end: end <= F.col("nth"))).alias("shard"))
             .groupBy("source_no", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    placed = rows.join(F.broadcast(sources), F.col("origin").eqNullSafe(F.col("name"))).join(taken, ["source_no", "block"], "left")
    return placed.select("record", "size", "source_size", "target",
                         F.when((F.col("size") > 0) & F.col("shards").isNotNull(), F.col("shards")).otherwise(F.array().cast("array<int>")).alias("shards"))


def mix_sources(documents: DataFrame, weights: dict | None = None, shards: int = 16, seed: int = 29,
                max_passes: int = MAX_PASSES) -> DataFrame:
    """The mixed corpus: one row per copy taken, with its ``shard`` and ``copy`` number, locally shuffled.

    See ``plan_mix`` for sizes, targets and odd rows.
    """
    plan = plan_mix(documents, weights, shards, seed, max_passes)
    copies = plan.select("record", F.posexplode("shards").alias("nth", "to_shard"))
    mixed = unpack(copies, shard=F.col("to_shard"), copy=F.col("nth"))
    return mixed.sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "copy"))
