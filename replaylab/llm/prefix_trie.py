"""The prefix trie of a set of conversations, by fixed-length block hashing.

Conversations that open with the same turns share a path from the root. Turns are
first taken in blocks of several, and conversations are grouped by the digests of
their successive blocks. A block that all who reach it share needs no further look:
its turns have the same members. Only where different blocks follow the same
opening are their turns compared one by one, once for each distinct block.

A prefix is named by combining a digest of every turn and its place, so that the
name at the end of a block is the same whether blocks or single turns led to it.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.llm.frames import WORD_RUN
from replaylab.session import materialize

# The digests of members are taken in Python workers, which need not have this
# package installed: ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_TURNS = 4
# Member ids joined into one text before they meet in the order of a node's members.
IDS_PER_PIECE = 256
NODE = "struct<a:bigint,b:bigint>"


def _xor(x: Column, y: Column) -> Column:
    return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"))


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """(conv_id, block, start, end, steps): the prefixes before and after each block of each conversation, and its turns."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    marked = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("x"), F.xxhash64(F.lit(2), *said).alias("y"),
        F.regexp_count(said[1], F.lit(WORD_RUN)).alias("words"))
    placed = marked.withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "x", "y")))
    mark = F.struct(F.xxhash64("depth", "x", "y").alias("a"), F.xxhash64("y", "x", "depth").alias("b"))
    blocks = (placed.select("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block"), "depth", mark.alias("mark"), "words")
              .groupBy("conv_id", "block").agg(
                  F.bit_xor("mark.a").alias("a"), F.bit_xor("mark.b").alias("b"),
                  F.sort_array(F.collect_list(F.struct("depth", "mark", "words"))).alias("steps")))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    ended = blocks.withColumn("end", F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b")))
    return ended.select("conv_id", "block", _xor(F.col("end"), F.struct("a", "b")).alias("start"), "end", "steps")


def _turns_of(blocks: DataFrame) -> DataFrame:
    """One row per turn of each distinct block: node, parent, depth, words and what is known of the block's members."""
    def after(n: Column) -> Column:
        return F.aggregate(F.slice("steps", F.lit(1), n), F.col("start"), lambda name, step: _xor(name, step["mark"]))

    turns = F.transform("steps", lambda step, i: F.struct(
        after(i + 1).alias("node"), after(i).alias("parent"), step["depth"].alias("depth"), step["words"].alias("words")))
    return blocks.select("conv_id", "n_convs", F.inline(turns))


def _sum_subtrees(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` (node, parent, values) with each value summed over the node and all below it.

    Every round adds what the nodes twice as far below have gathered, so a
    conversation of n turns takes about log2(n) rounds.
    """
    current = nodes.select("node", F.col("parent").alias("above"), *values)
    while True:
        current = materialize(current, "subtree-sums")
        if not current.where("above IS NOT NULL").limit(1).count():
            return current.drop("above")
        below = (current.where("above IS NOT NULL").groupBy(F.col("above").alias("node"))
                 .agg(*[F.sum(v).alias(f"more_{v}") for v in values]))
        further = current.select(F.col("node").alias("above"), F.col("above").alias("next"))
        current = (current.join(further, "above", "left").join(below, "node", "left")
                   .select("node", F.col("next").alias("above"),
                           *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text. The turns of a conversation are
    ordered by turn, NULL first; turns with the same number stand in a fixed order of
    their contents. A NULL role or text counts as empty. Rows without a conv_id are
    left out, and other columns are ignored. ``conversations`` (conv_id) may name
    further conversations, which have no turns and end at the root.

    Nodes: node (its name), parent (NULL for the root), depth, conv_id (least member),
    parent_conv_id, n_convs (members: conversations that start with this prefix),
    n_children, n_leaves (childless nodes at or below it) and saved_tokens (words that
    need not be read again if each shared turn at or below it is read once). Ends:
    conv_id and node. Without conversations both are empty.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be at least 1")
    blocks = materialize(_blocks(turns, block_turns), "turn-blocks")
    root = F.lit(0).cast("bigint")
    root = F.struct(root.alias("a"), root.alias("b"))
    ends = blocks.groupBy("conv_id").agg(F.max_by("end", "block").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        ends = named.join(ends, "conv_id", "full").select("conv_id", F.coalesce("node", root).alias("node"))
    ends = materialize(ends, "conversation-ends")

    distinct = materialize(blocks.groupBy("start", "end").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("steps").alias("steps")), "distinct-blocks")
    following = distinct.groupBy("start").agg(F.count("*").alias("following"))
    known = distinct.join(following, "start")
    alone = _turns_of(known.where("following = 1")).select("node", "parent", "depth", "words", "conv_id", "n_convs")
    apart = (_turns_of(known.where("following > 1")).groupBy("node", "parent", "depth", "words")
             .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    top = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
           .select(root.alias("node"), F.lit(None).cast(NODE).alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("words"), "conv_id", "n_convs"))
    nodes = materialize(alone.union(apart).union(top), "trie-nodes")

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))), "trie-nodes")
    sums = _sum_subtrees(counted.select(
        "node", "parent", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(sums, "node").join(parents, "parent", "left")
            .select("node", "parent", F.col("depth").cast("bigint").alias("depth"), "conv_id", "parent_conv_id",
                    "n_convs", "n_children", "n_leaves", "saved_tokens")), ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, which arrive node by node and in order."""
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node_a": a, "node_b": b, "digest": d.hexdigest()} for a, b, d in rows])

    rows: list[tuple] = []
    for batch in batches:
        if len(rows) > 1:  # the last node may go on in this batch
            yield packed(rows[:-1])
            rows = rows[-1:]
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and rows[-1][:2] == (a, b):
                rows[-1][2].update(b",")
            else:
                rows.append((a, b, hashlib.sha256()))
            rows[-1][2].update(ids.encode())
    if rows:
        yield packed(rows)


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of the comma-joined ids of the conversations that end at each node, in ascending order.

    Ids are joined in short pieces first, and the pieces are hashed as they stream
    by, so that a conversation with very many copies fits in memory.
    """
    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ordered = (pieces.select(F.col("node.a").alias("node_a"), F.col("node.b").alias("node_b"), "piece", "ids")
               .repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "piece").drop("piece"))
    return (ordered.mapInArrow(_digests, "node_a bigint, node_b bigint, digest string")
            .select(F.struct(F.col("node_a").alias("a"), F.col("node_b").alias("b")).alias("node"), "digest"))
