"""Exact duplicates by deterministic block naming.

Each text, without its white space, is cut into blocks of fixed size. Sorting
the blocks gives equal ones the same integer name; then adjacent pairs of names
are named in the same way, level by level, until one integer is left for each
document. Names come from comparing contents, never from hashes, so two
documents share one exactly if their texts are equal.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.session import materialize

# The block cutter runs in Python workers, which need not have this package
# installed: ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 16384
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# at: number of the block among all; leader: the first equal block of the same
# batch, which alone carries the contents; facts about the document stand at its
# first block.
BLOCKS = pa.schema([
    ("document", pa.int64()), ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("text_sha256", pa.string()),
    ("n_blocks", pa.int32()), ("position", pa.int32()), ("at", pa.int64()), ("leader", pa.int64()), ("block", pa.binary())])
BLOCKS_DDL = ("document long, doc_id long, n_chars long, text_sha256 string, n_blocks int, position int, "
              "at long, leader long, block binary")


def _cut(block_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            leaders: dict[bytes, int] = {}
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                squeezed = text.encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)
                document, n = at, max(1, -(-len(squeezed) // block_bytes))
                for i in range(n):
                    block = squeezed[i * block_bytes:(i + 1) * block_bytes]
                    leader = leaders.setdefault(block, at)
                    first = (doc_id, len(text), hashlib.sha256(squeezed).hexdigest()) if i == 0 else (None, None, None)
                    rows.append((document, *first, n, i, at, leader, block if leader == at else None))
                    at += 1
                    held += block_bytes
                    if held > 1 << 26:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)], schema=BLOCKS)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)], schema=BLOCKS)
    return cut


def _name_documents(blocks: DataFrame) -> DataFrame:
    """(document, name): one integer per document of several blocks, naming adjacent pairs level by level."""
    level = blocks
    while level.where("position > 0").limit(1).count():
        pairs = level.groupBy("document", F.expr("position DIV 2").alias("position")).agg(
            F.min("at").alias("at"),
            F.max(F.expr("IF(position % 2 = 0, name, NULL)")).alias("left"),
            F.coalesce(F.max(F.expr("IF(position % 2 = 1, name, NULL)")), F.lit(-1)).alias("right"))
        pairs = materialize(pairs, "block-pairs")
        names = pairs.groupBy("left", "right").agg(F.min("at").alias("name"))
        level = materialize(pairs.join(names, ["left", "right"]).select("document", "position", "at", "name"), "block-names")
    return level.select("document", "name")


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty. Of equal texts the row with the longest original text stays,
    then the one with the least doc_id (rows without a doc_id last); of repeated
    rows exactly one stays. ``text_sha256`` is taken of the text without white
    space. An empty table gives an empty result.
    """
    source = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    cut = materialize(source.mapInArrow(_cut(block_bytes), BLOCKS_DDL), "blocks")
    # Sorting brings equal blocks together; the first of them names them all. Only
    # one copy per batch takes part, so a text held by a third of all rows does not
    # meet in one task.
    leaders = cut.where("block IS NOT NULL").selectExpr("leader", "block", "min(leader) OVER (PARTITION BY block) AS name")
    renamed = materialize(leaders.where("name <> leader").select("leader", "name"), "block-names")
    named = cut.drop("block").join(renamed, "leader", "left").withColumn("name", F.coalesce("name", "leader"))
    long_names = _name_documents(named.where("n_blocks > 1").select("document", "position", "at", "name"))
    heads = (named.where("position = 0").withColumnRenamed("name", "block_name").join(long_names, "document", "left")
             .withColumn("name", F.coalesce("name", "block_name")))
    order = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "document")
    # Only groups of several documents are written and joined back; read from a table
    # of their own, the documents of a very large group can be split among tasks.
    groups = materialize(heads.groupBy("n_blocks", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
                         .where("group_size > 1"), "copies")
    alone = F.col("best").isNull()
    return heads.join(groups, ["n_blocks", "name"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("document") == F.col("best.document"))).alias("kept"), "text_sha256")
