"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority vote of the 64-bit hashes of a
document's word shingles. Two fingerprints are linked when they differ in at
most three bits. Cut into two halves, such a pair has one half that differs in
at most one bit, so every distinct fingerprint is indexed under each half as it
is and under each half with one bit left open; an equality join on those keys
finds every linked pair, and the number of differing bits verifies it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.components import connected_components
from replaylab.llm.frames import record
from replaylab.session import materialize

# The fingerprint function runs in Python workers, which need not have this
# package installed: ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
HALF = 32
# Shingles hashed before their votes are added up; bounds memory for long texts.
VOTE_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text; 0 for texts without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    ends = ends[width - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), VOTE_BLOCK):
        spans = zip(starts[at:at + VOTE_BLOCK].tolist(), ends[at:at + VOTE_BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """``text_fingerprint`` as a column."""
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(fingerprints, "long")(text)


def _open_keys(fingerprints: DataFrame, bit_value: int) -> DataFrame:
    """Index keys of each fingerprint: both halves as they are, and with each bit of ``bit_value`` left open."""
    return (fingerprints
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * HALF + 1))).alias("v"))
            .selectExpr("*", f"shiftrightunsigned(fingerprint, {HALF} * (v % 2)) & {(1 << HALF) - 1}L AS half", "v DIV 2 AS bit")
            .where((F.col("bit") == HALF) | (F.expr("shiftright(half, bit) & 1") == bit_value))
            .selectExpr("fingerprint", "node", "bit", f"IF(bit = {HALF}, half, half & ~shiftleft(1L, bit)) | shiftleft(CAST(v AS BIGINT), {HALF}) AS key"))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of nodes whose distinct ``fingerprint`` values differ in at most ``max_bits`` bits.

    Two halves suffice for up to three bits, as one half then differs in at most one.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one open bit find pairs of at most 3 differing bits")
    zero, one = _open_keys(fingerprints, 0).alias("x"), _open_keys(fingerprints, 1).alias("y")
    same_half_once = (F.col("x.bit") < HALF) | (F.col("x.fingerprint") < F.col("y.fingerprint"))
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    # Both sides hold dozens of keys for each fingerprint, which size estimates leave out: never broadcast them.
    return (zero.join(one.hint("merge"), (F.col("x.key") == F.col("y.key")) & same_half_once & near)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the least doc_id reachable over links between
    fingerprints, the document's own included. NULL and blank texts share
    fingerprint zero and are linked like any other. Repeated rows are linked as
    copies; rows without a doc_id take part but never name a component, which is
    NULL where no member has an id. An empty table gives an empty result.
    """
    marked = materialize(documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = linked_fingerprints(distinct, max_bits)
    components = connected_components(links)
    named = (distinct.join(components.hint("merge"), "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    # Compressed files of repeated fingerprints look small however many rows they hold, so neither side is broadcast.
    return (marked.join(named.hint("merge"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group only the row with the least doc_id stays.

    Of rows that share that doc_id one stays; rows without a doc_id come last.
    """
    rows = materialize(documents.select(record(documents), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "record.text"), shingle_words, max_bits)
    ids = rows.select("row", F.col("record.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    stays = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
             .groupBy("component_id").agg(first.alias("first")).select("first.row"))
    return rows.join(stays, "row", "left_semi").select("record.*")
