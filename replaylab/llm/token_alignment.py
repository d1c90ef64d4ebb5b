"""Aligning the tokens that two tokenizers make of the same texts.

Texts are encoded batch by batch, and everything after that is done on Arrow columns:
the token lists are flattened with the number of their text, the lengths of the
tokens summed up within each text, and a hash join on text and end finds the places
where tokens of both tokenizers end together. Those places cut a text into groups of
tokens that cover the same bytes. Which tokens end together how often is counted in
each batch and summed up by Spark.

Two tokens can only end together if one is the end of the other. So there are no more
such pairs than the vocabularies have bytes, whatever the size of the corpus: about a
million, which every task can hold.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.arrow_batches import slices

# The encoders run in Python workers, which need not have this package installed:
# ship it with the tasks by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text, and links, handled at once in a task.
SLICE_BYTES, SLICE_LINKS = 1 << 18, 1 << 17
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, groups string, linked_a array<int>, linked_b array<int>"


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """The bytes of each token of a byte-level BPE vocabulary, with its id.

    The file writes bytes as characters: printable ones as they are, the others as
    the characters from 256 on, in order. Ids must follow the order of the merges.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in stored["model"]["merges"]]
    order = [stored["model"]["vocab"][token] for token in merges]
    if stored["model"]["type"] != "BPE" or order != sorted(order):
        raise ValueError(f"{path} is not a byte-level BPE whose ids follow its merges")
    return ranks


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())]


def _faithful(lists: pa.ListArray, vocabulary: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Which texts are exactly what their tokens spell."""
    spelled = vocabulary.take(lists.flatten())
    data = memoryview(spelled.buffers()[2] or b"").cast("B")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy())])[lists.offsets.to_numpy()]
    return np.array([data[a:b] == text for a, b, text in zip(ends, ends[1:], texts)], bool)


def _ends(lists: pa.ListArray, lengths: pa.Array, name: str) -> pa.Table:
    """One row per token: text, end (bytes of the text up to there), and the token's id and place under ``name``."""
    tokens, parents = lists.flatten(), pc.list_parent_indices(lists)
    total = pc.cumulative_sum(lengths.take(tokens))
    before = pa.array(np.concatenate([[0], total.to_numpy()])[lists.offsets.to_numpy()[:-1]])
    return pa.table({"text": parents, "end": pc.subtract(total, before.take(parents)), name: tokens, f"{name}_at": np.arange(len(tokens))})


def _grouped(tokens: pa.Array, last: pa.Array) -> pa.Array:
    """The ids of each group, comma-joined; ``last`` has the place of each group's last token."""
    offsets = np.concatenate([[0], last.to_numpy() + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.cast(pa.string())), ",")


def _align(ranks, model):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        by_id = {i: token for token, i in ranks.value.items()}
        spelled_a = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        spelled_b = pa.array(_piece_bytes(pieces), pa.large_binary())
        lengths_a, lengths_b = pc.binary_length(spelled_a), pc.binary_length(spelled_b)
        kind = pa.list_(pa.int32())
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                texts = [t or "" for t in part.column(0).to_pylist()]
                a = pa.array([encoder.encode_ordinary(" " + t) if t else [] for t in texts], kind)
                b = pa.array(pieces.encode(texts, num_threads=1), kind)
                whole = [(" " + t).encode() if t else b"" for t in texts]
                faithful = _faithful(a, spelled_a, whole) & _faithful(b, spelled_b, whole)
                if not faithful.all():
                    kept = pa.array(faithful)
                    a, b = (pc.if_else(kept, x, pa.array([[]] * len(x), kind)) for x in (a, b))
                links = (_ends(a, lengths_a, "a").join(_ends(b, lengths_b, "b"), ["text", "end"], join_type="inner", use_threads=False)
                         .sort_by("a_at").combine_chunks())
                in_text = np.searchsorted(links["text"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
                column = {c: links[c].combine_chunks() if links.num_rows else pa.array([], pa.int32()) for c in ("a", "b", "a_at", "b_at")}
                groups = pc.binary_join_element_wise(_grouped(a.flatten(), column["a_at"]), _grouped(b.flatten(), column["b_at"]), "|")
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pc.list_value_length(a).cast(pa.int64()), pc.list_value_length(b).cast(pa.int64()),
                     pc.binary_join(pa.ListArray.from_arrays(in_text, groups), ";"),
                     *[pa.ListArray.from_arrays(in_text, column[c]) for c in ("a", "b")]],
                    ["doc_id", "n_a", "n_b", "groups", "linked_a", "linked_b"])
    return align


def align_tokens(documents: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, groups, linked_a and linked_b.

    A is a byte-level BPE (a JSON file), B a SentencePiece model; both are read where
    the job starts and sent to the tasks. By default they are ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. A encodes the text after a
    space, as B puts one there itself. Special tokens are never made.

    ``groups`` lists the ids that cover the same bytes: A's, ``|``, B's; groups are
    joined by ``;``. ``linked_a`` and ``linked_b`` hold the last ids of each group, which
    end together. A text that is NULL, empty or not spelled out exactly by the tokens
    of both has no tokens. Rows that repeat are aligned each; other columns are
    ignored. An empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    context = documents.sparkSession.sparkContext
    ranks = context.broadcast(byte_level_ranks(byte_level_path or os.path.join(folder, "byte_bpe_50k.json")))
    with open(pieces_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = context.broadcast(file.read())
    return documents.select("text", F.col("doc_id").cast("bigint").alias("doc_id")).mapInArrow(_align(ranks, model), ALIGNED)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, SLICE_LINKS):
            pairs = pa.table({"a": part.column(0).flatten(), "b": part.column(1).flatten()})
            yield from pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "links"]).to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, links): how often tokens a and b end together in all documents of ``aligned``."""
    partial = aligned.select("linked_a", "linked_b").mapInArrow(_count_pairs, "a int, b int, links bigint")
    return partial.groupBy("a", "b").agg(F.sum("links").alias("links"))


def _rate(table):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = table.value
        for batch in batches:
            for part in slices(batch, SLICE_LINKS):
                linked = part.column(0)
                at = np.searchsorted(keys, _pair_keys(linked.flatten().to_numpy(), part.column(1).flatten().to_numpy()))
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(linked).to_numpy())])
                sums = [np.concatenate([[0], np.cumsum(x[at])])[ends] for x in (best, counts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[2:], pa.array(np.diff(ends)), *[pa.array(np.diff(s)) for s in sums]],
                    [*part.schema.names[2:], "n_links", "n_best", "count_sum"])
    return rate


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) | b


def rate_alignments(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its lists of links replaced by n_links, n_best and count_sum.

    A link counts as often as its pair of ids is linked in all documents.
    ``count_sum`` adds up these counts; ``n_best`` is the number of links whose pair is
    the most frequent one of its B token, ties included.
    """
    table = pair_counts(aligned).toPandas()  # bounded by the vocabularies, see above
    table = table.assign(key=_pair_keys(table["a"].to_numpy(), table["b"].to_numpy())).sort_values("key")
    best = (table["links"] == table.groupby("b")["links"].transform("max")).to_numpy(np.int64)
    shared = aligned.sparkSession.sparkContext.broadcast((table["key"].to_numpy(), table["links"].to_numpy(np.int64), best))
    others = [f for f in aligned.schema if f.name not in ("linked_a", "linked_b")]
    result = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["n_links bigint", "n_best bigint", "count_sum bigint"])
    return aligned.select("linked_a", "linked_b", *[f"`{f.name}`" for f in others]).mapInArrow(_rate(shared), result)
