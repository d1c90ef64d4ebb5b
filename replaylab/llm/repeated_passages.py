"""Passages that stand in several documents, or twice in one, with a count-min prefilter.

Every run of twenty words is a window. A first pass counts windows in a count-min
sketch: each task fills a sketch of its own, and the sketches are merged. A sketch
never counts too few, so a second pass need only group the windows that it takes for
repeated, exactly, to find where each of them stands first; no repeat is lost.
A last pass cuts the words of all later occurrences.

To keep the sketch small, a window is counted by the least hash among its runs of a
few words. Windows that overlap mostly share that run, and windows that are equal
have equal ones, so the count of the run is never below the count of the window.

Documents are ordered by doc_id; rows with the same doc_id and text count as one.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.arrow_batches import slices
from replaylab.session import materialize

# The passes run in Python workers, which need not have this package installed:
# ship it with the tasks by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 20
# The sketch has two rows of cells. Merged, a cell is one bit: met at least twice. So the
# sketch takes 128 MB at most, however large the corpus. It separates well up to some
# billions of words; beyond that more windows go through the exact pass.
SKETCH_ROWS, ROW_CELLS = 2, 1 << 29
# Cells that are merged and sent together.
CHUNK_CELLS = 1 << 22
MERGE_TASKS = 64
# Text and sketch cells handled at once in a task. Looking up the windows of a text takes
# many times its size, and each task holds the merged sketch besides.
SLICE_BYTES = 1 << 20
HELD_CELLS = 1 << 22

WHITE = np.zeros(256, bool)
WHITE[list(b" \t\n\x0b\x0c\r")] = True
# Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE, WORD_BASES = 0x9E3779B97F4A7C15, (0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
U = np.uint64


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that each bit depends on all bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> U(33))) * U(factor)
    return values ^ (values >> U(33))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, U)
    factors[:1] = 1
    return np.cumprod(factors, dtype=U)


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and the number of words before each text and in all."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, U), np.zeros(len(offsets), np.int64)
    inside = ~WHITE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    stops[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), U)
    at = 0
    while at < len(starts):  # a stretch of words at a time, as each byte takes several integers
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + (SLICE_BYTES >> 3), "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        sums = np.zeros(high - low + 1, U)
        np.cumsum((data[low:high].astype(U) + U(1)) * _powers(BYTE_BASE, high - low), out=sums[1:])
        inverse = _powers(pow(BYTE_BASE, -1, 1 << 64), high - low)
        first, last = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = _mixed((sums[last] - sums[first]) * inverse[first])
        at = to
    return hashes, np.searchsorted(starts, offsets)


def _runs(hashes: np.ndarray, width: int, base: int) -> np.ndarray:
    """The hash of every ``width`` neighbouring values, from those of half as many."""
    if width == 1:
        return hashes
    half = width // 2
    short = _runs(hashes, half, base)
    joined = short[:-half] * U(pow(base, half, 1 << 64)) + short[half:]
    return joined if width % 2 == 0 else joined[:-1] * U(base) + hashes[width - 1:]


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _windows(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows start, the run that stands for each, and the runs that stand for any, once for each place."""
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, U), np.zeros(0, U)
    run = max(1, width * 2 // 5)
    runs = np.maximum(_mixed(_runs(hashes, run, WORD_BASES[0])), U(1))  # 0 stands for none
    least = _extreme(runs, width - run + 1, np.minimum)
    whole = np.arange(width, len(hashes) + 1) <= np.repeat(firsts[1:], np.diff(firsts))[:len(least)]
    reach = np.concatenate([np.zeros(width - run, U), np.where(whole, least, U(0)), np.zeros(width - run, U)])
    chosen = runs[_extreme(reach, width - run + 1, np.maximum) == runs]
    return np.flatnonzero(whole), least[whole], chosen


def _cells(runs: np.ndarray, row: int) -> np.ndarray:
    return (_mixed(runs + U(row + 1)) & U(ROW_CELLS - 1)) + U(row * ROW_CELLS)


def _fill_sketch(width: int):
    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.concatenate(held)
        held.clear()
        cells.sort()
        thrice = np.zeros(len(cells), bool)
        thrice[2:] = cells[2:] == cells[:-2]
        cells = cells[~thrice]
        edges = np.searchsorted(cells, np.arange(0, SKETCH_ROWS * ROW_CELLS + 1, CHUNK_CELLS, np.uint32))
        chunks = np.flatnonzero(np.diff(edges))
        cells %= np.uint32(CHUNK_CELLS)
        parts = [cells[edges[chunk]:edges[chunk + 1]].tobytes() for chunk in chunks]
        return pa.RecordBatch.from_arrays([pa.array(chunks, pa.int32()), pa.array(parts, pa.binary())], ["chunk", "cells"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [np.zeros(0, np.uint32)], 0
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                runs = _windows(*_hashed_words(part.column(0)), width)[2]
                held += [_cells(runs, row).astype(np.uint32) for row in range(SKETCH_ROWS)]
                n += SKETCH_ROWS * len(runs)
                if n > HELD_CELLS:
                    yield pack(held)
                    held, n = [np.zeros(0, np.uint32)], 0
        yield pack(held)
    return fill


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each cell of each chunk: whether it was met twice or more in all sketches together."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, cells in zip(*(column.to_pylist() for column in batch.columns)):
            count = counts.setdefault(chunk, np.zeros(CHUNK_CELLS, np.uint8))
            cells = np.frombuffer(cells, np.uint32)
            again = np.zeros(len(cells), bool)
            again[1:] = cells[1:] == cells[:-1]
            once = cells[~again]
            count[once] = np.minimum(count[once] + 1, 2)
            count[cells[again]] = 2
    for chunk, count in counts.items():
        bits = zlib.compress(np.packbits(count > 1, bitorder="little").tobytes(), 1)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "bits": pa.array([bits], pa.binary())})


def _loaded(sketch: dict[int, bytes]) -> np.ndarray:
    bits = np.zeros(SKETCH_ROWS * ROW_CELLS // 8, np.uint8)
    for chunk, packed in sketch.items():
        bits[chunk * CHUNK_CELLS // 8:(chunk + 1) * CHUNK_CELLS // 8] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return bits


def _suspects(bits: np.ndarray, hashes: np.ndarray, firsts: np.ndarray, width: int) -> np.ndarray:
    """Where windows start that the sketch takes for repeated."""
    starts, runs, _ = _windows(hashes, firsts, width)
    for row in range(SKETCH_ROWS):
        cells = _cells(runs, row)
        met = (bits[cells >> U(3)] >> (cells & U(7)).astype(np.uint8)) & 1 == 1
        starts, runs = starts[met], runs[met]
    return starts


def _name_suspects(sketch, width: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _loaded(sketch.value)
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                hashes, firsts = _hashed_words(part.column(0))
                starts = _suspects(bits, hashes, firsts, width)
                if len(starts):
                    document = np.searchsorted(firsts, starts, "right") - 1
                    names = [pa.array(_mixed(_runs(hashes, width, base))[starts].view(np.int64)) for base in WORD_BASES]
                    yield pa.RecordBatch.from_arrays(
                        [*names, part.column(1).take(pa.array(document)), part.column(2).take(pa.array(document)),
                         pa.array(starts - firsts[document])], ["x", "y", "doc_id", "text_key", "start"])
    return name


def _cut_later(sketch, width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _loaded(sketch.value)
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                hashes, firsts = _hashed_words(part.column(0))
                later = np.zeros(len(hashes) + 1, bool)
                later[_suspects(bits, hashes, firsts, width)] = True
                kept = part.column(2)
                later[kept.flatten().to_numpy(zero_copy_only=False) + firsts[pc.list_parent_indices(kept).to_numpy()]] = False
                starts = np.flatnonzero(later)
                edges = np.zeros(len(hashes) + 1, np.int64)
                edges[starts] += 1
                edges[starts + width] -= 1
                stays = np.cumsum(edges) == 0
                texts, removed = [], []
                for text, first, end in zip(part.column(0).cast(pa.binary()).to_pylist(), firsts, firsts[1:]):
                    texts.append(b" ".join(compress((text or b"").split(), stays[first:end])))
                    removed.append(int(end - first - np.count_nonzero(stays[first:end])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(np.diff(firsts)), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])
    return cut


def cut_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the text without passages that stand earlier.

    A word goes if it lies in a window of ``window_words`` words that also starts
    earlier: in a document with a smaller doc_id, or further up in the same one. All
    windows are judged on the texts as given. The words that stay are joined by one
    space; words are separated by ASCII white space, and NULL has none. A NULL doc_id
    counts as the smallest; rows that share a doc_id are ordered by a hash of their
    text, and are cut alike if that is equal too. Other columns are ignored. An empty
    table gives an empty result.

    Windows are told apart by 128-bit hashes, texts of one doc_id by 64-bit ones.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    context = documents.sparkSession.sparkContext
    keyed = documents.select("text", F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"))
    sketches = keyed.select("text").mapInArrow(_fill_sketch(window_words), "chunk int, cells binary")
    merged = sketches.repartition(MERGE_TASKS, "chunk").mapInArrow(_merge_sketches, "chunk int, bits binary")
    sketch = context.broadcast({row.chunk: bytes(row.bits) for row in merged.collect()})  # 128 MB at most

    suspects = keyed.mapInArrow(_name_suspects(sketch, window_words), "x bigint, y bigint, doc_id bigint, text_key bigint, start bigint")
    first = suspects.groupBy("x", "y").agg(F.min(F.struct("doc_id", "text_key", "start")).alias("first"))
    kept = materialize(first.groupBy("first.doc_id", "first.text_key").agg(F.collect_list("first.start").alias("kept")), "first-windows")
    a, b = keyed.alias("a"), kept.alias("b")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_key") == F.col("b.text_key"))
    return (a.join(b, same, "left").select("a.text", "a.doc_id", "b.kept")
            .mapInArrow(_cut_later(sketch, window_words), "doc_id bigint, n_words bigint, n_removed bigint, text string"))
