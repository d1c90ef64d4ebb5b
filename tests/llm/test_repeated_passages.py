"""Cutting repeated passages, against plain Python that compares all windows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from replaylab.llm import jobs, repeated_passages


def plain_cut(rows, width=20):
    """{doc_id: (n_words, n_removed, kept text)} of rows (doc_id, text) with different ids."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    seen, result = set(), {}
    for i in sorted(words):
        own, gone = words[i], set()
        for at in range(len(own) - width + 1):
            window = tuple(own[at:at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        kept = [w for n, w in enumerate(own) if n not in gone]
        result[i] = (len(own), len(gone), " ".join(kept))
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_against_all_windows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").distinct().collect()
    expected = {i: (n, m, hashlib.sha256(t.encode()).hexdigest()) for i, (n, m, t) in plain_cut(rows).items()}
    found = jobs.repeated_passages_cut(spark, tables).collect()
    assert {r.doc_id for r in found} == set(expected)
    assert all(tuple(r)[1:] == expected[r.doc_id] for r in found)


@pytest.mark.parametrize("width", [2, 3, 7])
def test_dense_repeats(spark, width):
    rng = random.Random(width)
    rows = [(i, rng.choice(" \n").join(rng.choice("abé") for _ in range(rng.randint(0, 60)))) for i in range(60)]
    found = repeated_passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), width)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_cut(rows, width)


def test_odd_rows(spark, odd_documents, no_documents):
    found = repeated_passages.cut_repeated_passages(odd_documents).collect()
    assert len(found) == odd_documents.count()
    by_id = {r.doc_id: r for r in found}
    assert (by_id[1].n_removed, by_id[2].n_removed, by_id[2].text, by_id[3].text) == (0, 40, "tail", "")
    assert (by_id[4].n_words, by_id[4].text) == (0, "")
    assert (by_id[9].n_removed, by_id[9].text) == (119_998, "long text")
    assert by_id[10].text == "" and by_id[None].text == "no id"
    assert repeated_passages.cut_repeated_passages(no_documents).collect() == []


def test_sketch_never_counts_too_few():
    rng = np.random.default_rng(3)
    hashes = rng.integers(1, 6, 4000).astype(np.uint64)
    firsts = np.array([0, 0, 1500, 1510, 4000])
    starts, runs, chosen = repeated_passages._windows(hashes, firsts, 10)
    windows = [hashes[s:s + 10].tobytes() for s in starts]
    counts = dict(zip(*np.unique(chosen, return_counts=True)))
    assert all(counts[run] >= windows.count(w) for run, w in zip(runs, windows))


def test_words_hash_alike_wherever_they_stand():
    texts = pa.array(["ab  cd", None, "", "cd", "ab\ncd ab"])
    hashes, firsts = repeated_passages._hashed_words(texts)
    assert firsts.tolist() == [0, 2, 2, 2, 3, 6]
    ab, cd = hashes[:2]
    assert ab != cd and hashes.tolist() == [ab, cd, cd, ab, cd, ab]


def test_memory_of_a_task_is_bounded():
    rng = np.random.default_rng(5)
    texts = pa.array([" ".join(map(str, rng.integers(10_000, 99_999, 400))) for _ in range(8000)])  # 19 MB
    ids = pa.array(range(len(texts)))
    kept = pa.array([[]] * len(texts), pa.list_(pa.int64()))
    sketch = SimpleNamespace(value={})
    bits = repeated_passages.SKETCH_ROWS * repeated_passages.ROW_CELLS // 8
    passes = [(repeated_passages._fill_sketch(20), ids, 0), (repeated_passages._name_suspects(sketch, 20), ids, bits),
              (repeated_passages._cut_later(sketch, 20), kept, bits)]
    for run, third, held in passes:
        batch = pa.RecordBatch.from_arrays([texts, ids, third], ["text", "doc_id", "third"])
        tracemalloc.start()
        try:
            for _ in run(iter([batch])):
                pass
            assert tracemalloc.get_traced_memory()[1] < held + (50 << 20)
        finally:
            tracemalloc.stop()
