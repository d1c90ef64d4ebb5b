"""Near and exact duplicates against plain computations over the same texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from replaylab.llm import components, exact_dedup, simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(fingerprints: dict[int, int], bits: int) -> dict[int, int]:
    """The least id each id reaches, by comparing all pairs of distinct fingerprints."""
    ids = defaultdict(list)
    for i, f in fingerprints.items():
        ids[f].append(i)
    values = np.array(list(ids), dtype=np.uint64)
    label = np.array([min(ids[int(v)]) for v in values])
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= bits
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return {i: int(lab) for v, lab in zip(values, label) for i in ids[int(v)]}
        label = new


def test_groups_match_all_pairs(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    rows = documents.select("doc_id", "text").collect()
    expected = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    groups = reachable(expected, 3)
    found = simhash.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{f:016x}" for i, f in expected.items()}
    assert {r.doc_id: r.component_id for r in found} == groups
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_at_each_distance(spark):
    rng = np.random.default_rng(5)
    values = set()
    for base in rng.integers(0, 1 << 63, 30, dtype=np.uint64):
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            values.add(int(base) ^ sum(1 << int(b) for b in flips))
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    table = spark.createDataFrame([(v, i) for i, v in enumerate(signed)], "fingerprint long, node long")
    for bits in (0, 1, 2, 3):
        found = [tuple(sorted(r)) for r in simhash.linked_fingerprints(table, bits).collect()]
        pairs = {(i, j) for i, a in enumerate(sorted(values)) for j, b in enumerate(sorted(values)) if i < j and (a ^ b).bit_count() <= bits}
        assert set(found) == pairs


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicate_groups(odd_documents).collect()}
    blank = "0" * 16
    assert found[4, blank] == found[5, blank] == found[6, blank] == 4
    assert found[9, f"{plain_fingerprint('long text ' * 4):016x}"] == 9
    assert simhash.keep_one_per_group(odd_documents).where("doc_id = 11").count() == 1
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    assert simhash.keep_one_per_group(no_documents).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "one text without an id"), (None, "one text without an id"), (7, "another text here"), (7, "another text here"), (None, "another text here"),
            (7, "something else with the same id")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(set(rows) - {rows[4]}, key=str)


def plain_exact(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for squeezed, members in groups.items():
        keep = min(members)[2]
        out += [(m[2], keep, len(members), hashlib.sha256(squeezed.encode()).hexdigest()) for m in members]
    return out


def exact_rows(df):
    return [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect()]


def order(rows):
    return sorted(rows, key=str)


def test_exact_groups_match_plain_grouping(spark, sf_mid, odd_documents, no_documents):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    for table, size in ((documents, exact_dedup.BLOCK_BYTES), (documents, 100), (odd_documents, exact_dedup.BLOCK_BYTES), (odd_documents, 1000)):
        found = exact_dedup.exact_duplicates(table, size)
        assert order(exact_rows(found)) == order(plain_exact([tuple(r) for r in table.select("doc_id", "text").collect()]))
        groups = found.select("text_sha256").distinct().count()
        assert found.where("kept").count() == groups
        assert found.where(F.col("kept") & ~F.col("doc_id").eqNullSafe(F.col("keep_id"))).count() == 0
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


def joins_in(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_keys_of_fingerprints_are_never_broadcast(spark):
    # Few fingerprints make dozens of keys each, so a small table is no sign of a small join side.
    few = spark.sql(f"SELECT * FROM VALUES (1L, 1L), (3L, 2L), ({1 << 40}L, 3L) AS t(fingerprint, node)")
    links = simhash.linked_fingerprints(few)
    assert "SortMergeJoin" in joins_in(links) and "BroadcastHashJoin" not in joins_in(links)
    assert {frozenset(r) for r in links.collect()} == {frozenset(p) for p in ((1, 2), (1, 3), (2, 3))}


@pytest.mark.parametrize("most", [0, 100])
def test_links_are_never_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr(components, "MAX_BROADCAST_LINKS", most)
    edges = spark.sql("SELECT * FROM VALUES (1L, 2L), (2L, 3L), (7L, 9L) AS t(a, b)")
    for step in (components._point_to_least, components._gather_smaller):
        assert "BroadcastHashJoin" not in joins_in(step(edges))
    assert sorted(tuple(r) for r in components.connected_components(edges).collect()) == [(1, 1), (2, 1), (3, 1), (7, 7), (9, 7)]
