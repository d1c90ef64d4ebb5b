"""Every column of the corpus jobs, and the rows of the pipeline, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from replaylab.llm import jobs
from tests.llm.test_classifiers import plain_spans
from tests.llm.test_duplicates import plain_fingerprint, reachable

SPACE = r"[\x20\x09-\x0D]"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, tables):
    return {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def plain_overlap(documents, items):
    """{doc_id: (words, hit words, items found)} for windows of ten words."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - 9, 1) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)
    sizes = {len(w) for w in windows}
    found = {}
    for i, text in documents.items():
        own, hit, items = words(text), set(), set()
        for n in sizes:
            for at in range(len(own) - n + 1):
                if met := windows.get(tuple(own[at:at + n])):
                    hit.update(range(at, at + n))
                    items |= met
        found[i] = len(own), len(hit), items
    return found


def test_benchmark_overlap(spark, tables, documents):
    items = spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()
    plain = plain_overlap({i: r.text for i, r in documents.items()}, items)
    expected = {i: (n, hit, len(met), sha(",".join(sorted(map(str, met)))), hit > 0) for i, (n, hit, met) in plain.items()}
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_overlap(spark, tables).collect()}
    assert found == expected and any(hit for _, hit, *_ in found.values())


def test_document_secrets(spark, tables, documents):
    kinds = ("assign", "access", "hex")
    for r in jobs.document_secrets(spark, tables).collect():
        spans = plain_spans(documents[r.doc_id].text)
        named = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert r.base_sha256 == sha(",".join(named)) and set(named) <= set(r.spans.split(",")) | {""}


def test_exact_duplicates(spark, tables, documents):
    squeezed = {i: re.sub(SPACE, "", r.text or "") for i, r in documents.items()}
    groups = defaultdict(list)
    for i, text in squeezed.items():
        groups[text].append(i)
    keep = {text: min(ids, key=lambda i: (-len(documents[i].text or ""), i)) for text, ids in groups.items()}
    expected = {i: (keep[t], len(groups[t]), keep[t] == i, sha(t)) for i, t in squeezed.items()}
    assert {r.doc_id: tuple(r)[1:] for r in jobs.exact_duplicates(spark, tables).collect()} == expected


def test_document_shards(spark, tables, documents):
    rows = jobs.document_shards(spark, tables).collect()
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode()), "rows", None) for i, d in documents.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_source_mix(spark, tables, documents):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for i, d in documents.items()}
    total = Counter()
    for i, d in documents.items():
        total[d.source] += size[i]
    weight = {s: n % 3 + 1 for n, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    target, left = {}, sum(total.values())
    while len(target) < len(total):
        unit = left / sum(w for s, w in weight.items() if s not in target)
        full = {s: 3 * total[s] for s in total if s not in target and unit * weight[s] > 3 * total[s]}
        target |= full or {s: unit * weight[s] for s in total if s not in target}
        left -= sum(full.values())
    taken = Counter()
    for r in jobs.source_mix(spark, tables).collect():
        source = documents[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], total[source]) and r.target == pytest.approx(target[source])
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[source] += r.taken
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in total)


def test_pipeline_keeps_clean_documents_once_and_whole(spark, tables, documents):
    given = spark.read.parquet(f"{tables}/documents.parquet")
    items = spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()
    stages = dict(corpus_pipeline.STAGES)
    apart = stages["near duplicates"](spark, given, tables)
    components = reachable({i: plain_fingerprint(d.text) for i, d in documents.items()}, 3)
    assert sorted(r.doc_id for r in apart.collect()) == sorted(set(components.values()))
    overlap = plain_overlap({i: d.text for i, d in documents.items()}, items)
    clean = stages["benchmark decontamination"](spark, given, tables)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, (_, hit, _) in overlap.items() if not hit)

    result = corpus_pipeline.run(spark, tables).collect()
    assert len(result) > 0.3 * len(documents)
    kept = {r.doc_id for r in result}
    assert all(r.text == documents[r.doc_id].text and r.source == documents[r.doc_id].source for r in result)
    assert not any(overlap[i][1] for i in kept) and len({components[i] for i in kept}) == len(kept)
    assert sorted((r.shard, r.slot) for r in result) == sorted((n % 16, n // 16) for n in range(len(result)))
