"""Repeated lines against edit distances of all pairs."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from replaylab.llm import line_dedup
from replaylab.session import materialize


def varied(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text) + 1)
        text = rng.choice([text[:i] + rng.choice("abé") + text[i:], text[:i] + text[i + 1:], text[:i] + "ü" + text[i + 1:]])
    return text


def test_banded_distance_matches_full_distance(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(1500):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 14)))
        b = varied(rng, a, rng.randrange(0, 5)) if rng.random() < 0.7 else "".join(rng.choice("ab") for _ in range(rng.randrange(1, 14)))
        rows.append(tuple(sorted((a, b), key=len)))
    table = spark.createDataFrame(rows, "a string, b string").where("a <> ''")
    for k in (1, 2, 3):
        found = table.select("a", "b", F.levenshtein("a", "b").alias("full"),
                             line_dedup.edits_within(F.split("a", ""), F.split("b", ""), k).alias("banded"))
        wrong = found.where(f"(full <= {k} AND banded <> full) OR (full > {k} AND banded <= {k})")
        assert wrong.count() == 0, wrong.take(3)


def test_links_match_all_pairs(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(20, 34))).strip() + "x" for _ in range(12)]
    lines = sorted({varied(rng, b, rng.randrange(0, 4)).strip() for b in bases for _ in range(10)})
    table = spark.createDataFrame([(i, "\n".join(lines[i::9])) for i in range(9)], "doc_id long, text string")
    for k in (1, 2):
        ids = {r.line: r.line_id for r in line_dedup.lines_of(table).collect()}
        pairs = spark.createDataFrame([(a, b) for a in ids for b in ids if a < b and min(len(a), len(b)) >= 20], "a string, b string")
        expected = {tuple(sorted((ids[r.a], ids[r.b]))) for r in pairs.where(F.levenshtein("a", "b") <= k).collect()}
        found = [tuple(r) for r in line_dedup.linked_lines(table, k).collect()]
        assert set(found) == expected and len(found) == len(expected) > 20


def test_only_the_earliest_of_similar_lines_stays(spark):
    table = spark.createDataFrame(
        [(1, "A line that many pages repeat.\nshort\n\nonly here, in the first one"), (2, "short\nA line that many pages repeat!\nother"),
         (3, None), (4, " A line  that many pages repeat. "), (None, ""), (5, "short")], "doc_id long, text string")
    classes = {(r.doc_id, r.line_no): r for r in line_dedup.line_classes(table.withColumn("line_id", F.lit(1))).collect()}
    assert classes[1, 0].links == 2 and (classes[2, 1].class_doc_id, classes[2, 1].class_line_no) == (1, 0)
    assert classes[1, 1].copies == 3 and classes[1, 1].links == 0
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()}
    assert kept == {1: table.first().text, 2: "other", 3: None, 4: "", None: "", 5: ""}


def test_every_place_of_a_line_is_reported(spark):
    table = spark.createDataFrame(
        [(1, "A line that many pages repeat.\nonly here"), (2, "A line that many pages repeat!"), (3, "first\nA line that many pages repeat."),
         (4, "A line that many pages repeat!"), (None, "first")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.line_no, r.class_doc_id, r.class_line_no, r.repeated) for r in line_dedup.line_classes(table).collect()))
    assert found == [(0, 0, None, 0, False), (1, 0, 1, 0, False), (1, 1, 1, 1, False), (2, 0, 1, 0, True), (3, 0, None, 0, True),
                     (3, 1, 1, 0, True), (4, 0, 1, 0, True)]


def test_lines_of_odd_rows(odd_documents, no_documents):
    assert line_dedup.line_classes(odd_documents).where("doc_id IN (4, 5, 6)").count() == 0
    assert line_dedup.drop_repeated_lines(odd_documents).count() == odd_documents.count()
    assert line_dedup.line_classes(no_documents).count() == 0


def test_letter_counts_never_differ_by_more_than_the_edits_allow(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(400):
        a = "".join(rng.choice("etaoinsr xyé") for _ in range(rng.randrange(20, 300)))
        edits = rng.randrange(0, 4)
        b = a
        for _ in range(edits):
            i = rng.randrange(len(b))
            b = rng.choice([b[:i] + rng.choice("etaoinsr") + b[i:], b[:i] + b[i + 1:], b[:i] + rng.choice("etaoinsr") + b[i + 1:]])
        rows.append((a, b, edits))
    table = spark.createDataFrame(rows, "a string, b string, edits int")
    apart = F.bit_count(line_dedup.letter_counts(F.col("a")).bitwiseXOR(line_dedup.letter_counts(F.col("b"))))
    assert table.where(apart > 2 * F.col("edits")).count() == 0


def test_links_of_a_dense_group_match_all_pairs(spark):
    """Many made-up lines that differ from one another in a few characters only, at their ends too."""
    rng = random.Random(7)
    base = "the same opening and the same ending in every line of the group"
    lines = sorted({varied(rng, base, rng.randrange(0, 4)).strip() for _ in range(150)} | {base + "xy", "xy" + base, base[2:], base[:-2]})
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    ids = {r.line: r.line_id for r in line_dedup.lines_of(table).collect()}
    pairs = spark.createDataFrame([(a, b) for a in ids for b in ids if a < b], "a string, b string")
    expected = {tuple(sorted((ids[r.a], ids[r.b]))) for r in pairs.where(F.levenshtein("a", "b") <= 2).collect()}
    found = [tuple(r) for r in line_dedup.linked_lines(table).collect()]
    assert set(found) == expected and len(found) == len(expected) > 500


def test_near_copies_without_links_are_not_paired(spark, monkeypatch):
    """Made-up lines equal but for one word of the same six letters: few are within two edits, though all share segments."""
    words = ["".join(p) for p in itertools.permutations("etaoin")][::5]
    lines = [f"one sentence that stands in every {word} document of this made-up group" for word in words]
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    written = {}

    def counted(df, purpose):
        kept = materialize(df, purpose)
        written[purpose] = kept.count()
        return kept
    monkeypatch.setattr(line_dedup, "materialize", counted)
    found = {tuple(r) for r in line_dedup.linked_lines(table).collect()}
    ids = line_dedup.lines_of(table).select("line_id", "line")
    pairs = ids.toDF("a", "x").crossJoin(ids.toDF("b", "y")).where("a < b")
    assert found == {(r.a, r.b) for r in pairs.where(F.levenshtein("x", "y") <= 2).collect()} and found
    assert max(written.values()) <= 12 * len(lines) < pairs.count() / 5, written
