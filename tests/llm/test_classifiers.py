"""Secrets against plain patterns; toxicity, licences and languages on held-out or planted cases."""

from __future__ import annotations

import base64
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from replaylab.llm import language_id, licenses, secret_scan, toxicity


def plain_spans(text):
    """The three known forms, matched in full and then filtered by length."""
    text = text or ""
    assign = re.finditer(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    spans = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_known_secrets_match_plain_patterns(spark, sf_mid, odd_documents, no_documents):
    # Made-up credentials, none of them real.
    made_up = ["\U0001F600 Token: secret:token: abcdefgh api_key='AKIA" + "Q7" * 10 + "'", "password = abc, passwd=\"" + "0f" * 20 + "\"",
               "AKIAAKIA" + "X" * 15 + " AKIA" + "Y" * 16 + "z", "token=" + "é", "secret" + " " * 50 + "= a.b-c_d/e+f=="]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(made_up)], "doc_id long, text string")
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text")
    total = 0
    for rows in (table, documents, odd_documents.select("doc_id", "text")):
        expected = sorted(((d, plain_spans(t)) for d, t in rows.collect()), key=str)
        found = secret_scan.find_secrets(rows).collect()
        assert sorted(((r.doc_id, [tuple(s) for s in r.known]) for r in found), key=str) == expected
        assert all(set(r.known) <= set(r.secrets) for r in found)
        total += sum(len(s) for _, s in expected)
    assert total > 20
    assert secret_scan.find_secrets(no_documents).count() == 0


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(8)
    # Random strings made for the test, beside long words and identifiers.
    random_ones = [base64.b64encode(rng.randbytes(n)).decode().rstrip("=") for n in (33, 45, 60) for _ in range(20)]
    letters = "eeeeeeeeeeeetttttttttaaaaaaaaooooooooiiiiiiinnnnnnnsssssshhhhhhrrrrrrddddlllluuucccmmmwwwfffggyyppbbvk"
    words = ["".join(rng.choice(letters) for _ in range(n)) for n in range(20, 80) for _ in range(10)] + ["ab" * 20, "A" * 40, "1234567890" * 4, "get_user_name_from_long_list"]
    table = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(random_ones + words)], "doc_id long, text string")
    flagged = {r.doc_id for r in secret_scan.find_secrets(table).where(F.size("secrets") > 0).collect()}
    assert len(flagged & set(range(60))) >= 54 and len(flagged - set(range(60))) <= 3


def test_short_keys_are_found_among_many_ordinary_tokens(spark):
    rng = random.Random(9)
    # Keys made up for the test, one in a hundred of all tokens.
    symbols = secret_scan.BASE64[:62]
    keys = ["".join(rng.choice(symbols) for _ in range(n)) for n in (20, 24, 32, 40) for _ in range(15)]
    parts = "get user name from long list http request value index data file path cache model train house river common public order session".split()
    ordinary = []
    while len(ordinary) < 6000:
        words, least = [], rng.choice((20, 32))
        while sum(map(len, words)) < least:
            words.append(rng.choice(parts))
        ordinary.append(rng.choice(("_".join(words), "/".join(words), "".join(w.title() for w in words), "".join(words) + str(rng.randrange(2030)))))
    table = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + ordinary)], "doc_id long, text string")
    flagged = {r.doc_id for r in secret_scan.find_secrets(table).where(F.size("secrets") > 0).collect()}
    assert len(flagged & set(range(30))) >= 21 and len(flagged & set(range(30, 60))) >= 27
    assert len(flagged - set(range(60))) <= 3


def test_toxicity_on_held_out_labels(spark, data_root, no_documents, odd_documents):
    folder = f"{data_root}/sf0.1"
    documents, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(documents, labels.where(~held_out))
    scores = toxicity.score_documents(documents, model).join(labels.where(held_out), "doc_id").select("toxic", "score").toPandas()
    rank = scores["score"].rank()
    toxic = scores["toxic"] == 1
    n, m = toxic.sum(), (~toxic).sum()
    assert (rank[toxic].sum() - n * (n + 1) / 2) / (n * m) > 0.95
    flagged = scores["score"] >= 0.7
    assert (toxic & flagged).sum() > 0.85 * n and (toxic & flagged).sum() > 0.97 * flagged.sum()
    odd = toxicity.score_documents(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score < 0.5 and r.toxic_spans == "" for r in odd)
    assert toxicity.score_documents(no_documents, model).count() == 0
    assert toxicity.fit([None, "fine"], [0, 1]).score("text")[0] < 0.5
    assert toxicity.train(documents, labels.limit(0)).score("text")[0] < 0.5


def test_marginals_match_step_by_step_sums():
    model = toxicity.ToxicModel()
    model.weights, model.bias, model.transitions = {"nasty$": 3.0, "nast": 1.0}, -1.5, toxicity.np.array([[0.5, -1.0], [-0.5, 0.8]])
    model._known()
    text = "a nasty b c nasty nasties d e"
    words = text.split()
    total, toxic = 0.0, [0.0] * len(words)
    for path in range(1 << len(words)):
        tags = [0, *[path >> i & 1 for i in range(len(words))], 0]
        score = sum(model.transitions[a, b] for a, b in zip(tags, tags[1:]))
        score += sum(t * (model.bias + sum(model.weights.get(f, 0) for f in toxicity.token_features(w))) for t, w in zip(tags[1:], words))
        weight = 2.718281828459045 ** score
        total += weight
        toxic = [x + weight * t for x, t in zip(toxic, tags[1:])]
    n, found = model.marginals(text)
    assert n == len(words) and [text[a:b] for a, b, _ in found] == ["nasty", "nasty", "nasties"]
    assert [p for _, _, p in found] == pytest.approx([toxic[i] / total for i in (1, 4, 5)])


def test_licences_in_documents(spark, sf_mid, odd_documents, no_documents):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = licenses.train(documents)
    found = {r.doc_id: {n.family for n in r.notices} for r in licenses.scan_licences(documents, model).collect()}
    names = {"Apache License": "Apache-2.0", "MIT License": "MIT", "GNU General": "GPL", "CC BY-NC": "CC-BY-NC"}
    expected = {r.doc_id: {f for n, f in names.items() if n in (r.text or "")} for r in documents.collect()}
    assert found == expected and sum(map(bool, expected.values())) > 10
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            assert model.classify("Some words first. " + notice.upper())[0] == family, notice
    for text in licenses.ORDINARY + ["", "The license of poets is general.", "Public version 2.0 of the public library"]:
        assert model.classify(text) is None, text
    assert licenses.scan_licences(odd_documents, model).where(F.size("notices") > 0).count() == 0
    assert licenses.scan_licences(no_documents, licenses.train(no_documents)).count() == 0


def test_licences_wrapped_over_lines():
    model = licenses.fit(["The river ran past the old mill and the public house.", "He read the paper in the garden."] * 20)
    gpl = """# Tools for the garden
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    lgpl = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""
    assert [(i, f) for i, f, _ in model.scan(gpl)] == [(2, "GPL")]
    assert [(i, f) for i, f, _ in model.scan(lgpl)] == [(0, "LGPL")]
    narrow = "The old mill stood by the river.\nThis work is licensed\nunder a Creative Commons\nAttribution 4.0\nInternational License.\nIt rained."
    assert [(i, f) for i, f, _ in model.scan(narrow)] == [(1, "CC-BY")]
    assert [(i, f) for i, f, _ in model.scan("He came.\nReleased under the MIT License.\nHe left.")] == [(1, "MIT")]
    assert model.scan("\n".join(licenses.ORDINARY)) == []


def test_languages_of_documents_and_pages(spark, sf_mid, odd_documents, no_documents):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    evidence = language_id.document_evidence(documents).withColumnRenamed("doc_id", "key")
    model = language_id.train(evidence.where(F.crc32(F.col("key").cast("string")) % 3 != 1))
    unseen = evidence.where(F.crc32(F.col("key").cast("string")) % 3 == 1)
    judged = language_id.identify(unseen.withColumn("declared", F.lit(None).cast("string")), model).withColumnRenamed("language", "found")
    both = judged.join(unseen.select("key", "declared"), "key")
    assert both.count() == unseen.count()
    assert both.where("found = declared AND accepted").count() >= 0.98 * both.count()
    assert language_id.keep_identified(documents).exceptAll(documents).count() == 0
    assert language_id.keep_identified(documents).count() >= 0.99 * documents.where("text <> ''").count()
    pages = language_id.page_evidence(spark.read.parquet(f"{sf_mid}/pages.parquet")).withColumnRenamed("page_id", "key")
    assert pages.where("host = '' OR suffix = '' OR declared IS NULL").count() == 0
    found = language_id.identify(pages, model).join(pages.select("key", "declared"), "key")
    assert found.where("language = declared").count() >= 0.95 * pages.count()
    kept = {r.doc_id for r in language_id.keep_identified(odd_documents).select("doc_id").collect()}
    assert {1, 2, 3, 7, 9, 11} <= kept and not kept & {4, 5, 6}
    assert language_id.keep_identified(no_documents).count() == 0


def test_rows_without_language_go_whatever_their_id(spark):
    rows = [(None, "the river and the house", "en", "a"), (None, "123", "en", "a"), (None, None, None, None), (5, "the house by the river", "en", "a"), (5, "", "en", "a")]
    kept = language_id.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[3]], key=str)


def test_hosts_without_much_evidence_follow_their_suffix(spark):
    rows = [("big.fr", "fr", [0.0, 1.0])] * 200 + [("new.fr", "fr", [0.5, 0.5])] + [("x.com", "com", [1.0, 0.0])] * 300
    priors = {r.host: r.prior for r in language_id.host_priors(spark.createDataFrame(rows, "host string, suffix string, evidence array<double>"), ["en", "fr"]).collect()}
    assert priors["big.fr"][1] > priors["new.fr"][1] > 0.9 and priors["x.com"][0] > 0.95
    assert all(sum(p) == pytest.approx(1) for p in priors.values())


def test_crc_split_is_the_usual_one(spark):
    row = spark.range(1).select(F.crc32(F.lit("12")).alias("c")).first()
    assert row.c == zlib.crc32(b"12")


def test_spans_of_a_text_with_very_many_tokens(spark):
    # Tokens made up for the test.
    text = "é".join(f"{i:024x}" + " " * (i % 3) for i in range(100_000)) + " end"
    rows = [(t,) for t in (text, "", None, "none here", "a" * 20, " é " + "b" * 30)]
    table = spark.createDataFrame(rows, "text string")
    for (text,), row in zip(rows, table.select(secret_scan.match_spans(F.col("text"), secret_scan.TOKEN, 3).alias("spans")).collect()):
        assert [(s.start, s.end, s.value) for s in row.spans] == [(m.start(), m.end(), m[0]) for m in re.finditer(secret_scan.TOKEN, text or "")]
