"""Aligned tokens against plain Python with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import sentencepiece
import tokenizers

from replaylab.llm import jobs, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_alignment(rows):
    """{doc_id: the job's other columns}, byte by byte."""
    a = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    decode = tokenizers.decoders.ByteLevel()
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    spelled = {i: t for t, i in token_alignment.byte_level_ranks(f"{FOLDER}/byte_bpe_50k.json").items()}
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as file:
        words = {i: t for t, i in json.load(file)["model"]["vocab"].items()}
    assert all(decode.decode([words[i]]) == spelled[i].decode("utf-8", "replace") for i in range(0, 50_000, 97))

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    groups, links = {}, {}
    for doc_id, text in rows:
        groups[doc_id], links[doc_id], sizes = [], [], (0, 0)
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            whole = (" " + text).encode()
            if b"".join(spelled[i] for i in ids[0]) == whole == b"".join(map(piece, ids[1])):
                sizes = tuple(map(len, ids))
                left = [(i, len(spelled[i])) for i in reversed(ids[0])], [(i, len(piece(i))) for i in reversed(ids[1])]
                while left[0]:
                    group, ends = ([], []), [0, 0]
                    while ends[0] != ends[1] or not ends[0]:
                        side = 0 if ends[0] <= ends[1] else 1
                        i, n = left[side].pop()
                        group[side].append(i)
                        ends[side] += n
                    groups[doc_id].append("|".join(",".join(map(str, g)) for g in group))
                    links[doc_id].append((group[0][-1], group[1][-1]))
        groups[doc_id] = (sizes, groups[doc_id])
    counts = Counter(pair for found in links.values() for pair in found)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return {i: (*sizes, len(found), len(found), sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i]),
                hashlib.sha256(";".join(found).encode()).hexdigest() if found else "") for i, (sizes, found) in groups.items()}


def test_table_against_plain_alignment(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: tuple(r)[1:] for r in jobs.aligned_tokens(spark, sf_mid).collect()}
    assert found == plain_alignment(rows)


def test_odd_texts(spark, odd_documents, no_documents, scratch):
    texts = [None, "", " ", "\n\n a  b", "<|endoftext|> <s> </s>", "▁ x", "ﬁ   é \U0001F600", "a\0b\r\n", "don't 'S 1234567 你好",
             "x" * 30_000, " " * 3_000 + "y", "ab " * 20_000]
    rows = list(enumerate(texts)) + [(90, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.aligned_tokens(spark, scratch).collect()}
    assert found == plain_alignment(rows)
    rated = token_alignment.rate_alignments(token_alignment.align_tokens(odd_documents))
    assert rated.count() == odd_documents.count()
    assert token_alignment.rate_alignments(token_alignment.align_tokens(no_documents)).collect() == []
