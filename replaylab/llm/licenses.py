"""Licence notices found by a trained paragraph classifier.

A logistic regression over sparse word n-grams tells licence families apart, with
a class of its own for everything else. It learns from varied copies of short
public notices and from ordinary paragraphs. Its confidence is calibrated on
variants it has not seen, and every prediction is confirmed by comparing the
paragraph with the notices of the predicted family. Each line is tried by itself
and, as notices are often wrapped, together with its neighbours.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Classification runs in Python workers, which need not have this package
# installed: ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Short notices by which works usually name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License, Version 2.0.",
                   "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "SPDX-License-Identifier: MIT"],
    "BSD": ["Licensed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This work is released into the public domain under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0"],
    "all-rights-reserved": ["Copyright 2020 Example Publishing. All rights reserved.", "No part of this publication may be reproduced without permission."],
}
# Sentences that use the same words without granting anything.
ORDINARY = [
    "He lost his driving license on the way to the public library.", "The terms of the peace were read to any person who came.",
    "A general permission to use the source of the river was granted.", "The work was done under the supervision of the commons committee.",
    "You can use the software to modify a copy of the text.", "This version of the story is free of charge at the museum.",
    "Students at MIT and Mozilla met under the auspices of the foundation.", "The Apache people lived in this part of the country.",
    "Members of the public reserved all the seats.", "The license plate was found in the public garden."]

WORD = re.compile(r"\w+")
LONGEST = 3
COPIES = 60
# Ordinary paragraphs of the corpus learned from, at most.
BACKGROUND = 2000
LEAST_CONFIDENCE = 0.5
# Share of a notice's word pairs, by rarity, that a paragraph must hold to confirm it.
LEAST_OVERLAP = 0.6
# Words on the lines between the first and the last line of a wrapped notice, at
# most; twice the longest notice.
MOST_BETWEEN = 50


def _grams(words: list[str], known: set[str] | dict) -> list[str]:
    """The n-grams of up to three words whose words are all known."""
    found = []
    for i, word in enumerate(words):
        if word in known:
            found.append(word)
            for n in range(2, LONGEST + 1):
                if i + n > len(words) or words[i + n - 1] not in known:
                    break
                found.append(" ".join(words[i:i + n]))
    return found


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


class LicenceModel:
    """Families, n-gram numbers, weights and a temperature that calibrates the confidence."""

    def __init__(self, families: list[str], number: dict[str, int], weights: np.ndarray, temperature: float):
        self.families, self.number, self.weights, self.temperature = families, number, weights, temperature
        self.vocabulary = {g for g in number if " " not in g}
        self.notices = {f: [set(zip(w, w[1:])) for w in map(_words, NOTICES[f])] for f in families[1:]}
        self.pairs = set().union(*[notice for notices in self.notices.values() for notice in notices])

    def features(self, words: list[str]) -> list[int]:
        return sorted({self.number[g] for g in _grams(words, self.vocabulary) if g in self.number})

    def classify(self, paragraph: str) -> tuple[str, float] | None:
        """The licence family a paragraph names and the confidence in it, or None."""
        return self._classify(_words(paragraph))

    def _overlap(self, family: str, pairs: set[tuple[str, str]]) -> float:
        return max(len(notice & pairs) / len(notice) for notice in self.notices[family])

    def _classify(self, words: list[str]) -> tuple[str, float] | None:
        if self.vocabulary.isdisjoint(words):
            return None
        scores = self.weights[self.features(words)].sum(axis=0) + self.weights[-1]
        shares = np.exp((scores - scores.max()) / self.temperature)
        shares /= shares.sum()
        best = int(shares.argmax())
        if best == 0 or shares[best] < LEAST_CONFIDENCE:
            return None
        overlap = self._overlap(self.families[best], set(zip(words, words[1:])))
        return (self.families[best], float(shares[best])) if overlap >= LEAST_OVERLAP else None

    def _wrapped(self, lines: list[list[str]], alone: list[tuple[str, float] | None]) -> list[tuple[int, str, float]]:
        """Notices that only neighbouring lines of one paragraph hold together, by their first line."""
        def joined(i: int, j: int) -> list[str]:
            return [word for line in lines[i:j] for word in line]

        def match(i: int, j: int) -> tuple[str, float] | None:
            """The family of lines i to j - 1, if no line names it by itself and together they hold more of a notice than each."""
            words = joined(i, j)
            pairs = self.pairs.intersection(zip(words, words[1:]))
            if all(self._overlap(f, pairs) < LEAST_OVERLAP for f in self.notices):
                return None
            named = self._classify(words)
            if not named or any(a and a[0] == named[0] for a in alone[i:j]):
                return None
            most = max(self._overlap(named[0], set(zip(line, line[1:]))) for line in lines[i:j])
            return named if self._overlap(named[0], pairs) > most else None

        whole = joined(0, len(lines))
        pairs = self.pairs.intersection(zip(whole, whole[1:]))
        if all(self._overlap(f, pairs) < LEAST_OVERLAP for f in self.notices):
            return []
        found, i = [], 0
        while i < len(lines) - 1:
            end, between, named = i + 2, 0, match(i, i + 2)
            while not named and end < len(lines) and between + len(lines[end - 1]) <= MOST_BETWEEN:
                between += len(lines[end - 1])
                end += 1
                named = match(i, end)
            if named:
                # Lines before the notice are left out again.
                while i + 2 < end and (fewer := match(i + 1, end)) and fewer[0] == named[0]:
                    i, named = i + 1, fewer
                found.append((i, *named))
                i = end
            else:
                i += 1
        return found

    def scan(self, text: str | None) -> list[tuple[int, str, float]]:
        """(line number from 0, family, confidence) of every licence notice in a text; a wrapped one stands at its first line."""
        lines = [_words(line) for line in (text or "").split("\n")]
        alone = [self._classify(words) for words in lines]
        found = [(i, *match) for i, match in enumerate(alone) if match]
        start = 0
        # Lines without words, such as bare comment marks, end a paragraph.
        for end in [i for i, words in enumerate(lines) if not words] + [len(lines)]:
            if end - start > 1:
                found += [(start + i, *match) for i, *match in self._wrapped(lines[start:end], alone[start:end])]
            start = end + 1
        return sorted(found)


def _fit(rows: list[list[int]], labels: np.ndarray, n_features: int, n_classes: int, rounds: int = 400) -> np.ndarray:
    """Softmax regression by gradient steps; the last row of the weights is the bias."""
    x = np.zeros((len(rows), n_features + 1), np.float32)
    for i, features in enumerate(rows):
        x[i, features] = 1
    x[:, -1] = 1
    target = np.eye(n_classes, dtype=np.float32)[labels]
    balance = (len(rows) / n_classes / np.maximum(target.sum(0), 1))[labels][:, None]
    w, speed = np.zeros((n_features + 1, n_classes), np.float32), np.zeros((n_features + 1, n_classes), np.float32)
    for _ in range(rounds):
        p = np.exp(x @ w - (x @ w).max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        speed = 0.9 * speed + x.T @ ((target - p) * balance) / len(rows) - 1e-4 * w
        w += 0.5 * speed
    return w


def fit(background: list[str], seed: int = 5) -> LicenceModel:
    """Train on varied notices against ``background`` paragraphs, which may themselves hold a few notices."""
    rng = np.random.default_rng(seed)
    families = ["other", *NOTICES]
    notices = [(k + 1, _words(n)) for k, f in enumerate(NOTICES) for n in NOTICES[f]]
    vocabulary = {w for _, words in notices for w in words}
    number = {g: i for i, g in enumerate(sorted({g for _, words in notices for g in _grams(words, vocabulary)}))}
    known = [set(zip(w, w[1:])) for _, w in notices]
    ordinary = []
    for words in map(_words, [*ORDINARY * 20, *background]):
        pairs = set(zip(words, words[1:]))
        if all(len(k & pairs) < LEAST_OVERLAP * len(k) for k in known):
            ordinary.append(words[:200])
    samples = [(0, words) for words in ordinary]
    for label, words in notices:
        for _ in range(COPIES):
            kept = [w for w in words if rng.random() > 0.08]
            around = ordinary[rng.integers(len(ordinary))][:rng.integers(0, 12)] if rng.random() < 0.5 else []
            samples.append((label, [*around, *kept] if rng.random() < 0.5 else [*kept, *around]))
    rows = [sorted({number[g] for g in _grams(words, vocabulary) if g in number}) for _, words in samples]
    labels = np.array([label for label, _ in samples])
    unseen = rng.random(len(samples)) < 0.2
    weights = _fit([r for r, u in zip(rows, unseen) if not u], labels[~unseen], len(number), len(families))
    scores = np.array([weights[r].sum(axis=0) + weights[-1] for r, u in zip(rows, unseen) if u])

    def loss(temperature: float) -> float:
        s = scores / temperature
        top = s.max(1, keepdims=True)
        return float((np.log(np.exp(s - top).sum(1)) + top[:, 0] - s[np.arange(len(s)), labels[unseen]]).mean())
    return LicenceModel(families, number, weights, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss))


def train(documents: DataFrame, size: int = BACKGROUND) -> LicenceModel:
    """Fit with one paragraph each of at most ``size`` documents, chosen by a hash of their doc_id."""
    rows = (documents.where("text IS NOT NULL").select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(size))
    chosen = documents.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
    lines = F.split("text", "\n")
    one = chosen.select("h", F.substring(F.get(lines, F.pmod("h", F.size(lines)).cast("int")), 1, 4000).alias("line")).collect()
    return fit([r.line for r in sorted(one, key=lambda r: (r.h, r.line)) if r.line])


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per document: doc_id and ``notices``, an array of (paragraph, family, confidence).

    ``paragraph`` is the number of the line, from 0, on which a notice starts. NULL and blank texts have no notices; repeated rows are
    reported each.
    """
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"paragraph": i, "family": f, "confidence": c} for i, f, c in model.scan(t)] for t in texts], dtype=object)
    notices = F.pandas_udf(scan, "array<struct<paragraph:int,family:string,confidence:double>>")
    return documents.select("doc_id", notices("text").alias("notices"))
