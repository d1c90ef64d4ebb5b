"""Toxic spans by a linear-chain conditional random field.

Labels exist for documents only. Words and word beginnings that stand in many
toxic documents and hardly in others label the tokens of the toxic documents; all
tokens of the others are harmless. A two-state random field learns from those
token labels. Its forward-backward marginals give the offending spans, and their
sum, set against the length of the text, gives the document's score.
"""

from __future__ import annotations

import re
import sys
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scoring runs in Python workers, which need not have this package installed:
# ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"\w+")
# Lengths of the word beginnings used as features, beside the whole word.
HEADS = (4, 5, 6, 7)
# Labelled documents the model learns from, at most.
TRAINING_DOCUMENTS = 8000
# A feature needs so many toxic documents, and such a share of its documents toxic.
LEAST_TOXIC, LEAST_SHARE = 5, 0.6
# Tokens on either side of a labelled token that are trained on.
CONTEXT = 6
SPAN_MARGINAL = 0.5


def lower_same_length(text: str) -> str:
    """``text`` in lower case, leaving the few characters alone whose lower case is longer."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def token_features(word: str) -> list[str]:
    return [word + "$", *[word[:n] for n in HEADS if len(word) >= n]]


def first_letters(features) -> set[str]:
    """How words with any of the features begin; a quick way to pass over all others."""
    return {f[:HEADS[0]].rstrip("$") for f in features}


class ToxicModel:
    """Feature weights, transitions and document weights; small enough to travel with every task."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.bias = -4.0
        self.transitions = np.zeros((2, 2))
        self.document = np.array([-3.0, 0.0, 0.0])
        self._known()

    def _known(self) -> None:
        self.heads = first_letters(self.weights)
        # Transition followed by a token without features, and its eigenvectors: any
        # number of such tokens in a row is one power of this matrix.
        step = np.exp(self.transitions) * np.array([1.0, np.exp(self.bias)])
        values, vectors = np.linalg.eig(step)
        self.gaps: dict[int, np.ndarray] = {}
        self.step = (np.exp(self.transitions), values / values.max(), vectors, np.linalg.inv(vectors))

    def _between(self, gap: int) -> np.ndarray:
        """From one marked token to the next, over ``gap`` tokens without features."""
        if gap not in self.gaps:
            if len(self.gaps) > 10_000:
                self.gaps.clear()
            direct, values, vectors, inverse = self.step
            self.gaps[gap] = (vectors * values ** gap) @ inverse @ direct
        return self.gaps[gap]

    def marginals(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of tokens, and (start, end, probability of being toxic) of every token with features."""
        lowered = lower_same_length(text)
        words = WORD.findall(lowered)
        head, heads, weights = HEADS[0], self.heads, self.weights
        marked, scores = [], []
        for i in [i for i, w in enumerate(words) if w[:head] in heads]:
            own = [weights[f] for f in token_features(words[i]) if f in weights]
            if own:
                marked.append(i)
                scores.append(sum(own) + self.bias)
        if not marked:
            return len(words), []
        emit = np.exp(np.clip(np.array([[0.0, s] for s in scores]), -50, 50))
        links = [self._between(b - a - 1) for a, b in zip(marked, marked[1:])]
        # The chain starts and ends in a harmless state outside the text.
        forward = [np.array([1.0, 0.0]) @ self._between(marked[0]) * emit[0]]
        for link, e in zip(links, emit[1:]):
            f = forward[-1] @ link * e
            forward.append(f / f.sum())
        backward = [self._between(len(words) - 1 - marked[-1]) @ np.array([1.0, 0.0])]
        for link, e in zip(links[::-1], emit[:0:-1]):
            b = link @ (e * backward[-1])
            backward.append(b / b.sum())
        both = np.array(forward) * np.array(backward[::-1])
        toxic = both[:, 1] / both.sum(axis=1)
        spans = {i: m.span() for i, m in enumerate(WORD.finditer(lowered))}
        return len(words), [(*spans[i], float(p)) for i, p in zip(marked, toxic)]

    def evidence(self, text: str | None) -> tuple[np.ndarray, list[tuple[int, int, float]]]:
        n, tokens = self.marginals(text or "")
        total = sum(p for _, _, p in tokens)
        return np.array([1.0, np.log1p(total), np.log1p(1000 * total / max(n, 20))]), tokens

    def score(self, text: str | None) -> tuple[float, str]:
        """The probability that a text is toxic, and its toxic spans as start:end, comma-joined."""
        facts, tokens = self.evidence(text)
        return float(1 / (1 + np.exp(-facts @ self.document))), ",".join(f"{a}:{b}" for a, b, p in tokens if p >= SPAN_MARGINAL)


def _telling_features(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Features of many toxic documents and few others."""
    def found(text: str) -> set[str]:
        return {f for w in set(WORD.findall(lower_same_length(text))) for f in token_features(w)}

    counts: Counter = Counter()
    for text, label in zip(texts, toxic):
        if label:
            counts.update(found(text))
    common = {f for f, n in counts.items() if n >= LEAST_TOXIC}
    others: Counter = Counter()
    for text, label in zip(texts, toxic):
        if not label:
            others.update(common & found(text))
    return {f for f in common if counts[f] >= LEAST_SHARE * (counts[f] + others[f])}


def _fit_field(windows: list[tuple[list[list[int]], list[int]]], n_features: int, rounds: int = 150) -> tuple[np.ndarray, float, np.ndarray]:
    """Feature weights, bias and transitions that make the labels of equally long token windows likeliest."""
    labels = np.array([y for _, y in windows])
    rows, length = labels.shape
    at = np.array([(r * length + t, f) for r, (tokens, _) in enumerate(windows) for t, fs in enumerate(tokens) for f in fs], dtype=np.int64).reshape(-1, 2)
    weights = np.zeros(n_features + 5)
    weights[n_features] = -2.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for n in range(1, rounds + 1):
        w, bias, moves = weights[:n_features], weights[n_features], weights[n_features + 1:].reshape(2, 2)
        score = (np.bincount(at[:, 0], w[at[:, 1]], rows * length) + bias).reshape(rows, length)
        emit, step = np.stack([np.ones_like(score), np.exp(np.clip(score, -30, 30))], -1), np.exp(moves)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        forward[:, 0] = emit[:, 0] * step[0]
        forward[:, 0] /= forward[:, 0].sum(-1, keepdims=True)
        for t in range(1, length):
            forward[:, t] = (forward[:, t - 1] @ step) * emit[:, t]
            forward[:, t] /= forward[:, t].sum(-1, keepdims=True)
        for t in range(length - 2, -1, -1):
            backward[:, t] = (emit[:, t + 1] * backward[:, t + 1]) @ step.T
            backward[:, t] /= backward[:, t].sum(-1, keepdims=True)
        both = forward * backward
        toxic = both[..., 1] / both.sum(-1)
        pairs = forward[:, :-1, :, None] * step * (emit[:, 1:] * backward[:, 1:])[:, :, None, :]
        pairs /= pairs.sum((-1, -2), keepdims=True)
        miss = (labels - toxic).ravel()
        seen = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        slope = np.concatenate([np.bincount(at[:, 1], miss[at[:, 0]], n_features), [miss.sum()], (seen - pairs.sum((0, 1))).ravel()]) - 0.5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights + 0.1 * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
    return weights[:n_features], float(weights[n_features]), weights[n_features + 1:].reshape(2, 2)


def _fit_documents(facts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly drawn to zero."""
    w = np.zeros(facts.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(facts @ w, -30, 30)))
        slope = facts.T @ (toxic - p) - 0.1 * w
        w = w + np.linalg.solve((facts * (p * (1 - p))[:, None]).T @ facts + 0.1 * np.eye(len(w)), slope)
    return w


def fit(texts: list[str | None], labels: list[int]) -> ToxicModel:
    """A model of labelled documents; without any toxic document it scores every text low."""
    model = ToxicModel()
    texts, toxic = [t or "" for t in texts], np.array(labels, dtype=float)
    telling = sorted(_telling_features(texts, toxic))
    if not telling:
        return model
    number = {f: i for i, f in enumerate(telling)}
    heads = first_letters(telling)
    windows = []
    for text, label in zip(texts, toxic):
        words = WORD.findall(lower_same_length(text))
        tokens = [[number[f] for f in token_features(w) if f in number] if w[:HEADS[0]] in heads else [] for w in words]
        for i in [i for i, fs in enumerate(tokens) if fs] or ([len(words) // 2] if words else []):
            around = [tokens[j] if 0 <= j < len(tokens) else [] for j in range(i - CONTEXT, i + CONTEXT + 1)]
            windows.append((around, [int(bool(label and fs)) for fs in around]))
    weights, model.bias, model.transitions = _fit_field(windows, len(telling))
    model.weights = dict(zip(telling, weights.tolist()))
    model._known()
    model.document = _fit_documents(np.array([model.evidence(t)[0] for t in texts]), toxic)
    return model


def train(documents: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> ToxicModel:
    """Fit on at most ``size`` labelled documents, chosen by a hash of their doc_id."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "text"], na_position="last")
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def score_documents(documents: DataFrame, model: ToxicModel) -> DataFrame:
    """doc_id, score (0 to 1) and toxic_spans (start:end in characters, comma-joined) of every document.

    Only the text is looked at. NULL, blank and repeated texts are scored like any other.
    """
    def scores(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "toxic_spans"])
    scored = F.pandas_udf(scores, "score double, toxic_spans string")
    return documents.select("doc_id", scored("text").alias("found")).select("doc_id", "found.score", "found.toxic_spans")
