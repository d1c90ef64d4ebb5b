"""The language of documents by Bayesian evidence fusion.

The text speaks through the byte trigrams of each language, counted over all
documents that declare one. To that come what the document declares about itself,
weighed by how often declarations of that kind are right, and where it was
published: the language shares of its host, drawn towards those of its address
suffix, which are drawn towards those of the whole corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.llm.frames import record
from replaylab.session import materialize

# Scoring runs in Python workers, which need not have this package installed:
# ship it with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODES = 1 << 16
# Texts whose trigrams are held before they are added up.
COUNTED_AT_ONCE = 200
# Trigrams overlap and topics repeat, so a text weighs less than its trigrams
# would if they were independent, and no more than this many of them.
TEXT_WEIGHT, MOST_TRIGRAMS = 0.2, 500
# How strongly a host's languages are drawn towards its suffix's, in documents.
PRIOR_DOCUMENTS = 10.0
# A declared language is right this often, at first sight of the text.
DECLARED_RIGHT = 0.9
LEAST_CONFIDENCE = 0.5


def trigram_codes(text: str | None) -> np.ndarray:
    """Numbers of the text's byte trigrams, ASCII letters in lower case and digits left out."""
    kept = (text or "").encode("utf-8", "replace").lower().translate(None, b"0123456789#$%&*!|")
    data = np.frombuffer(b" " + kept + b" ", np.uint8).astype(np.uint32)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 40503 >> 4) % CODES if len(kept) else np.empty(0, np.int64)


def count_trigrams(documents: DataFrame) -> DataFrame:
    """(declared, code, n): trigrams of all documents by their declared language."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def add(language: str) -> None:
            total = totals.setdefault(language, np.zeros(CODES, np.int64))
            total += np.bincount(np.concatenate(waiting.pop(language)), minlength=CODES)
        for frame in frames:
            for language, text in zip(frame["declared"], frame["text"]):
                codes = waiting.setdefault(language, [np.empty(0, np.int64)])
                codes.append(trigram_codes(text))
                if len(codes) > COUNTED_AT_ONCE:
                    add(language)
        for language in list(waiting):
            add(language)
        for language, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"declared": language, "code": found, "n": total[found]})
    counted = documents.where("declared IS NOT NULL AND text IS NOT NULL").select("declared", "text").mapInPandas(count, "declared string, code int, n long")
    return counted.groupBy("declared", "code").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Languages and the log-likelihood of every trigram in each; small enough to travel with every task."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.logs = np.log(smooth / smooth.sum(axis=0, keepdims=True)).astype(np.float32)

    def likelihoods(self, text: str | None) -> np.ndarray:
        """Log-likelihood of the whole text in each language, up to a constant; zeros for a text without letters."""
        codes = trigram_codes(text)
        if not len(codes):
            return np.zeros(len(self.languages))
        total = np.zeros(len(self.languages))
        for at in range(0, len(codes), 1 << 20):
            total += self.logs[codes[at:at + (1 << 20)]].sum(axis=0, dtype=np.float64)
        return TEXT_WEIGHT * (total - total.max()) * min(1.0, MOST_TRIGRAMS / len(codes))


def train(documents: DataFrame) -> LanguageModel | None:
    """Count the trigrams of every document (columns text, declared); None if no document declares a language."""
    counts = materialize(count_trigrams(documents), "trigrams")
    # At most one row per language and trigram number, however large the corpus.
    frame = counts.toPandas()
    languages = sorted(frame["declared"].unique())
    if not languages:
        return None
    table = np.zeros((CODES, len(languages)))
    for i, language in enumerate(languages):
        own = frame[frame["declared"] == language]
        table[own["code"], i] = own["n"]
    return LanguageModel(languages, table)


def host_priors(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """(host, suffix, prior): language shares of every host, drawn towards its suffix and the whole corpus.

    ``evidence`` has a host, a suffix and, per document, the language shares its text alone suggests.
    """
    k = len(languages)

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(k)])

    def drawn(towards) -> Column:
        return F.array(*[(F.col(f"s{i}") + PRIOR_DOCUMENTS * towards(i)) / (F.col("n") + PRIOR_DOCUMENTS) for i in range(k)])

    hosts = materialize(evidence.groupBy("host", "suffix").agg(
        F.count("*").alias("n"), *[F.sum(F.get("evidence", F.lit(i))).alias(f"s{i}") for i in range(k)]), "hosts")
    total = summed(hosts).first()
    overall = [(total[f"s{i}"] or 0) / max(total["n"] or 0, 1) for i in range(k)]
    suffixes = summed(hosts, "suffix").select(F.col("suffix").alias("of"), drawn(lambda i: F.lit(float(overall[i]))).alias("above"))
    return hosts.join(suffixes, F.col("suffix") == F.col("of")).select("host", "suffix", drawn(lambda i: F.get("above", F.lit(i))).alias("prior"))


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Every row of ``documents`` (columns key, text, declared, host, suffix) with language, confidence and accepted.

    A NULL declaration says nothing; NULL hosts and suffixes count as one of their
    own. ``accepted`` is false where the text is NULL or has no letters, and where
    no language reaches the least confidence. Without a model, that is if no
    document declares a language, nothing is accepted.
    """
    if model is None:
        return documents.select("key", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    languages = model.languages
    k = len(languages)

    def likelihoods(texts: pd.Series) -> pd.Series:
        return pd.Series([model.likelihoods(t) for t in texts], dtype=object)

    def softmax(logs):
        powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))
    scored = materialize(documents.select(
        "key", "declared", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("suffix", F.lit("")).alias("suffix"),
        (F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}")).alias("has_letters"),
        F.pandas_udf(likelihoods, "array<double>")("text").alias("logs")), "language-evidence")
    priors = host_priors(scored.select("host", "suffix", softmax(F.col("logs")).alias("evidence")), languages)
    wrong = (1 - DECLARED_RIGHT) / max(k - 1, 1)
    names = F.array(*[F.lit(x) for x in languages])
    stated = F.transform(names, lambda x: F.when(~F.array_contains(names, F.coalesce("declared", F.lit(""))), 0.0)
                         .when(x == F.col("declared"), float(np.log(DECLARED_RIGHT))).otherwise(float(np.log(max(wrong, 1e-9)))))
    joined = scored.join(priors, ["host", "suffix"])
    fused = joined.select("key", "has_letters", F.zip_with(F.zip_with("logs", stated, lambda a, b: a + b), "prior", lambda a, p: a + F.ln(p + 1e-6)).alias("logs"))
    judged = fused.select("key", "has_letters", softmax(F.col("logs")).alias("shares")).withColumn("confidence", F.array_max("shares"))
    language = F.get(names, (F.array_position("shares", F.col("confidence")) - 1).cast("int"))
    return judged.select("key", language.alias("language"), "confidence", (F.col("has_letters") & (F.col("confidence") >= LEAST_CONFIDENCE)).alias("accepted"))


def page_text(html: Column) -> Column:
    """What a web page shows: the markup without scripts, styles and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")


def page_evidence(pages: DataFrame) -> DataFrame:
    """text, declared, host and suffix of web pages (columns url, html), beside their page_id."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*?\slang=["']?([a-z]+)""", 1))
    return pages.select("page_id", page_text(F.col("html")).alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"))


def document_evidence(documents: DataFrame) -> DataFrame:
    """text, declared, host and suffix of documents (columns text, lang, source), beside their doc_id."""
    suffix = F.regexp_extract("source", r"\.([^.]+)$", 1)
    return documents.select("doc_id", "text", F.lower("lang").alias("declared"), F.col("source").alias("host"), suffix.alias("suffix"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is identified, in their own columns.

    Each row is judged by its own text, declaration and source, whatever its doc_id.
    """
    def key(declared: Column, host: Column) -> Column:
        return F.struct(F.sha2("text", 256).alias("text"), declared.alias("declared"), host.alias("host"))
    evidence = document_evidence(documents).withColumn("key", key(F.col("declared"), F.col("host"))).drop("doc_id")
    rejected = identify(evidence, train(evidence)).where("NOT accepted").select(F.col("key").alias("rejected")).distinct()
    return (documents.select(record(documents), key(F.lower("lang"), F.col("source")).alias("key"))
            .join(rejected, F.col("key") == F.col("rejected"), "left_anti").select("record.*"))
