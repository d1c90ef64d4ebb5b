"""Benchmark passages in training documents.

Every run of ten consecutive words of a benchmark item is a window. The hashes
of all windows are broadcast to the scan of the training documents, whose own
windows are looked up there and compared word by word on a match. Documents can
then be dropped, or the matching words cut out of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.llm.frames import ascii_lower, record, unpack

WINDOW_WORDS = 10
# Letters and digits, and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmarks are small by nature; a set of more windows than this is joined by a shuffle instead.
MAX_BROADCAST_WINDOWS = 2_000_000


def words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only); an empty array for NULL."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>"))


def _window_at(start: Column, length: Column) -> Column:
    return F.slice("words", start, length)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(length, window_hash, window, item_ids): the distinct windows of all items.

    An item with fewer words than a window, but at least one, is one window.
    """
    items = (benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(window_words))))
    return (items.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
            .select("item_id", "length", _window_at(F.col("start"), F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids"))
            .select("length", F.xxhash64("window").alias("window_hash"), "window", "item_ids"))


def _hits(texts: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """One row per ``key`` of ``texts`` (key, text): n_words, item_ids and hit_words. Rows of one key must have equal texts."""
    windows = benchmark_windows(benchmark, window_words)
    sizes = windows.groupBy("length").count().collect()  # at most window_words rows
    lengths = sorted(r["length"] for r in sizes) or [window_words]
    if sum(r["count"] for r in sizes) <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    # Start 0 stands for the document itself and carries its number of words.
    starts = F.sequence(F.when(F.col("size_of_window") == lengths[0], 0).otherwise(1),
                        F.greatest(F.size("words") - F.col("size_of_window") + 1, F.lit(0)))
    scanned = (texts.select("key", words(F.col("text")).alias("words"))
               .select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("size_of_window"))
               .where((F.col("size_of_window") == lengths[0]) | (F.size("words") >= F.col("size_of_window")))
               .select("*", F.explode(starts).alias("start"))
               .withColumn("found_hash", F.when(F.col("start") > 0, F.xxhash64(_window_at(F.col("start"), F.col("size_of_window"))))))
    same = ((F.col("found_hash") == F.col("window_hash")) & (F.col("size_of_window") == F.col("length"))
            & (_window_at(F.greatest("start", F.lit(1)), F.col("size_of_window")) == F.col("window")))
    hits = (scanned.join(windows, same, "left").where("start = 0 OR length IS NOT NULL")
            .select("key", F.when(F.col("start") == 0, F.size("words")).alias("n_words"), "item_ids",
                    F.when(F.col("length").isNotNull(), F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("span")))
    return hits.groupBy("key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        F.array_distinct(F.flatten(F.collect_set("span"))).alias("hit_words"))


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, item_ids (items with a window in the text) and hit_words (their word numbers from 1).

    Rows that share a doc_id, or have none, are reported each. NULL and blank
    texts have no words and no hits. Without benchmark items nothing is hit.
    """
    rows = documents.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("key"), "text")
    return _hits(rows, benchmark, window_words).select("key.doc_id", "n_words", "item_ids", "hit_words")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, mode: str = "documents") -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    ``mode="documents"`` drops every document with a hit; ``mode="spans"`` keeps
    it and cuts the hit words out of its text, leaving what stands between words.
    Documents without hits, blank and NULL texts are returned as they are. Each row
    is judged by its own text, whatever its doc_id.
    """
    key = F.sha2("text", 256).alias("key")
    hit = (_hits(documents.select(key, "text"), benchmark, window_words).where(F.size("hit_words") > 0)
           .select(F.col("key").alias("hit_key"), "hit_words"))
    if mode == "documents":
        return (documents.select(record(documents), key)
                .join(hit.select("hit_key"), F.col("key") == F.col("hit_key"), "left_anti")
                .select("record.*"))
    if mode != "spans":
        raise ValueError(f"unknown mode {mode!r}")
    joined = (documents.select(record(documents), key, F.col("text").alias("body"))
              .join(hit, F.col("key") == F.col("hit_key"), "left"))
    between = F.split("body", WORD, -1)
    found = F.regexp_extract_all("body", F.lit(f"({WORD})"), F.lit(1))
    kept = F.transform(found, lambda word, i: F.when(F.array_contains("hit_words", i + 1), F.lit("")).otherwise(word))
    cut = F.array_join(F.flatten(F.zip_with(between, kept, lambda gap, word: F.array(gap, F.coalesce(word, F.lit(""))))), "")
    order = documents.columns
    return unpack(joined, text=F.when(F.col("hit_words").isNotNull(), cut).otherwise(F.col("body"))).select(order)
