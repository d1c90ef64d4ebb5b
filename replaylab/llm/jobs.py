"""Corpus jobs of the form ``job(spark, tables_dir) -> DataFrame``, one per operator.

Each applies an operator to whole tables and returns a compact result per
document: identifiers, counts, digests and decisions rather than texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.llm import decontamination, exact_dedup, language_id, licenses, line_dedup, mixing, prefix_trie, repeated_passages, secret_scan, sharding, simhash, token_alignment, toxicity
from replaylab.session import materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and the document that stays for it."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place after a full shuffle, with its size and checksum."""
    sharded = sharding.shuffle_into_shards(_table(spark, tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, beside its source's target."""
    plan = mixing.plan_mix(_table(spark, tables_dir, "documents"))
    return plan.select(F.col("record.doc_id"), "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and the items they come from."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of every document: its copies, links and class, and whether it repeats an earlier line."""
    return line_dedup.line_classes(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known form, a digest of those spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from two thirds of the labels; the last third is held out."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(documents, labels.where(~held_out))
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in each document, with every notice found."""
    documents = _table(spark, tables_dir, "documents")
    found = licenses.scan_licences(documents, licenses.train(documents))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return found.select("doc_id", F.array_join(families, ",").alias("families"), F.size("notices").alias("n_notices"), "notices")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and every web page, and whether it is sure enough to keep the text."""
    documents = language_id.document_evidence(_table(spark, tables_dir, "documents"))
    pages = language_id.page_evidence(_table(spark, tables_dir, "pages"))
    none = F.lit(None).cast("long")
    both = documents.withColumn("key", F.struct("doc_id", none.alias("page_id"))).drop("doc_id").unionByName(
        pages.withColumn("key", F.struct(none.alias("doc_id"), "page_id")).drop("page_id"))
    return language_id.identify(both, language_id.train(both)).select("key.doc_id", "key.page_id", "language", "confidence", "accepted")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each opening that conversations share, with its members, what follows it and a digest of those that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    return (nodes.join(prefix_trie.member_digests(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def repeated_passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand earlier in a passage of twenty, and a digest of the rest."""
    cut = repeated_passages.cut_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual the pairs that end together are."""
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # Written once, as the texts would otherwise be encoded again for every use.
    kept = materialize(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "linked_a", "linked_b"), "alignments")
    return token_alignment.rate_alignments(kept).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
