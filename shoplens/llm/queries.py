"""The training-data operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    grammar_tokens, hash_tree, license_scan, positional_index, pseudonyms, repeated_windows, resampling, simhash_groups,
    source_audit, source_mix, toxicity, url_filter, vector_groups,
)
from shoplens.session import run_folder

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = hash_tree.even_tree(regions=2, racks=3, shards=4)
PSEUDONYM_KEY = "corpus"  # a key for demonstration; production runs pass their own secret


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by linked pseudonyms."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's token ids, read back from the compressed token files.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; id 2 ends each document.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = run_folder(spark, "tokens")
    grammar_tokens.write_tokens(_table(spark, folder, "documents"), definition, path, end=2)
    return grammar_tokens.token_digests(spark, path)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of the benchmark, and of which items."""
    found = positional_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def _held_out() -> Column:
    """Whether a document's label is never learned from; that is a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learnable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that the toxicity classifier may be fitted on."""
    return _table(spark, folder, "labels").filter(~_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a third of the documents, chosen by checksum, is never learned from."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, learnable_labels(spark, folder))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages that stand earlier in the corpus, and a digest of the rest."""
    docs = _table(spark, folder, "documents")
    return repeated_windows.without_repeats(docs, with_text=False).drop("kept_text")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    groups = simhash_groups.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates each embedding has, and its group."""
    return vector_groups.linked_vectors(_table(spark, folder, "embeddings"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to the target weights takes."""
    return source_mix.mix_report(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, matching rule and verdict."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 24, its slot there, and its shard after adding one more."""
    text = F.coalesce("text", F.lit(""))
    shard, grown = (hash_tree.shard_of(t, F.col("doc_id")) for t in (SHARDS, hash_tree.with_new_shard(SHARDS)))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard.alias("shard"), grown.alias("grown_shard"))
    return hash_tree.number_slots(rows, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark, and its rank among those drawn for being like it."""
    docs, target = (_table(spark, folder, name) for name in ("documents", "benchmark"))
    return resampling.importance_ranks(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names by a phrase, and all that it names or quotes."""
    named = F.filter("licenses", lambda x: x.phrase)

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x.label))), ",")

    starts = F.transform(named, lambda x: x["first"])
    return license_scan.scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licenses")).alias("labels"), "score")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and each source's most typical terms."""
    return source_audit.source_divergence(_table(spark, folder, "documents"))
