"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix, shard.

Every stage takes the session, the documents that the stage before it kept, and the folder of
input tables, and returns documents; the last one adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import hash_tree, positional_index, simhash_groups, source_mix, toxicity
from shoplens.llm.queries import SHARDS, learnable_labels
from shoplens.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not call toxic."""
    model = toxicity.fit_toxicity(docs, learnable_labels(spark, folder))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with similar fingerprints."""
    return simhash_groups.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return positional_index.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents cut and repeated as the mix to the sources' target weights takes them."""
    return source_mix.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``shard`` and ``slot``, their place in it."""
    placed = docs.withColumn("shard", hash_tree.shard_of(SHARDS, F.col("doc_id")))
    return hash_tree.number_slots(placed, "shard", ["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
