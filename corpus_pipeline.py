"""From raw documents to token ids: rejects low quality, keeps one of equal and
one of similar documents, mixes sources to their weights, and encodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekeep.llm import bpe, exact_dedup, mixing, quality, similar
from tablekeep.llm.common import documents, written


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.passing_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.first_copies(docs)


def similar_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return similar.one_of_each_group(docs)


def source_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return bpe.encode_documents(docs, bpe.vocabulary_file(spark))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("similar documents", similar_copies),
    ("source mix", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies every stage to the documents, each to what the last one wrote."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
