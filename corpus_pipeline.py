"""From crawled documents to training tokens, in five stages.

Documents without a clear language go, one of each group of near-duplicates stays, secrets are taken out
of the texts, the sources are mixed to their target weights, and what is left is encoded.
Each stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm import jobs, language, mixing, secret_scan, simhash
from stockroom.session import materialize, small_batches


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a letter, or without one language for half of their words, go."""
    small_batches(spark)
    return language.keep_known(docs, language.learn(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays: the one with the smallest id."""
    small_batches(spark)
    return simhash.keep_first(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in the texts are replaced by a mark; the documents stay."""
    small_batches(spark)
    return secret_scan.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source is thinned out or repeated to its target."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, beside the document's id and source."""
    small_batches(spark)
    return jobs.token_ids(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
