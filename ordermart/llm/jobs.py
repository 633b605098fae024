"""The operators as jobs over the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import (
    alignment,
    decontamination,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    similarity_join,
    toxicity,
    warc,
    whitening,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_rules.quality_verdicts(_table(spark, source_dir, "documents"))


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of related texts."""
    return packing.document_sequences(_table(spark, source_dir, "documents"))


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return language_model.document_scores(_table(spark, source_dir, "documents"))


def warc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page archived as a WARC record and listed as read back."""
    return warc.archived_pages(_table(spark, source_dir, "pages"))


def similarity_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return similarity_join.document_components(_table(spark, source_dir, "documents"))


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds credentials, keys and tokens."""
    return secrets.document_secrets(_table(spark, source_dir, "documents"))


def decontamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold benchmark items, exact or slightly edited."""
    documents, benchmark = (_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_leaks(documents, benchmark)


def sharding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with nearly equal bytes per shard."""
    return sharding.document_shards(_table(spark, source_dir, "documents"))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.document_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def quality_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_classifier.document_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def whitening_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened components of every embedding, with the exactness of the fit."""
    return whitening.whitened_components(_table(spark, source_dir, "embeddings"))


def alignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.aligned_documents(_table(spark, source_dir, "documents"))
