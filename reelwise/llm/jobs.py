"""The corpus operators as jobs of ``(spark, folder)`` over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import (
    clusters,
    decontaminate,
    exact,
    filter_audit,
    language,
    licenses,
    main_text,
    mixing,
    near,
    packing,
    passages,
    secrets,
    toxicity,
)
from reelwise.llm.common import documents


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by known formats and by character models."""
    return secrets.secret_report(documents(spark, folder))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.plan_mix(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every set of equal texts."""
    return exact.exact_duplicates(documents(spark, folder))


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of token ids."""
    return packing.pack_tokens(documents(spark, folder))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    text = main_text.extract_main_text(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is."""
    return toxicity.score_toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return near.near_duplicates(documents(spark, folder)).drop("key")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text_hash")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs elsewhere too, and a digest of the rest."""
    return passages.remove_repeats(documents(spark, folder)).drop("kept")


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every complete embedding, by exact k-means."""
    return clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_report(documents(spark, folder))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at each step of every order, by language."""
    return filter_audit.audit_filters(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
