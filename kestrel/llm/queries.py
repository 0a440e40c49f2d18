"""The corpus jobs over the tables of a folder, each with production parameters: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.decontamination import find_contamination
from kestrel.llm.language_model import score_documents
from kestrel.llm.licenses import find_licenses
from kestrel.llm.line_dedup import remove_repeated_passages
from kestrel.llm.line_quality import judge_lines
from kestrel.llm.mixing import mix_sources
from kestrel.llm.near_duplicates import near_duplicates
from kestrel.llm.toxicity import score_toxicity
from kestrel.sources.tables import read_table


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a language model of the corpus."""
    return score_documents(read_table(spark, folder, "documents"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states."""
    return find_licenses(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return judge_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with the target weights takes every document."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occurred before."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
