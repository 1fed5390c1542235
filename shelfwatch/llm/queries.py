"""The corpus operators applied to a folder of tables: ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import (contamination, disclosure, html_paths, line_crf, line_edit_join, neighbour_quality, order_minhash,
                            packing, source_mix, toxic_segments, vector_codes)
from shelfwatch.sources.tables import read_table


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_paths.extract_text(read_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return neighbour_quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, content share and verdict for every document."""
    return line_crf.apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document."""
    return toxic_segments.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return order_minhash.near_copies(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand in earlier ones."""
    return line_edit_join.dedup_lines(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and disclosing words of every document."""
    return disclosure.find_personal_data(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources reach their target weights."""
    return source_mix.mix(read_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for every usable embedding."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"))
