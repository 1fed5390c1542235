"""Turns a folder of raw documents into training sequences, stage by stage.

Each stage takes all that the one before kept, is written as Parquet and read
again, so a lost executor costs at most one stage's work.  ``documents`` may
have further columns; all stages but the last keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import contamination, line_edit_join, neighbour_quality, order_minhash, packing
from shelfwatch.llm.classes import stored
from shelfwatch.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It learns from the labelled rows of the raw documents, so it judges the same at any stage.
    """
    return neighbour_quality.keep_good(docs, read_table(spark, sf_dir, "labels"), learn_from=read_table(spark, sf_dir, "documents"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand in earlier documents; every document stays, with ``n_chars`` counted anew."""
    out = line_edit_join.without_repeated_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return order_minhash.keep_one(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold too much of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_documents),
    ("line dedup", unrepeated_lines),
    ("near copies", one_of_each_copy),
    ("decontamination", clean_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences made of the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
