"""Ordered reports with a rank column, written in rank order.

A ``row_number()`` over a global order runs in a single task.  Instead the
report is range-sorted and written (the sort is distributed: range
partitioning, then a sort within each partition), and read back with the
Parquet row index of each row inside its file.  Part files are numbered in
partition order, so a running sum of per-file row counts (one row per file,
a table bounded by the number of partitions) turns the row index into the
global rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def part_number(file_name: str = "_f") -> Column:
    """The number in a part file's name, which orders a sorted table's files (names alone don't beyond 99,999)."""
    return F.regexp_extract(file_name, r"part-(\d+)", 1).cast("long")


def write_sorted(df: DataFrame, order: list[Column], path: str) -> None:
    """Write ``df`` range-sorted by ``order`` as Parquet part files in order."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)


def read_ranked(df_path: str, spark, rank_col: str = "rank") -> DataFrame:
    """Read a sorted report back with a 1-based global ``rank`` column."""
    raw = spark.read.parquet(df_path)
    cols = raw.columns
    located = raw.select("*", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_i"))
    counts = located.groupBy("_f").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(part_number()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (located.join(F.broadcast(offsets.select("_f", "_off")), "_f")
            .select((F.col("_off") + F.col("_i") + 1).cast("long").alias(rank_col), *cols))


def ranked_report(df: DataFrame, order: list[Column], path: str, rank_col: str = "rank") -> DataFrame:
    """Write ``df`` in ``order`` to ``path`` and return it with its rank."""
    write_sorted(df, order, path)
    return read_ranked(path, df.sparkSession, rank_col)
