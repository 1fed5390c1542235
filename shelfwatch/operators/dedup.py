"""Deduplication with an explicit keep order.

Spark's ``dropDuplicates`` keeps an arbitrary row, so each form here states
which row survives.  All forms are aggregations (``min``/``min_by``/``max_by``
over a struct order), which Spark pre-aggregates map-side, so a key holding a
large share of the rows is reduced before the shuffle instead of being sorted
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_ignoring(df: DataFrame, ignore: str = "id") -> DataFrame:
    """Rows equal in every column but ``ignore`` (NULLs equal) keep the lowest ``ignore``."""
    others = [c for c in df.columns if c != ignore]
    return df.groupBy(*others).agg(F.min(ignore).alias(ignore)).select(*df.columns)


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (a lexicographic struct)."""
    cols = df.columns
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
            .select("_r.*"))


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the largest by ``order``."""
    cols = df.columns
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
            .select("_r.*"))


def keep_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop every group of ``keys`` with more than one row.

    Counting per key is a partial aggregation; the rows are then kept with a
    semi join against the keys that occur once.
    """
    single = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    return df.join(single, keys, "left_semi").select(*df.columns)
