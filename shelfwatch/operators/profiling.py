"""Column profiles of tables.

Every profile is one or two grouped aggregations over a long (column, value)
form of the table, so adding columns adds groups, not passes over the data.
Exact quartiles count each distinct value first (map-side) and interpolate
over the (value, count) pairs; the approximate form uses Spark's quantile
sketch with a fixed memory bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.quantiles import APPROX_ACCURACY, exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]

DESCRIBE_COLUMNS = ["column", "count", "distinct", "mode", "mode_freq", "mean", "std", "min", "q25", "q50",
                    "q75", "max"]


def long_form(df: DataFrame, columns: list[str], cast: str) -> DataFrame:
    """(column, value) rows for the given columns, values cast to one type."""
    return (df.select(*[F.col(c).cast(cast).alias(c) for c in columns])
            .unpivot([], columns, "column", "value"))


def describe_numeric(df: DataFrame, columns: list[str], approximate: bool = False) -> DataFrame:
    every = long_form(df, columns, "double")
    longf = every.where(F.col("value").isNotNull())
    moments = every.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    if approximate:
        q = longf.groupBy("column").agg(F.percentile_approx("value", QUARTILES, APPROX_ACCURACY).alias("_q"))
    else:
        q = exact_quantiles(longf, "value", QUARTILES, ["column"]).select(
            "column", F.array("q0", "q1", "q2").alias("_q"))
    q = q.select("column", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    return moments.join(q, "column", "left")


def describe_text(df: DataFrame, columns: list[str]) -> DataFrame:
    longf = long_form(df, columns, "string")
    freq = longf.groupBy("column", "value").agg(F.count("value").alias("_c"))
    best = F.min_by(F.struct(F.col("value").alias("v"), F.col("_c").alias("c")), F.struct(F.col("value").isNull(), -F.col("_c"), F.col("value")))
    return freq.groupBy("column").agg(
        F.sum("_c").cast("long").alias("count"), F.count("value").alias("distinct"), best.alias("_m")
    ).select("column", "count", "distinct", F.col("_m.v").alias("mode"), F.when(F.col("_m.v").isNotNull(), F.col("_m.c")).alias("mode_freq"))


def _every_column(profile: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """``profile`` with a row of no values for columns of empty tables."""
    names = profile.sparkSession.createDataFrame([(c, None) for c in numeric] + [(c, 0) for c in text], "column string, _none bigint")
    filled = {"count": F.coalesce("count", F.lit(0)), "distinct": F.coalesce("distinct", "_none")}
    return names.join(profile, "column", "left").select(*[filled[c].alias(c) if c in filled else c for c in profile.columns])


def describe(numeric: list[tuple[DataFrame, list[str]]], text: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per profiled column; numeric rows carry moments and quartiles,
    text rows distinct count and mode."""
    parts = []
    for df, cols in numeric:
        d = describe_numeric(df, cols)
        parts.append(d.select("column", "count", F.lit(None).cast("long").alias("distinct"),
                              F.lit(None).cast("string").alias("mode"), F.lit(None).cast("long").alias("mode_freq"),
                              "mean", "std", "min", "q25", "q50", "q75", "max"))
    for df, cols in text:
        d = describe_text(df, cols)
        nulls = [F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]]
        parts.append(d.select("column", "count", "distinct", "mode", "mode_freq", *nulls))
    return _every_column(reduce(DataFrame.unionByName, parts), [c for _, cols in numeric for c in cols], [c for _, cols in text for c in cols])


def describe_approx(df: DataFrame, columns: list[str]) -> DataFrame:
    profile = describe_numeric(df, columns, approximate=True).withColumn("distinct", F.lit(None).cast("long"))
    return _every_column(profile, columns, []).select("column", "count", "mean", "min", "q25", "q50", "q75", "max")


def null_profile(df: DataFrame, non_zero_only: bool = False) -> DataFrame:
    """NULLs per column, most first (ties by column name)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    out = wide.unpivot([], df.columns, "column", "nulls")
    if non_zero_only:
        out = out.where(F.col("nulls") > 0)
    return out.orderBy(F.desc("nulls"), "column")


def table_summary(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows, column count and time range per (name, frame, time column)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias("time_min"), F.max(ts).alias("time_max"))
             .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"),
                     F.col("time_min").cast("timestamp_ntz").alias("time_min"),
                     F.col("time_max").cast("timestamp_ntz").alias("time_max"))
             for name, df, ts in tables]
    return reduce(DataFrame.unionByName, parts)
