"""Repairing histories after files were loaded twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About how many rows one task groups, which bounds its memory.
TASK_ROWS = 100_000


def repair_history(history: DataFrame, products: DataFrame, path: str, name: str) -> DataFrame:
    """Write a history without copies, orphans apart, and return its row counts.

    Rows equal in everything but id are copies of the one with the lowest id.
    What stays goes below ``path/kept``, rows of products that aren't in
    ``products`` below ``path/orphans``, in one pass over the history.

    Rows are dealt out before they are grouped.  Grouping them where they are
    read would hold all texts of a file split at once, and these take many times
    the memory that they take in the file.
    """
    spark, others = history.sparkSession, [c for c in history.columns if c != "id"]
    dealt = history.repartition(history.count() // TASK_ROWS + 1, *others)
    unique = dealt.groupBy(*others).agg(F.min("id").alias("id"), F.count("*").alias("_rows"))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known")).distinct()
    part = F.when(F.col("_known"), "kept").otherwise("orphans")
    marked = unique.join(known, "product_id", "left").select(*history.columns, "_rows", part.alias("part"))
    marked.write.partitionBy("part").parquet(path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)
    written = spark.read.schema(schema).parquet(path)
    kept = F.col("part") == "kept"
    rows = F.coalesce(F.sum("_rows"), F.lit(0))
    return written.agg(rows.alias("rows"), (rows - F.count("*")).alias("copies"), F.count_if(~kept).alias("orphans"),
                       F.count_if(kept).alias("kept")).select(F.lit(name).alias("table_name"), "*")


def repaired(spark, path: str, columns: list[str], orphans: bool = False) -> DataFrame:
    """The repaired history written at ``path``, or its orphans."""
    part = "orphans" if orphans else "kept"
    return spark.read.parquet(path).where(F.col("part") == part).select(*columns)


def repair_histories(histories: dict[str, DataFrame], products: DataFrame, out_dir: str) -> DataFrame:
    """Repair every history; one row of counts for each."""
    reports = [repair_history(df, products, f"{out_dir}/{name}", name) for name, df in histories.items()]
    return reduce(DataFrame.unionByName, reports)


# Equivalent SQL (DuckDB, tables as views).
REPAIR_HISTORIES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, (SELECT count(*) FROM {table}) - count(*) AS copies,
       count_if(NOT known) AS orphans, count_if(known) AS kept
FROM (SELECT product_id IN (SELECT id FROM products) AS known FROM (SELECT DISTINCT * EXCLUDE (id) FROM {table}) u) x
""" for table in ("price_history", "sales_history", "rating_history", "product_details"))
