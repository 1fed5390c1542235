"""Load order and sequence numbers.

Snapshot files load in the order of the save time in their names (files
without one last), then by name; items within a file by array position.
Sequence numbers in that order are assigned without a single-partition window
over the rows: items are cut into bounded blocks, block sizes are counted,
running offsets are computed over the small block table, and rows are numbered
only inside their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering block.  A block is numbered in one task, so this bounds
# the work any single task does however large one file is.
BLOCK_ROWS = 1_000_000


def file_rank(runs: DataFrame, time_col: str = "file_time", name_col: str = "file_name") -> DataFrame:
    """Adds ``load_rank`` (1..n) to a one-row-per-file frame: by time, nulls
    last, then by name.  The window runs over files, not items."""
    w = Window.orderBy(F.col(time_col).asc_nulls_last(), F.col(name_col).asc())
    return runs.withColumn("load_rank", F.row_number().over(w))


def load_order_key(rank_col: str = "load_rank", position_col: str = "position") -> Column:
    """A sortable struct giving the load order of items."""
    return F.struct(F.col(rank_col).alias("r"), F.col(position_col).alias("p"))


def sequence(df: DataFrame, rank_col: str = "load_rank", position_col: str = "position",
             out_col: str = "seq", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Number rows 1..n in (rank, position) order; ties in position keep an
    arbitrary but fixed order only if positions repeat (they do not for
    distinct items)."""
    blocked = df.withColumn("_blk", F.floor(F.col(position_col) / F.lit(block_rows)))
    counts = blocked.groupBy(rank_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(rank_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(rank_col, "_blk").orderBy(position_col)
    return (blocked.join(offsets, [rank_col, "_blk"])
            .withColumn(out_col, (F.col("_off") + F.row_number().over(inner)).cast("long"))
            .drop("_blk", "_off"))
