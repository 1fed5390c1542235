"""As-of lookups: what a history said last at given times.

A key may hold a large share of the history, so no window ever runs over all
rows of a key.  Rows are first matched inside one day; of every day only the
newest row goes on, to be found by times that had none earlier on their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(times: DataFrame, history: DataFrame, columns: list[str], key: str = "product_id", time: str = "crawl_timestamp",
          at: str = "at", tie: str = "id") -> DataFrame:
    """Distinct (``key``, ``at``) of ``times`` with ``columns`` of the newest history row at or before ``at``.

    Rows of equal time go by the highest ``tie``; rows without a time are
    ignored.  Where there is no such row the columns are null.
    """
    value = F.struct(*columns).alias("_value")
    rows = (history.where(F.col(time).isNotNull()).select(key, F.col(time).alias(at), F.col(tie).alias("_tie"), value, F.lit(False).alias("_asked"))
            .unionByName(times.select(key, at).distinct().select("*", F.lit(True).alias("_asked")), allowMissingColumns=True)
            .withColumn("_day", F.to_date(at)))
    order = [F.col(at), F.col("_asked"), F.col("_tie")]
    day, days = Window.partitionBy(key, "_day"), Window.partitionBy(key).orderBy(*order)
    inside = (rows.withColumn("_same_day", F.last("_value", True).over(day.orderBy(*order)))
              .withColumn("_newest", F.max(F.when(~F.col("_asked"), F.struct(at, "_tie"))).over(day)))
    kept = inside.where(F.col("_asked") | (F.struct(at, "_tie") == F.col("_newest")))
    found = kept.select(key, at, "_asked", F.coalesce("_same_day", F.last("_value", True).over(days)).alias("_value"))
    return found.where("_asked").select(key, at, *[F.col("_value")[c].alias(c) for c in columns])
