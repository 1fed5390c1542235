"""The configured category list."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.tables import CATEGORIES

log = logging.getLogger(__name__)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Categories from a Parquet table, or from a JSON config document holding
    a ``categories`` array of ``{id, name, url}``.  An unreadable list gives an
    empty frame rather than an error."""
    try:
        if path.endswith(".json"):
            doc = spark.read.option("multiLine", True).schema(
                "categories array<struct<id bigint, name string, url string>>").json(path)
            df = doc.select(F.inline("categories"))
        else:
            df = spark.read.parquet(path)
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in CATEGORIES.fields])
        df.schema  # resolve now so a bad path or schema fails here
        return df
    except Exception as exc:  # the list is optional input; continue with none
        log.warning("category list %s unreadable: %s", path, exc)
        return spark.createDataFrame([], CATEGORIES)
