"""Warehouse tables stored as Parquet, one folder (or file) per table.

Reads select only the needed columns so that Catalyst prunes the Parquet scan,
and filters written against these frames are pushed into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("short_description", T.StringType()), T.StructField("url_key", T.StringType()),
    T.StructField("category_id", T.LongType()), T.StructField("category_name", T.StringType()),
    T.StructField("created_at", TS)])

PRICE_HISTORY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()), T.StructField("original_price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()), T.StructField("discount_rate", T.LongType()),
    T.StructField("crawl_timestamp", TS)])

SALES_HISTORY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("quantity_sold", T.LongType()), T.StructField("all_time_quantity_sold", T.LongType()),
    T.StructField("crawl_timestamp", TS)])

RATING_HISTORY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("rating_average", T.DoubleType()), T.StructField("review_count", T.LongType()),
    T.StructField("crawl_timestamp", TS)])

PRODUCT_DETAILS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("brand", T.StringType()), T.StructField("categories", T.StringType()),
    T.StructField("specifications", T.StringType()), T.StructField("badges", T.StringType()),
    T.StructField("seller_id", T.LongType()), T.StructField("crawl_timestamp", TS)])

SELLERS = T.StructType([
    T.StructField("seller_id", T.LongType()), T.StructField("seller_name", T.StringType()),
    T.StructField("seller_url", T.StringType()), T.StructField("seller_total_follower", T.LongType()),
    T.StructField("last_updated", TS)])

CRAWL_LOGS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("crawl_type", T.StringType()),
    T.StructField("start_time", TS), T.StructField("end_time", TS),
    T.StructField("products_count", T.LongType()), T.StructField("errors_count", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("categories_crawled", T.StringType())])

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])

CRAWL_RUNS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()), T.StructField("duration_seconds", T.DoubleType())])

SNAPSHOT_ITEMS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("product_id", T.StringType()), T.StructField("success", T.BooleanType()),
    T.StructField("category_id", T.LongType()), T.StructField("category_name", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("details", T.StringType())])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("product_id", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("reject_reason", T.StringType())])

#: The column that partitions a loaded warehouse's tables, and its table of complete loads.
LOAD = "load"
LOADS = T.StructType([T.StructField(LOAD, T.LongType()), T.StructField("finished_at", TS)])

SCHEMAS = {
    "products": PRODUCTS, "price_history": PRICE_HISTORY, "sales_history": SALES_HISTORY,
    "rating_history": RATING_HISTORY, "product_details": PRODUCT_DETAILS, "sellers": SELLERS,
    "crawl_logs": CRAWL_LOGS, "categories": CATEGORIES, "crawl_runs": CRAWL_RUNS,
    "snapshot_items": SNAPSHOT_ITEMS, "quarantine": QUARANTINE,
}

HISTORY_TABLES = ("price_history", "sales_history", "rating_history", "product_details")
APPENDED_TABLES = (*HISTORY_TABLES, "crawl_logs", "quarantine")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Read one table below ``base``; optionally only some columns.

    Tables of a loaded warehouse are partitioned by load.  Of these, only
    complete loads count: all of them for tables that loads append to, the last
    one for tables that each load writes anew.
    """
    try:
        df = spark.read.parquet(table_path(base, name))
        loaded = LOAD in df.columns
    except AnalysisException as exc:  # loads without any row leave no file to take the columns from
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        loaded = True
    if loaded:
        df = read_loaded(spark, base, name)
    return df.select(*columns) if columns else df


def read_loaded(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a loaded warehouse as of its last complete load."""
    loads = [r[0] for r in spark.read.schema(LOADS).parquet(table_path(base, "loads")).select(LOAD).collect()]
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(LOAD, T.LongType())])
    counted = loads if name in APPENDED_TABLES else [max(loads, default=None)]
    return spark.read.schema(schema).parquet(table_path(base, name)).where(F.col(LOAD).isin(counted)).select(*SCHEMAS[name].fieldNames())
