"""Price changes told from landed snapshot files as they arrive.

Every batch adds the prices it brings to a table of observations, then compares
anew all observations of the products it touches, stored and landed.  A file
that arrives late thus corrects or withdraws changes told before, and neither
the order of files nor their split into batches matters.

Tables below ``out_root``, each with a ``batch_id`` partition that a replayed
batch rewrites: ``observed`` (landed prices), ``touched`` (the products compared
in a batch) and ``changes`` (their price changes as of that batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.plans import warehouse
from shelfwatch.sources.snapshots import readable_runs

OBSERVED = "file_name string, product_id bigint, price double, dated boolean"
CHANGES = "product_id bigint, crawl_timestamp timestamp_ntz, price double, previous_price double, previous_timestamp timestamp_ntz"


def _read(spark: SparkSession, out_root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out_root}/{name}")


def price_changes(prices: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed observations whose price differs from the product's newest earlier one.

    Both tables have product_id, price and crawl_timestamp; rows lacking one are
    ignored.  Observations of a product at the same time count as one, with the
    lowest price.
    """
    columns = ["product_id", "crawl_timestamp", "price"]
    seen = prices.select(*columns, F.lit(False).alias("landed")).unionByName(landed.select(*columns, F.lit(True).alias("landed")))
    once = seen.dropna(subset=columns).groupBy("product_id", "crawl_timestamp").agg(F.min("price").alias("price"), F.max("landed").alias("landed"))
    before = Window.partitionBy("product_id").orderBy("crawl_timestamp")
    told = once.select("*", F.lag("price").over(before).alias("previous_price"), F.lag("crawl_timestamp").over(before).alias("previous_timestamp"))
    return told.where(F.col("landed") & (F.col("price") != F.col("previous_price"))).drop("landed")


def process_batch(batch: DataFrame, batch_id: int, runs_loader, prices_loader, out_root: str) -> None:
    """Take in one micro-batch and compare the products it touches."""
    spark = batch.sparkSession
    all_runs = runs_loader(spark)
    items = warehouse.with_payload_fields(warehouse.stored(warehouse.classify(batch)), ["f_price"])
    landed_files = all_runs.select("file_name", F.lit(True).alias("dated")).distinct()
    observed = items.select("file_name", F.col("pid").alias("product_id"), F.col("f_price").alias("price")).join(landed_files, "file_name", "left")
    (observed.withColumn("dated", F.coalesce("dated", F.lit(False))).distinct()
     .write.mode("overwrite").parquet(f"{out_root}/observed/batch_id={batch_id}"))
    known = _read(spark, out_root, "observed", OBSERVED).where(F.col("batch_id") <= batch_id)
    waited = known.where(~F.col("dated")).join(landed_files.select("file_name"), "file_name", "left_semi")
    touched = known.where(F.col("batch_id") == batch_id).select("product_id").unionByName(waited.select("product_id")).distinct()
    touched.write.mode("overwrite").parquet(f"{out_root}/touched/batch_id={batch_id}")
    touched = _read(spark, out_root, "touched", "product_id bigint").where(F.col("batch_id") == batch_id)
    started = readable_runs(all_runs).select("file_name", F.col("start_ts").alias("crawl_timestamp"))
    landed = known.join(touched, "product_id", "left_semi").join(started, "file_name")
    stored = prices_loader(spark).join(touched, "product_id", "left_semi")
    price_changes(stored, landed).write.mode("overwrite").parquet(f"{out_root}/changes/batch_id={batch_id}")


def watch(spark: SparkSession, items: DataFrame, runs_loader, prices_loader, out_root: str, checkpoint: str) -> None:
    """Take in every landed file not seen yet, then stop.

    ``runs_loader`` and ``prices_loader`` take the session and return the landed
    runs and the stored price history.  A restart with the same checkpoint goes
    on where the last call stopped.  Items of files that can't be read are
    skipped; items whose run lands after them count from the next batch on.
    """
    query = (items.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, runs_loader, prices_loader, out_root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """All price changes as of the last batch that touched each product."""
    spark.createDataFrame([], "product_id bigint").write.mode("overwrite").parquet(f"{out_root}/touched/batch_id=-1")
    spark.createDataFrame([], CHANGES).write.mode("overwrite").parquet(f"{out_root}/changes/batch_id=-1")
    last = _read(spark, out_root, "touched", "product_id bigint").groupBy("product_id").agg(F.max("batch_id").alias("batch_id"))
    return _read(spark, out_root, "changes", CHANGES).join(last, ["product_id", "batch_id"], "left_semi").drop("batch_id")


# Equivalent SQL (DuckDB, tables as views).
STREAM_PRICE_CHANGES_SQL = f"""
WITH o AS (
  SELECT product_id, crawl_timestamp, price, false AS landed FROM price_history
  UNION ALL SELECT product_id, crawl_timestamp, price, true FROM ({warehouse.STREAM_INGEST_SQL})),
u AS (SELECT product_id, crawl_timestamp, min(price) AS price, bool_or(landed) AS landed FROM o
      WHERE price IS NOT NULL AND crawl_timestamp IS NOT NULL GROUP BY ALL),
b AS (SELECT *, lag(price) OVER w AS previous_price, lag(crawl_timestamp) OVER w AS previous_timestamp
      FROM u WINDOW w AS (PARTITION BY product_id ORDER BY crawl_timestamp))
SELECT product_id, crawl_timestamp, price, previous_price, previous_timestamp FROM b WHERE landed AND price <> previous_price
"""
