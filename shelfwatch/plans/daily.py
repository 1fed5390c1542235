"""Sales day by day and prices from change to change.

Histories are reduced before any window runs over a product: sales to one
reading a day, prices to runs of equal price within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.as_of import as_of

COUNTER = "all_time_quantity_sold"


def readings(sales: DataFrame) -> DataFrame:
    """Sales rows that tell a lifetime counter at a known time."""
    return sales.where(F.col("crawl_timestamp").isNotNull() & F.col(COUNTER).isNotNull())


def last_readings(sales: DataFrame) -> DataFrame:
    """Per product and date with a reading: the day's last counter and when it was read."""
    last = F.max_by(F.struct(COUNTER, "crawl_timestamp"), F.struct("crawl_timestamp", "id")).alias("last")
    by_day = readings(sales).groupBy("product_id", F.to_date("crawl_timestamp").alias("date")).agg(last)
    return by_day.select("product_id", "date", F.col(f"last.{COUNTER}").alias("counter"), F.col("last.crawl_timestamp").alias("read_at"))


def with_changes(by_day: DataFrame) -> DataFrame:
    """``by_day`` with the days and units since the product's date before, both null on its first."""
    before = Window.partitionBy("product_id").orderBy("date")
    return by_day.select("*", F.date_diff("date", F.lag("date").over(before)).alias("days"),
                         (F.col("counter") - F.lag("counter").over(before)).alias("units_sold"))


def daily_sales(sales: DataFrame) -> DataFrame:
    """Units each product sold per day, one row for each date with a reading; negative where the counter fell."""
    return with_changes(last_readings(sales)).select("product_id", "date", "counter", "days", "units_sold")


def price_runs(prices: DataFrame) -> DataFrame:
    """Per product, its longest runs of equal price in time order: episode, price, valid_from, valid_to, observations."""
    seen = prices.where(F.col("crawl_timestamp").isNotNull()).select(
        "product_id", "crawl_timestamp", "id", "price", F.to_date("crawl_timestamp").alias("_day"))

    def number_runs(df, group, order):
        place = Window.partitionBy(*group).orderBy(*order)
        changed = F.coalesce(F.col("price") != F.lag("price").over(place), F.lit(True))
        return df.withColumn("_changed", changed.cast("long")).withColumn("_run", F.sum("_changed").over(place))

    in_day = (number_runs(seen, ["product_id", "_day"], ["crawl_timestamp", "id"]).groupBy("product_id", "_day", "_run")
              .agg(F.first("price").alias("price"), F.min(F.struct("crawl_timestamp", "id")).alias("start"), F.count("*").alias("n")))
    runs = (number_runs(in_day.drop("_run"), ["product_id"], ["start"]).groupBy("product_id", F.col("_run").alias("episode"))
            .agg(F.first("price").alias("price"), F.min("start.crawl_timestamp").alias("valid_from"), F.sum("n").alias("observations")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("episode"))
    return runs.select("product_id", "episode", "price", "valid_from", following.alias("valid_to"), "observations")


def price_episodes(prices: DataFrame, sales: DataFrame) -> DataFrame:
    """Each product's price episodes with the units sold while the price held.

    Units are the counter at the end minus the counter at the start of an
    episode, null where either is unknown; the last episode ends with the
    product's newest counter.
    """
    episodes, known = price_runs(prices), readings(sales)
    at = as_of(episodes.select("product_id", F.col("valid_from").alias("at")), known, [COUNTER])
    newest = known.groupBy("product_id").agg(F.max_by(COUNTER, F.struct("crawl_timestamp", "id")).alias("newest"))
    started = (episodes.join(at.withColumnRenamed("at", "valid_from"), ["product_id", "valid_from"], "left")
               .join(newest, "product_id", "left"))
    ended = F.lead(COUNTER).over(Window.partitionBy("product_id").orderBy("episode"))
    end = F.when(F.col("valid_to").isNull(), F.col("newest")).otherwise(ended)
    return started.select("product_id", "episode", "price", "valid_from", "valid_to", "observations", (end - F.col(COUNTER)).alias("units_sold"))


# Equivalent SQL (DuckDB, tables as views).
DAILY_SALES_SQL = """
WITH d AS (
  SELECT product_id, CAST(crawl_timestamp AS DATE) AS date, arg_max(all_time_quantity_sold, (crawl_timestamp, id)) AS counter
  FROM sales_history WHERE crawl_timestamp IS NOT NULL AND all_time_quantity_sold IS NOT NULL GROUP BY ALL)
SELECT product_id, date, counter, CAST(date - lag(date) OVER w AS INTEGER) AS days, counter - lag(counter) OVER w AS units_sold
FROM d WINDOW w AS (PARTITION BY product_id ORDER BY date)
"""

PRICE_EPISODES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN price = lag(price) OVER w THEN 0 ELSE 1 END AS changed
  FROM price_history WHERE crawl_timestamp IS NOT NULL WINDOW w AS (PARTITION BY product_id ORDER BY crawl_timestamp, id)),
r AS (SELECT *, sum(changed) OVER (PARTITION BY product_id ORDER BY crawl_timestamp, id) AS episode FROM p),
e AS (SELECT product_id, CAST(episode AS BIGINT) AS episode, any_value(price) AS price, min(crawl_timestamp) AS valid_from,
             count(*) AS observations FROM r GROUP BY product_id, episode),
t AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY episode) AS valid_to FROM e),
s AS (SELECT * FROM sales_history WHERE crawl_timestamp IS NOT NULL AND all_time_quantity_sold IS NOT NULL)
SELECT product_id, episode, price, valid_from, valid_to, observations,
       (SELECT arg_max(all_time_quantity_sold, (crawl_timestamp, id)) FROM s
        WHERE s.product_id = t.product_id AND (t.valid_to IS NULL OR s.crawl_timestamp <= t.valid_to))
       - (SELECT arg_max(all_time_quantity_sold, (crawl_timestamp, id)) FROM s
          WHERE s.product_id = t.product_id AND s.crawl_timestamp <= t.valid_from) AS units_sold
FROM t
"""
