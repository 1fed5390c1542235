"""Period sales and the model-ready feature table.

The sales period is bounded by the first and last observation of the sales
history.  Opening stock is read over the whole first calendar day, closing
stock only at the last observation instant, so a product missing from the
last run scores no sales and one missing on day one counts its lifetime sales.

Plan shape: one tiny aggregate resolves the bounds (Parquet footers answer it
when aggregate push-down applies); the bounds then become literal predicates
that reach the Parquet scan, so only the first day and the last run are read
for the counters.  Each history is reduced to one row per product with partial
(map-side) aggregation before any join, so a product holding a large share of
the rows never lands whole in one task, and the products dimension is joined
to per-product frames that are all hash-partitioned on the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import floor_div, round_half_even
from shelfwatch.functions.timestamps import MICROS_PER_DAY, micros_between, ntz_literal
from shelfwatch.operators.latest import latest_row

DEFAULT_AS_OF = dt.datetime(2025, 4, 1, 0, 0, 0)


def period_bounds(sales: DataFrame) -> DataFrame:
    """One row: ``period_start``, ``period_end`` and ``first_day``."""
    return (sales.agg(F.min("crawl_timestamp").alias("period_start"),
                      F.max("crawl_timestamp").alias("period_end"))
            .withColumn("first_day", F.to_date("period_start")))


def bounds_values(sales: DataFrame):
    """``(period_start, period_end)`` as Python values (one-row aggregate)."""
    row = sales.agg(F.min("crawl_timestamp").alias("lo"), F.max("crawl_timestamp").alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def closing_quantity(sales: DataFrame, hi=None) -> DataFrame:
    """``qty_new``: largest lifetime counter per product at exactly the last instant."""
    if hi is None:
        _, hi = bounds_values(sales)
    if hi is None:
        return sales.where(F.lit(False)).select("product_id", F.col("all_time_quantity_sold").alias("qty_new"))
    return (sales.where(F.col("crawl_timestamp") == ntz_literal(hi))
            .groupBy("product_id").agg(F.max("all_time_quantity_sold").alias("qty_new")))


def opening_quantity(sales: DataFrame, lo=None) -> DataFrame:
    """``qty_old``: largest lifetime counter per product over the first calendar day."""
    if lo is None:
        lo, _ = bounds_values(sales)
    if lo is None:
        return sales.where(F.lit(False)).select("product_id", F.col("all_time_quantity_sold").alias("qty_old"))
    day_start = dt.datetime.combine(lo.date(), dt.time())
    day_end = day_start + dt.timedelta(days=1)
    return (sales.where((F.col("crawl_timestamp") >= ntz_literal(day_start)) & (F.col("crawl_timestamp") < ntz_literal(day_end)))
            .groupBy("product_id").agg(F.max("all_time_quantity_sold").alias("qty_old")))


def first_last_price(prices: DataFrame) -> DataFrame:
    """Each product's earliest and latest price in one aggregate.

    Ties on time go to the lowest id for the first price and the highest id
    for the last; rows without a timestamp are ignored.
    """
    order = F.struct("crawl_timestamp", "id")
    return (prices.where(F.col("crawl_timestamp").isNotNull())
            .groupBy("product_id")
            .agg(F.min_by("price", order).alias("price_old"), F.max_by("price", order).alias("price_new")))


def rating_peak(ratings: DataFrame) -> DataFrame:
    """Largest review count and largest average rating, taken independently."""
    return ratings.groupBy("product_id").agg(
        F.max("review_count").alias("review_count"), F.max("rating_average").alias("rating_average"))


def _counters(products: DataFrame, sales: DataFrame) -> DataFrame:
    lo, hi = bounds_values(sales)
    return (products.select(F.col("id").alias("product_id"), "name", "created_at")
            .join(opening_quantity(sales, lo), "product_id", "left")
            .join(closing_quantity(sales, hi), "product_id", "left"))


def feature_join(products: DataFrame, sales: DataFrame, prices: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every product with opening and closing counters, first and last price
    and peak rating, before imputation (missing values stay NULL)."""
    peak = ratings.groupBy("product_id").agg(
        F.max("review_count").alias("review_count_max"), F.max("rating_average").alias("rating_max"))
    return (_counters(products, sales)
            .join(first_last_price(prices), "product_id", "left")
            .join(peak, "product_id", "left")
            .select("product_id", "name", "created_at", "qty_old", "qty_new", "price_old", "price_new",
                    "review_count_max", "rating_max"))


def impute_counters(df: DataFrame) -> DataFrame:
    """Missing opening counter is 0; missing closing counter is the opening one."""
    return (df.withColumn("qty_old", F.coalesce("qty_old", F.lit(0)).cast("long"))
            .withColumn("qty_new", F.coalesce("qty_new", "qty_old").cast("long")))


def period_sales(df: DataFrame) -> DataFrame:
    """``quantity_sold_in_period = qty_new - qty_old``; may be negative."""
    return df.withColumn("quantity_sold_in_period", (F.col("qty_new") - F.col("qty_old")).cast("long"))


def target_variable(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Units each product sold in the period, for every product."""
    return (period_sales(impute_counters(_counters(products, sales)))
            .select("product_id", "name", "quantity_sold_in_period"))


def top_sellers(target: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest period sales, ties to the smaller id
    (planned as a top-k, not a full sort)."""
    return target.orderBy(F.desc("quantity_sold_in_period"), F.asc("product_id")).limit(n)


def price_change_raw(price_old, price_new):
    """Relative change, undefined (NULL) when a price is missing or the old price is 0."""
    return F.when(price_old.isNotNull() & price_new.isNotNull() & (price_old != F.lit(0.0)),
                  (price_new - price_old) / price_old)


def product_features(products: DataFrame, sales: DataFrame, prices: DataFrame, ratings: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 12-column feature table, one row per product."""
    base = (_counters(products, sales)
            .join(first_last_price(prices), "product_id", "left")
            .join(ratings.groupBy("product_id").agg(F.max("review_count").alias("review_count")),
                  "product_id", "left"))
    df = period_sales(impute_counters(base))
    df = (df.withColumn("price_old", F.coalesce("price_old", "price_new"))
          .withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("long")))
    old, new = F.col("price_old"), F.col("price_new")
    raw = price_change_raw(old, new)
    sold, qty_old = F.col("quantity_sold_in_period"), F.col("qty_old")
    both_missing_or_zero = (old.isNull() & new.isNull()) | ((old == F.lit(0.0)) & (new == F.lit(0.0)))
    elasticity = (F.when((qty_old > 0) & raw.isNotNull() & (raw != F.lit(0.0)),
                         round_half_even((sold.cast("double") / qty_old.cast("double")) / raw))
                  .when((qty_old > 0) & both_missing_or_zero, F.lit(None).cast("double"))
                  .otherwise(F.lit(0.0)))
    age_us = micros_between(F.col("created_at"), ntz_literal(as_of))
    days = floor_div(age_us, MICROS_PER_DAY)
    days = F.when(days == 0, F.lit(1)).otherwise(days)
    density = round_half_even(F.col("review_count").cast("double") / days.cast("double"))
    return df.select(
        "product_id", "name", "created_at", "qty_old", "qty_new", "quantity_sold_in_period",
        "price_old", "price_new",
        round_half_even(raw * F.lit(100.0)).alias("price_change_rate"),
        elasticity.alias("price_elasticity"),
        "review_count",
        density.alias("review_density"))


def write_feature_outputs(features: DataFrame, out_dir: str, top_n: int = 10, fmt: str = "parquet",
                          columns: list[str] | None = None) -> dict:
    """Write the feature table and the top-sellers file; return their paths.

    ``fmt="csv"`` writes plain UTF-8 CSV (no byte-order mark), optionally with
    a subset of the columns; the top sellers are then one ordered file.
    """
    from shelfwatch.sources.csv import write_csv

    paths = {"features": f"{out_dir}/product_features", "top_sellers": f"{out_dir}/top_sellers"}
    if fmt == "csv":
        write_csv(features, paths["features"], bom=False, columns=columns)
        top = top_sellers(features.select("product_id", "name", "quantity_sold_in_period"), top_n)
        write_csv(top, paths["top_sellers"], single_file=True, bom=False)
        return paths
    features.write.mode("overwrite").parquet(paths["features"])
    written = features.sparkSession.read.parquet(paths["features"])
    top = top_sellers(written.select("product_id", "name", "quantity_sold_in_period"), top_n)
    top.coalesce(1).write.mode("overwrite").parquet(paths["top_sellers"])
    return paths


def seller_market_share(products: DataFrame, sales: DataFrame, details: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each seller's share of the units sold in every category during the period.

    A product belongs to the seller of its newest detail row.  Products without
    a category or seller form groups of their own.  The share is null where a
    category sold nothing on balance.
    """
    seller_of = latest_row(details, keep=["seller_id"])
    sold = (products.select(F.col("id").alias("product_id"), "category_id")
            .join(target_variable(products, sales).select("product_id", "quantity_sold_in_period"), "product_id")
            .join(seller_of, "product_id", "left"))
    groups = sold.groupBy("category_id", "seller_id").agg(F.count("*").alias("products"), F.sum("quantity_sold_in_period").alias("units_sold"))
    whole = F.sum("units_sold").over(Window.partitionBy("category_id"))
    share = F.when(whole != 0, F.col("units_sold") / whole)
    return (groups.withColumn("share", share).join(sellers.select("seller_id", "seller_name"), "seller_id", "left")
            .select("category_id", "seller_id", "seller_name", "products", "units_sold", "share"))


# Equivalent SQL (DuckDB, tables as views) for the jobs above.
PERIOD_BOUNDS_SQL = """
SELECT min(crawl_timestamp) AS period_start, max(crawl_timestamp) AS period_end,
       CAST(min(crawl_timestamp) AS DATE) AS first_day
FROM sales_history
"""

CLOSING_QUANTITY_SQL = """
SELECT s.product_id, max(s.all_time_quantity_sold) AS qty_new
FROM sales_history s
WHERE s.crawl_timestamp = (SELECT max(crawl_timestamp) FROM sales_history)
GROUP BY s.product_id
"""

OPENING_QUANTITY_SQL = """
SELECT s.product_id, max(s.all_time_quantity_sold) AS qty_old
FROM sales_history s
WHERE CAST(s.crawl_timestamp AS DATE) = (SELECT CAST(min(crawl_timestamp) AS DATE) FROM sales_history)
GROUP BY s.product_id
"""

FIRST_LAST_PRICE_SQL = """
SELECT product_id,
       arg_min_null(price, (crawl_timestamp, id)) AS price_old,
       arg_max_null(price, (crawl_timestamp, id)) AS price_new
FROM price_history WHERE crawl_timestamp IS NOT NULL
GROUP BY product_id
"""

RATING_PEAK_SQL = """
SELECT product_id, max(review_count) AS review_count, max(rating_average) AS rating_average
FROM rating_history GROUP BY product_id
"""

_COUNTERS_CTE = f"""
o AS ({OPENING_QUANTITY_SQL}),
n AS ({CLOSING_QUANTITY_SQL}),
fl AS ({FIRST_LAST_PRICE_SQL}),
rp AS (SELECT product_id, max(review_count) AS review_count_max, max(rating_average) AS rating_max
       FROM rating_history GROUP BY product_id)
"""

TARGET_VARIABLE_SQL = f"""
WITH {_COUNTERS_CTE}
SELECT p.id AS product_id, p.name,
       CAST(coalesce(n.qty_new, o.qty_old, 0) - coalesce(o.qty_old, 0) AS BIGINT) AS quantity_sold_in_period
FROM products p LEFT JOIN o ON o.product_id = p.id LEFT JOIN n ON n.product_id = p.id
"""

TOP_SELLERS_SQL = f"""
SELECT * FROM ({TARGET_VARIABLE_SQL}) t
ORDER BY quantity_sold_in_period DESC, product_id ASC LIMIT 10
"""

FEATURE_JOIN_SQL = f"""
WITH {_COUNTERS_CTE}
SELECT p.id AS product_id, p.name, p.created_at, o.qty_old, n.qty_new, fl.price_old, fl.price_new,
       rp.review_count_max, rp.rating_max
FROM products p LEFT JOIN o ON o.product_id = p.id LEFT JOIN n ON n.product_id = p.id
LEFT JOIN fl ON fl.product_id = p.id LEFT JOIN rp ON rp.product_id = p.id
"""

PRODUCT_FEATURES_SQL = f"""
WITH {_COUNTERS_CTE},
b AS (
  SELECT p.id AS product_id, p.name, p.created_at,
         CAST(coalesce(o.qty_old, 0) AS BIGINT) AS qty_old,
         CAST(coalesce(n.qty_new, o.qty_old, 0) AS BIGINT) AS qty_new,
         coalesce(fl.price_old, fl.price_new) AS price_old, fl.price_new,
         CAST(coalesce(rp.review_count_max, 0) AS BIGINT) AS review_count
  FROM products p LEFT JOIN o ON o.product_id = p.id LEFT JOIN n ON n.product_id = p.id
  LEFT JOIN fl ON fl.product_id = p.id LEFT JOIN rp ON rp.product_id = p.id),
c AS (
  SELECT *, qty_new - qty_old AS sold,
         CASE WHEN price_old IS NOT NULL AND price_new IS NOT NULL AND price_old <> 0
              THEN (price_new - price_old) / price_old END AS raw,
         CAST(floor((epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS d0
  FROM b)
SELECT product_id, name, created_at, qty_old, qty_new, CAST(sold AS BIGINT) AS quantity_sold_in_period,
       price_old, price_new,
       round_even(raw * 100.0 * 100.0, 0) / 100.0 + 0.0 AS price_change_rate,
       CASE WHEN qty_old > 0 AND raw IS NOT NULL AND raw <> 0
              THEN round_even(((CAST(sold AS DOUBLE) / CAST(qty_old AS DOUBLE)) / raw) * 100.0, 0) / 100.0 + 0.0
            WHEN qty_old > 0 AND ((price_old IS NULL AND price_new IS NULL) OR (price_old = 0 AND price_new = 0))
              THEN NULL
            ELSE 0.0 END AS price_elasticity,
       review_count,
       round_even((CAST(review_count AS DOUBLE) / CAST(CASE WHEN d0 = 0 THEN 1 ELSE d0 END AS DOUBLE)) * 100.0, 0) / 100.0 + 0.0
         AS review_density
FROM c
"""

SELLER_MARKET_SHARE_SQL = f"""
WITH d AS (SELECT product_id, arg_max({{'s': seller_id}}, (crawl_timestamp, id)).s AS seller_id
           FROM product_details WHERE crawl_timestamp IS NOT NULL GROUP BY product_id),
g AS (SELECT p.category_id, d.seller_id, count(*) AS products, CAST(sum(t.quantity_sold_in_period) AS BIGINT) AS units_sold
      FROM products p JOIN ({TARGET_VARIABLE_SQL}) t ON t.product_id = p.id LEFT JOIN d ON d.product_id = p.id GROUP BY ALL),
c AS (SELECT category_id, sum(units_sold) AS whole FROM g GROUP BY category_id)
SELECT g.category_id, g.seller_id, s.seller_name, g.products, g.units_sold,
       CASE WHEN c.whole <> 0 THEN g.units_sold / c.whole END AS share
FROM g JOIN c ON c.category_id IS NOT DISTINCT FROM g.category_id LEFT JOIN sellers s ON s.seller_id = g.seller_id
"""
