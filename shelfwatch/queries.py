"""Named jobs over a warehouse folder.

Each function takes a session and the folder holding the stored and landed
tables (one Parquet table per name) and returns the job's result DataFrame.
Jobs whose purpose includes writing (reports, loads, feature files) write
below the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import dedup, profiling
from shelfwatch.plans import cleaning, daily, demand, features, forecast, landing, model, regularize, repair, reports, warehouse
from shelfwatch.sources import categories, snapshots, tables
from shelfwatch.functions.timestamps import ntz_literal
from shelfwatch.session import work_dir
from shelfwatch.streaming import ingest, price_watch
from shelfwatch.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, base: str, name: str, *cols: str) -> DataFrame:
    return read_table(spark, base, name, *cols)


# ---------------------------------------------------------------- features

def period_bounds(spark: SparkSession, base: str) -> DataFrame:
    return features.period_bounds(_t(spark, base, "sales_history", "crawl_timestamp"))


def closing_quantity(spark: SparkSession, base: str) -> DataFrame:
    return features.closing_quantity(_t(spark, base, "sales_history"))


def opening_quantity(spark: SparkSession, base: str) -> DataFrame:
    return features.opening_quantity(_t(spark, base, "sales_history"))


def first_last_price(spark: SparkSession, base: str) -> DataFrame:
    return features.first_last_price(_t(spark, base, "price_history"))


def rating_peak(spark: SparkSession, base: str) -> DataFrame:
    return features.rating_peak(_t(spark, base, "rating_history"))


def feature_join(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_join(_t(spark, base, "products"), _t(spark, base, "sales_history"),
                                 _t(spark, base, "price_history"), _t(spark, base, "rating_history"))


def target_variable(spark: SparkSession, base: str) -> DataFrame:
    """Write each product's period sales and return what was written."""
    sold = features.target_variable(_t(spark, base, "products"), _t(spark, base, "sales_history"))
    path = f"{work_dir(spark, 'target_variable')}/target_variable"
    sold.write.parquet(path)
    return spark.read.schema(sold.schema).parquet(path)


def top_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Write the best-selling products as one file in descending order and return them in that order."""
    top = features.top_sellers(target_variable(spark, base))
    path = f"{work_dir(spark, 'top_sellers')}/top_sellers"
    top.coalesce(1).write.parquet(path)
    return features.top_sellers(spark.read.schema(top.schema).parquet(path))


def product_features(spark: SparkSession, base: str, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    df = features.product_features(_t(spark, base, "products"), _t(spark, base, "sales_history"),
                                   _t(spark, base, "price_history"), _t(spark, base, "rating_history"),
                                   as_of=as_of)
    paths = features.write_feature_outputs(df, work_dir(spark, "product_features"))
    return spark.read.parquet(paths["features"])


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    return daily.daily_sales(_t(spark, base, "sales_history"))


def price_episodes(spark: SparkSession, base: str) -> DataFrame:
    return daily.price_episodes(_t(spark, base, "price_history"), _t(spark, base, "sales_history"))


def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast daily sales; the model is saved, and its error on the last day logged."""
    out = work_dir(spark, "sales_forecast")
    daily.last_readings(_t(spark, base, "sales_history")).write.parquet(f"{out}/readings")
    forecasts = forecast.forecast(spark.read.parquet(f"{out}/readings"), f"{out}/model")
    forecasts.write.parquet(f"{out}/forecasts")
    forecasts = spark.read.schema(forecasts.schema).parquet(f"{out}/forecasts")
    log.info("sales_forecast: mean absolute error on the last day: %s", forecast.held_out_errors(forecasts).first())
    return forecasts


def category_trends(spark: SparkSession, base: str) -> DataFrame:
    return demand.category_trends(*[_t(spark, base, t) for t in ("sales_history", "price_history", "products", "categories")])


def forecast_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Write the training table for sales forecasts and return it."""
    rows = demand.forecast_training_set(*[_t(spark, base, t) for t in ("sales_history", "price_history", "rating_history", "product_details")])
    path = work_dir(spark, "forecast_training_set")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def price_response(spark: SparkSession, base: str) -> DataFrame:
    return demand.price_response(*[_t(spark, base, t) for t in ("sales_history", "price_history", "products")])


def seller_market_share(spark: SparkSession, base: str) -> DataFrame:
    return features.seller_market_share(*[_t(spark, base, t) for t in ("products", "sales_history", "product_details", "sellers")])


# ---------------------------------------------------------------- reports

def _written(df: DataFrame, order, label: str) -> DataFrame:
    """Write a report in its order (``None`` when ``df`` is already sorted)
    below the work folder; return what was written."""
    path = work_dir(df.sparkSession, label)
    (df.orderBy(*order) if order else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


REPORT_TABLES = ("products", "sellers", "price_history", "sales_history", "rating_history", "product_details")


def _report_inputs(spark: SparkSession, base: str):
    return tuple(_t(spark, base, name) for name in REPORT_TABLES)


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    products, sellers, prices, sales, ratings, details = _report_inputs(spark, base)
    df = reports.latest_snapshot(products, prices, sales, ratings, details, sellers, order=reports.snapshot_order())
    return _written(df, None, "latest_snapshot")


def latest_snapshot_one_row(spark: SparkSession, base: str) -> DataFrame:
    products, sellers, prices, sales, ratings, details = _report_inputs(spark, base)
    df = reports.latest_snapshot(products, prices, sales, ratings, details, sellers, one_row=True,
                                 order=reports.snapshot_order())
    return _written(df, None, "latest_snapshot_one_row")


def bestseller_flag(spark: SparkSession, base: str) -> DataFrame:
    return reports.bestseller_flag(_t(spark, base, "sales_history"))


def bestseller_flag_approx(spark: SparkSession, base: str) -> DataFrame:
    return reports.bestseller_flag(_t(spark, base, "sales_history"), approximate=True)


def _export_history(spark: SparkSession, base: str, table: str) -> DataFrame:
    df = reports.export_history(_t(spark, base, table), _t(spark, base, "products"), table)
    return _written(df, reports.history_order(), f"export_{table}")


def export_price_history(spark: SparkSession, base: str) -> DataFrame:
    return _export_history(spark, base, "price_history")


def export_sales_history(spark: SparkSession, base: str) -> DataFrame:
    return _export_history(spark, base, "sales_history")


def export_rating_history(spark: SparkSession, base: str) -> DataFrame:
    return _export_history(spark, base, "rating_history")


def export_product_details(spark: SparkSession, base: str) -> DataFrame:
    df = reports.export_product_details(_t(spark, base, "product_details"), _t(spark, base, "products"),
                                        _t(spark, base, "sellers"), order=reports.details_order())
    return _written(df, None, "export_product_details")


def export_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.export_products(_t(spark, base, "products"), work_dir(spark, "export_products"))


def export_sellers(spark: SparkSession, base: str) -> DataFrame:
    return reports.export_sellers(_t(spark, base, "sellers"), work_dir(spark, "export_sellers"))


def detail_json_fields(spark: SparkSession, base: str) -> DataFrame:
    return reports.detail_json_fields(_t(spark, base, "product_details"))


def export_all(spark: SparkSession, base: str, only: str | None = None, names: dict | None = None) -> DataFrame:
    products, sellers, prices, sales, ratings, details = _report_inputs(spark, base)
    frames = reports.report_frames(products, sellers, prices, sales, ratings, details)
    return reports.export_all(frames, work_dir(spark, "export_all"), only=only, names=names)


# ---------------------------------------------------------------- sections and regularisation

def section_labels(spark: SparkSession, base: str) -> DataFrame:
    return regularize.section_labels(_t(spark, base, "price_history"))


def section_filter(spark: SparkSession, base: str) -> DataFrame:
    return regularize.section_filter(_t(spark, base, "price_history"))


def section_counts(spark: SparkSession, base: str) -> DataFrame:
    return regularize.section_counts(_t(spark, base, "price_history", "crawl_timestamp"))


def daily_section_pivot(spark: SparkSession, base: str) -> DataFrame:
    return regularize.daily_section_pivot(_t(spark, base, "price_history", "crawl_timestamp"))


def section_coverage(spark: SparkSession, base: str) -> DataFrame:
    return regularize.section_coverage(daily_section_pivot(spark, base))


def dedup_ignoring_id(spark: SparkSession, base: str) -> DataFrame:
    return dedup.dedup_ignoring(_t(spark, base, "price_history"), "id")


def dedup_sections(spark: SparkSession, base: str, keep: str = "first") -> DataFrame:
    labelled = regularize.with_sections(_t(spark, base, "price_history")).where(
        F.col("crawl_section").isNotNull())
    return regularize.dedup_sections(labelled, keep).select(
        "id", "product_id", "date", "crawl_section", "crawl_timestamp", "price")


def regularize_history(spark: SparkSession, base: str) -> DataFrame:
    """Regularise the price history, write it partitioned by business date, and log the rows each step removed."""
    prices, products = _t(spark, base, "price_history"), _t(spark, base, "products")
    joined = regularize.regularize_steps(prices, products)["joined"]
    labelled = regularize.with_sections(joined)
    sectioned = labelled.where(F.col("crawl_section").isNotNull())
    kept = regularize.dedup_sections(dedup.dedup_ignoring(sectioned, "id"), "first")
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_name")
    result = kept.join(names, "product_id").select(*regularize.RESULT_COLUMNS)
    path = work_dir(spark, "regularized_price_history")
    result.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    written = spark.read.schema(result.schema).parquet(path).select(*regularize.RESULT_COLUMNS)
    alike = labelled.groupBy(*[c for c in labelled.columns if c != "id"]).agg(F.count("*").alias("n"))
    in_section = F.col("crawl_section").isNotNull()
    n = alike.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("joined"), F.count_if(in_section).alias("unique"),
                  F.coalesce(F.sum(F.when(in_section, F.col("n"))), F.lit(0)).alias("sectioned")).first()
    log.info("regularize: %d joined rows, %d removed by the section filter, %d exact re-loads removed, "
             "%d section duplicates removed", n.joined, n.joined - n.sectioned, n.sectioned - n.unique, n.unique - written.count())
    return written


def _regular(spark: SparkSession, base: str) -> DataFrame:
    return regularize.regularize_history(_t(spark, base, "price_history"), _t(spark, base, "products"))


def regularized_price_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Write the list of (date, section) slots and each product's prices in them; return the matrix."""
    out = work_dir(spark, "price_matrix")
    slots = regularize.price_slots(regular := regularize_history(spark, base))
    slots.write.parquet(f"{out}/slots")
    matrix = regularize.price_matrix(regular, spark.read.schema(slots.schema).parquet(f"{out}/slots"))
    matrix.write.parquet(f"{out}/matrix")
    return spark.read.schema(matrix.schema).parquet(f"{out}/matrix")


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return regularize.daily_counts(_regular(spark, base))


def observation_frequency(spark: SparkSession, base: str) -> DataFrame:
    return regularize.observation_frequency(_regular(spark, base))


def observation_histogram(spark: SparkSession, base: str) -> DataFrame:
    return regularize.observation_histogram(_regular(spark, base))


# ---------------------------------------------------------------- lookups

def product_ids(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "products", "id").orderBy("id")


def products_by_category(spark: SparkSession, base: str, category_id: int = 41017) -> DataFrame:
    return _t(spark, base, "products").where(F.col("category_id") == F.lit(category_id)).orderBy("id")


def preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return _t(spark, base, "products").orderBy("id").limit(n)


def product_day_lookup(spark: SparkSession, base: str, product_id: int | None = None, day=None) -> DataFrame:
    """Price rows of one product, optionally on one calendar date.

    Without an explicit product the smallest observed product id is used.
    The product and day predicates are literals, so they reach the Parquet scan
    (row groups are skipped on their min/max statistics).
    """
    prices = _t(spark, base, "price_history")
    if product_id is None:
        product_id = prices.agg(F.min("product_id")).first()[0]
    out = prices.where(F.col("product_id") == F.lit(product_id))
    if day is not None:
        start = dt.datetime.combine(day, dt.time())
        out = out.where((F.col("crawl_timestamp") >= ntz_literal(start))
                        & (F.col("crawl_timestamp") < ntz_literal(start + dt.timedelta(days=1))))
    return out


def drop_missing_seller(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "product_details").where(F.col("seller_id").isNotNull())


def dedup_keep_last(spark: SparkSession, base: str) -> DataFrame:
    return dedup.keep_last(_t(spark, base, "product_details"), ["product_id"], ["id"])


# Equivalent SQL (DuckDB, tables as views) for the lookups above.
PRODUCT_IDS_SQL = "SELECT id FROM products"
PRODUCTS_BY_CATEGORY_SQL = "SELECT * FROM products WHERE category_id = 41017"
PREVIEW_SQL = "SELECT * FROM products ORDER BY id LIMIT 5"
PRODUCT_DAY_LOOKUP_SQL = "SELECT * FROM price_history WHERE product_id = (SELECT min(product_id) FROM price_history)"
DROP_MISSING_SELLER_SQL = "SELECT * FROM product_details WHERE seller_id IS NOT NULL"
DEDUP_KEEP_LAST_SQL = """
SELECT d.* FROM product_details d
WHERE d.id = (SELECT max(id) FROM product_details x WHERE x.product_id = d.product_id)
"""
DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT product_id) FROM price_history) AS distinct_products,
       (SELECT count(DISTINCT seller_id) FROM product_details WHERE seller_id IS NOT NULL AND seller_id <> 0)
         AS distinct_sellers
"""


# ---------------------------------------------------------------- cleaning and profiling

def _observations(spark: SparkSession, base: str) -> DataFrame:
    runs, items = snapshots.landed_tables(spark, base)
    return snapshots.observations(runs, items)


def clean_tables(spark: SparkSession, base: str) -> DataFrame:
    products, sellers, prices, sales, ratings, details = _report_inputs(spark, base)
    exported = reports.export_product_details(details, products, sellers)
    frames = {"products": products, "sellers": sellers,
              "price_history": reports.export_history(prices, products, "price_history"),
              "sales_history": reports.export_history(sales, products, "sales_history"),
              "rating_history": reports.export_history(ratings, products, "rating_history"),
              "product_details": exported.observe(obs := Observation("seller_rows"),
                                                  F.count(F.lit(1)).alias("n"),
                                                  F.count_if(F.col("seller_id").isNull()).alias("no_seller"))}
    cleaned = cleaning.clean_tables(frames, work_dir(spark, "clean_tables"))
    log.info("clean_tables: %d of %d detail rows removed for a missing seller",
             obs.get["no_seller"], obs.get["n"])
    return cleaned


def clean_brand(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_brand(_t(spark, base, "product_details", "id", "brand"))


def badge_codes(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.badge_codes(_t(spark, base, "product_details", "id", "badges"))


def parse_json_column(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.parse_json_column(_t(spark, base, "product_details", "id", "brand"))


def coercion_loss(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.coercion_loss(_observations(spark, base))


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.coerce_numeric(_observations(spark, base))


def parse_timestamps(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    return cleaning.parse_timestamps(_t(spark, base, "crawl_runs"), strict)


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.cleaning_audit(_t(spark, base, "product_details"), _t(spark, base, "products"),
                                   _t(spark, base, "sellers"), _t(spark, base, "price_history"))


def repair_histories(spark: SparkSession, base: str) -> DataFrame:
    """Write the four histories without copies, rows of unknown products apart; return the counts."""
    histories = {t: _t(spark, base, t) for t in tables.HISTORY_TABLES}
    return repair.repair_histories(histories, _t(spark, base, "products"), work_dir(spark, "repaired"))


def describe_table(spark: SparkSession, base: str) -> DataFrame:
    prices = _t(spark, base, "price_history")
    products = _t(spark, base, "products")
    return profiling.describe([(prices, ["price", "original_price", "discount", "discount_rate"])],
                              [(products, ["name", "category_name"])])


def describe_table_approx(spark: SparkSession, base: str) -> DataFrame:
    return profiling.describe_approx(_t(spark, base, "price_history"),
                                     ["price", "original_price", "discount", "discount_rate"])


def null_profile(spark: SparkSession, base: str, non_zero_only: bool = False) -> DataFrame:
    return profiling.null_profile(_t(spark, base, "product_details"), non_zero_only)


def table_summary(spark: SparkSession, base: str) -> DataFrame:
    time_cols = {"products": "created_at", "sellers": "last_updated"}
    names = ["products", "price_history", "sales_history", "rating_history", "product_details", "sellers"]
    return profiling.table_summary([(n, _t(spark, base, n), time_cols.get(n, "crawl_timestamp")) for n in names])

DESCRIBE_TABLE_SQL = """
WITH n AS (
  UNPIVOT (SELECT CAST(price AS DOUBLE) AS price, CAST(original_price AS DOUBLE) AS original_price,
                  CAST(discount AS DOUBLE) AS discount, CAST(discount_rate AS DOUBLE) AS discount_rate
           FROM price_history)
  ON price, original_price, discount, discount_rate INTO NAME "column" VALUE v),
t AS (UNPIVOT (SELECT name, category_name FROM products) ON name, category_name INTO NAME "column" VALUE v),
tf AS (SELECT "column", v, count(*) AS c FROM t WHERE v IS NOT NULL GROUP BY ALL)
SELECT "column", CAST(count(v) AS BIGINT) AS count, CAST(NULL AS BIGINT) AS distinct, CAST(NULL AS VARCHAR) AS mode,
       CAST(NULL AS BIGINT) AS mode_freq, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM n GROUP BY "column"
UNION ALL
SELECT "column", CAST(sum(c) AS BIGINT), CAST(count(*) AS BIGINT), arg_min(v, (-c, v)), CAST(max(c) AS BIGINT),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM tf GROUP BY "column"
"""

NULL_PROFILE_SQL = """
UNPIVOT (SELECT CAST(count_if(id IS NULL) AS BIGINT) AS id, CAST(count_if(product_id IS NULL) AS BIGINT) AS product_id,
                CAST(count_if(brand IS NULL) AS BIGINT) AS brand, CAST(count_if(categories IS NULL) AS BIGINT) AS categories,
                CAST(count_if(specifications IS NULL) AS BIGINT) AS specifications,
                CAST(count_if(badges IS NULL) AS BIGINT) AS badges, CAST(count_if(seller_id IS NULL) AS BIGINT) AS seller_id,
                CAST(count_if(crawl_timestamp IS NULL) AS BIGINT) AS crawl_timestamp
         FROM product_details)
ON COLUMNS(*) INTO NAME "column" VALUE nulls
"""

TABLE_SUMMARY_SQL = """
SELECT 'products' AS table_name, count(*) AS rows, 7 AS columns, min(created_at) AS time_min, max(created_at) AS time_max FROM products
UNION ALL SELECT 'price_history', count(*), 7, min(crawl_timestamp), max(crawl_timestamp) FROM price_history
UNION ALL SELECT 'sales_history', count(*), 5, min(crawl_timestamp), max(crawl_timestamp) FROM sales_history
UNION ALL SELECT 'rating_history', count(*), 5, min(crawl_timestamp), max(crawl_timestamp) FROM rating_history
UNION ALL SELECT 'product_details', count(*), 8, min(crawl_timestamp), max(crawl_timestamp) FROM product_details
UNION ALL SELECT 'sellers', count(*), 5, min(last_updated), max(last_updated) FROM sellers
"""

PARSE_TIMESTAMPS_SQL = r"""
SELECT file_name,
       CASE WHEN regexp_matches(start_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
            THEN TRY_CAST(replace(start_time, 'T', ' ') AS TIMESTAMP) END AS start_time,
       CASE WHEN regexp_matches(end_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
            THEN TRY_CAST(replace(end_time, 'T', ' ') AS TIMESTAMP) END AS end_time
FROM crawl_runs
"""


# ---------------------------------------------------------------- landed snapshots and loading

def _landed(spark: SparkSession, base: str):
    return snapshots.landed_tables(spark, base)


def snapshot_flatten(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.snapshot_flatten(_observations(spark, base))


def product_rows(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.product_rows(_observations(spark, base))


def price_rows(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.price_rows(_observations(spark, base))


def sales_rows(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.sales_rows(_observations(spark, base))


def rating_rows(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.rating_rows(_observations(spark, base))


def detail_rows(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.detail_rows(_observations(spark, base))


def detail_rows_full(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.detail_rows_full(_observations(spark, base))


def reject_invalid(spark: SparkSession, base: str) -> DataFrame:
    """Failed and rejected items with a reason, written to a quarantine table."""
    rejected = warehouse.reject_invalid(warehouse.classified_items(*_landed(spark, base)))
    path = work_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def union_runs(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.union_runs(*_landed(spark, base))


def snapshot_catalog(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.snapshot_catalog(_t(spark, base, "crawl_runs"))


def snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    """Readable snapshot files with their counts; the names of unreadable ones are written beside."""
    runs, items = _landed(spark, base)
    skipped = work_dir(spark, "unreadable_files")
    warehouse.unreadable_files(runs).write.parquet(skipped)
    n = spark.read.parquet(skipped).count()
    if n:
        log.warning("skipped %d unreadable snapshot files, listed in %s", n, skipped)
    return warehouse.snapshot_scan(runs, items)


def category_scan(spark: SparkSession, base: str) -> DataFrame:
    return categories.read_categories(spark, tables.table_path(base, "categories"))


def category_run_stats(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.category_run_stats(*_landed(spark, base))


def run_stats(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.run_stats(*_landed(spark, base))


def run_log_append(spark: SparkSession, base: str, crawl_type: str = "full") -> DataFrame:
    """Append one run record per loaded file to a run log; return the records."""
    root = work_dir(spark, "warehouse")
    warehouse.write_load(root, {"crawl_logs": warehouse.run_log_rows(*_landed(spark, base), crawl_type=crawl_type)})
    return _t(spark, root, "crawl_logs")


def crawl_log_history(spark: SparkSession, base: str, crawl_type: str = "full") -> DataFrame:
    """Log every readable landed file after the stored records; return the whole log.

    Ids continue from the largest stored one in load order, so loading the
    files at once or in several loads gives the same log.
    """
    stored, root = _t(spark, base, "crawl_logs"), work_dir(spark, "warehouse")
    last = warehouse.largest_ids({"crawl_logs": stored})["crawl_logs"]
    warehouse.write_load(root, {"crawl_logs": warehouse.run_log_rows(*_landed(spark, base), crawl_type=crawl_type, first_id=last + 1)})
    new = _t(spark, root, "crawl_logs")
    return stored.select(*new.columns).unionByName(new)


def _stored_items(spark: SparkSession, base: str, fields=()) -> DataFrame:
    return warehouse.stored(warehouse.parsed_items(*_landed(spark, base), fields))


def new_vs_updated(spark: SparkSession, base: str) -> DataFrame:
    st = _stored_items(spark, base)
    return warehouse.new_vs_updated(st, _t(spark, base, "products", "id"))


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    st = warehouse.with_load_sequence(_stored_items(spark, base))
    maxima = {t.split("_")[0] if t != "product_details" else "detail": warehouse.table_max_id(_t(spark, base, t, "id"))
              for t in tables.HISTORY_TABLES}
    return warehouse.assign_ids(st, maxima)


def history_append(spark: SparkSession, base: str) -> DataFrame:
    """Append newly loaded price rows (ids continuing the stored sequence),
    partitioned by run date; return the appended rows."""
    st = warehouse.with_load_sequence(_stored_items(spark, base, warehouse.PRICE_FIELDS))
    rows = warehouse.history_rows(st, warehouse.table_max_id(_t(spark, base, "price_history", "id")),
                                  "price_history")
    root = work_dir(spark, "warehouse")
    warehouse.write_load(root, {"price_history": rows})
    return _t(spark, root, "price_history")


def products_upsert(spark: SparkSession, base: str, load_time=None) -> DataFrame:
    st = _stored_items(spark, base, warehouse.PRODUCT_FIELDS)
    out = warehouse.products_upsert(_t(spark, base, "products"), st, load_time or warehouse.utc_now_seconds())
    path = f"{work_dir(spark, 'warehouse')}/products"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sellers_insert_new(spark: SparkSession, base: str, load_time=None) -> DataFrame:
    st = _stored_items(spark, base, warehouse.SELLER_FIELDS)
    return warehouse.sellers_insert_new(_t(spark, base, "sellers"), st, load_time or warehouse.utc_now_seconds())


def sellers_upsert(spark: SparkSession, base: str, load_time=None) -> DataFrame:
    st = _stored_items(spark, base, warehouse.SELLER_FIELDS)
    out = warehouse.sellers_upsert(_t(spark, base, "sellers"), st, load_time or warehouse.utc_now_seconds())
    path = f"{work_dir(spark, 'warehouse')}/sellers"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_warehouse(spark: SparkSession, base: str, load_time=None) -> DataFrame:
    """Rebuild a warehouse from every landed file; return per-file outcomes."""
    runs, items = _landed(spark, base)
    staged = warehouse.load(work_dir(spark, "warehouse"), runs, items, load_time=load_time)
    return warehouse.build_report(runs, staged)


def _stored_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {t: _t(spark, base, t) for t in ("products", "sellers", *tables.HISTORY_TABLES)}


def update_warehouse(spark: SparkSession, base: str, load_time=None) -> DataFrame:
    """Load landed files on top of the stored warehouse; return per-file outcomes
    with new and updated products and new sellers."""
    runs, items = _landed(spark, base)
    before = _stored_tables(spark, base)
    staged = warehouse.load(work_dir(spark, "warehouse"), runs, items, before, load_time=load_time)
    return warehouse.update_report(runs, staged, before["products"], before["sellers"])


def refresh_features(spark: SparkSession, base: str, load_time=features.DEFAULT_AS_OF, as_of=features.DEFAULT_AS_OF) -> DataFrame:
    """Load the landed files, then rebuild reports and features from old and new history together.

    Known products keep their creation time, so a reload doesn't make them look new.
    """
    before, root = _stored_tables(spark, base), work_dir(spark, "warehouse")
    warehouse.load(root, *_landed(spark, base), before, load_time=load_time, keep_created=True)
    after = warehouse.tables_after(spark, root, before)
    reports.export_all(reports.report_frames(*[after[t] for t in REPORT_TABLES]), work_dir(spark, "export_all"))
    df = features.product_features(after["products"], after["sales_history"], after["price_history"], after["rating_history"], as_of=as_of)
    return spark.read.parquet(features.write_feature_outputs(df, work_dir(spark, "product_features"))["features"])


def full_detail_report(spark: SparkSession, base: str, load_time=None) -> DataFrame:
    """Load the landed files with everything their items say about a product, then report the whole detail history."""
    before, root = _stored_tables(spark, base), work_dir(spark, "warehouse")
    warehouse.load(root, *_landed(spark, base), before, load_time=load_time, details="full")
    after = warehouse.tables_after(spark, root, before)
    report = reports.full_detail_report(after["product_details"], after["products"], after["sellers"])
    return _written(report, None, "full_detail_report")


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    runs, items = _landed(spark, base)
    parsed = warehouse.parsed_items(runs, items, warehouse.SELLER_FIELDS)
    report = warehouse.update_report(runs, parsed, _t(spark, base, "products"), _t(spark, base, "sellers"))
    return warehouse.with_total(report)


# ---------------------------------------------------------------- landing replies, streaming

def listing_cap(spark: SparkSession, base: str, cap: int = landing.DEFAULT_CAP) -> DataFrame:
    return landing.listing_cap(_t(spark, base, "listing_pages"), cap)


def listing_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return landing.listing_outcomes(_t(spark, base, "listing_pages"), _t(spark, base, "product_payloads"))


def seller_enrich(spark: SparkSession, base: str) -> DataFrame:
    return landing.seller_enrich(_t(spark, base, "product_payloads"), _t(spark, base, "follower_replies"))


def _replies(spark: SparkSession, base: str):
    return (_t(spark, base, "listing_pages"), _t(spark, base, "product_payloads"),
            _t(spark, base, "follower_replies"),
            categories.read_categories(spark, tables.table_path(base, "categories")))


def assemble_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The run's snapshot items; the nested documents are written alongside."""
    pages, payloads, replies, cats = _replies(spark, base)
    landing.write_documents(landing.snapshot_documents(pages, payloads, replies, cats),
                            work_dir(spark, "snapshot_documents"))
    return landing.assemble_items(pages, payloads, replies, cats)


def snapshot_write(spark: SparkSession, base: str) -> DataFrame:
    """Write one snapshot document per run and node; return the documents read
    back as landed runs and items would be (one row per item)."""
    pages, payloads, replies, cats = _replies(spark, base)
    path = work_dir(spark, "snapshot_documents")
    landing.write_documents(landing.snapshot_documents(pages, payloads, replies, cats), path)
    runs, items = snapshots.read_snapshot_documents(spark, path, glob="*.json")
    return items.join(runs, "file_name").select(
        "file_name", "start_time", "position", "product_id", "success", "category_id", "category_name", "error",
        "details")


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the landed items as a stream (each file once) and return what was stored."""
    root = work_dir(spark, "stream_ingest")
    items = ingest.item_stream(spark, tables.table_path(base, "snapshot_items"))
    ingest.run_ingest(spark, items, lambda s: _t(s, base, "crawl_runs"), f"{root}/tables", f"{root}/checkpoint")
    return ingest.ingested(spark, f"{root}/tables")


def stream_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Watch the landed items as a stream and return the price changes they bring."""
    root = work_dir(spark, "stream_price_changes")
    items = ingest.item_stream(spark, tables.table_path(base, "snapshot_items"))
    price_watch.watch(spark, items, lambda s: _t(s, base, "crawl_runs"), lambda s: _t(s, base, "price_history"),
                      f"{root}/tables", f"{root}/checkpoint")
    return price_watch.current_changes(spark, f"{root}/tables")


def period_sales_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the period-sales model on the feature table; return each product's
    prediction with its train/test side (held-out metrics are logged).  Without
    products to learn from, predictions are null."""
    feats = features.product_features(_t(spark, base, "products"), _t(spark, base, "sales_history"),
                                      _t(spark, base, "price_history"), _t(spark, base, "rating_history"))
    path = work_dir(spark, "model_features")
    feats.write.mode("overwrite").parquet(path)
    frame = model.model_frame(spark.read.parquet(path), _t(spark, base, "products"))
    if frame.where("split = 'train'").isEmpty():
        return frame.select("product_id", "split", model.TARGET, F.lit(None).cast("double").alias("prediction"))
    fitted = model.train(frame)
    predictions = model.predict(fitted, frame)
    log.info("period sales model, held-out products: %s", model.evaluate(predictions).first())
    return predictions

CSV_EXPORT_SQL = """
SELECT id, nullif(name, '') AS name, nullif(short_description, '') AS short_description, nullif(url_key, '') AS url_key,
       category_id, nullif(category_name, '') AS category_name, created_at
FROM products
"""

EXPORT_ALL_SQL = f"""
SELECT 'products' AS report, CAST(count(*) AS BIGINT) AS rows FROM products
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'price_history', count(*) FROM price_history h JOIN products p ON p.id = h.product_id
UNION ALL SELECT 'sales_history', count(*) FROM sales_history h JOIN products p ON p.id = h.product_id
UNION ALL SELECT 'rating_history', count(*) FROM rating_history h JOIN products p ON p.id = h.product_id
UNION ALL SELECT 'product_details', count(*) FROM product_details h JOIN products p ON p.id = h.product_id
UNION ALL SELECT 'latest_snapshot', count(*) FROM ({reports.LATEST_SNAPSHOT_SQL}) s
"""

CATEGORY_SCAN_SQL = "SELECT id, name, url FROM categories"
