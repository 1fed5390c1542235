"""Loading landed snapshots into the warehouse.

Load semantics:

* Only readable files load (their start time parses); re-delivered item rows
  (same file and position) count once.
* Load order is file save time (from the name; files without one last), file
  name, then array position.  Every "first" and "last" below follows it.
* An item *fails* when ``success`` is not true.  A non-failed item is
  *rejected*, with the first reason that applies, when its payload is not a
  JSON object, has no id, name or price, or carries ``quantity_sold`` as an
  explicit null; rejected items go to a quarantine table instead of half
  loading.  The rest are *stored*.
* Every stored item appends one row to each history; history ids continue the
  table's stored maximum in load order.
* Products are replaced by id with the last stored item; sellers are added
  only at first sight (a refresh is a separate option).

Plan shape: one scan of the landed items feeds every output.  Per-id "first"
and "last" are ``min_by``/``max_by`` aggregations on a (load rank, position)
struct (partial aggregation, skew-safe).  Sequence numbers come from bounded
blocks (see :mod:`shelfwatch.operators.load_order`), never a global window
over items.  Known ids are matched with anti and semi joins.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.json_text import as_array, field, has_key, is_null_value, is_object
from shelfwatch.functions.timestamps import ntz_literal
from shelfwatch.operators.load_order import load_order_key, sequence
from shelfwatch.operators.one_row import attach
from shelfwatch.session import work_dir
from shelfwatch.sources.snapshots import details_variant, landed_items, parsed_runs, readable_runs, shred_documents
from shelfwatch.sources.tables import LOAD, LOADS, SCHEMAS, read_table, table_path

REJECT_REASONS = ("failed", "bad_details", "null_id", "null_name", "null_price", "null_quantity_sold")


def utc_now_seconds() -> dt.datetime:
    """Load stamp: the current UTC time in whole seconds, without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ------------------------------------------------------------------ classification

def classify(items: DataFrame) -> DataFrame:
    """Adds the parsed payload ``v``, the payload id ``pid`` and ``reject_reason``
    (NULL for stored items) to landed items."""
    v = F.col("v")
    obj = is_object(v)
    reason = (F.when(~F.coalesce(F.col("success"), F.lit(False)), F.lit("failed"))
              .when(~obj, F.lit("bad_details"))
              .when(F.try_variant_get(v, "$.id", "bigint").isNull(), F.lit("null_id"))
              .when(F.try_variant_get(v, "$.name", "variant").isNull() | is_null_value(v, "$.name"), F.lit("null_name"))
              .when(F.try_variant_get(v, "$.price", "variant").isNull() | is_null_value(v, "$.price"),
                    F.lit("null_price"))
              .when(is_null_value(v, "$.quantity_sold"), F.lit("null_quantity_sold")))
    return (items.withColumn("v", details_variant())
            .withColumn("pid", F.when(obj, F.try_variant_get(v, "$.id", "bigint")))
            .withColumn("reject_reason", reason))


def classified_items(crawl_runs: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    return classify(landed_items(crawl_runs, snapshot_items))


def stored(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull())


def reject_invalid(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "position", "product_id", "error", "reject_reason")


# ------------------------------------------------------------------ projections of observations

def snapshot_flatten(observations: DataFrame) -> DataFrame:
    return observations.select("file_name", "position", "product_id", "outer_id", "category_id", "category_name",
                               "crawl_timestamp", "details")


def _num(path: str, type_: str = "double") -> Column:
    return F.try_variant_get(F.col("v"), path, type_)


def _non_empty_array(v: Column) -> Column:
    return F.coalesce(F.size(as_array(v)) > 0, F.lit(False))


def _empty_value(v: Column) -> Column:
    """True for JSON null, {}, [] or ''."""
    text = F.to_json(v)
    return F.is_variant_null(v) | text.isin("{}", "[]", '""')


def payload_fields() -> dict:
    """Every payload field the loaders store, as expressions over the parsed
    payload ``v``.  Applied in one projection, the payload is parsed once per
    item; fields a job does not select are pruned by the optimizer."""
    v = F.col("v")
    brand = field(v, "$.brand")
    v3, b = field(v, "$.badges_v3"), field(v, "$.badges")
    badges = F.when(_non_empty_array(v3), v3).otherwise(b)
    name = field(v, "$.brand.name")
    authors = field(v, "$.authors")
    nameless = (brand.isNull() | _empty_value(brand) | name.isNull() | _empty_value(name))
    book = F.concat(F.lit('{"name":"Book","authors":'), F.to_json(authors), F.lit("}"))
    has_follower = has_key(v, "$.seller_info_enriched.total_follower")
    return {
        "f_name": _num("$.name", "string"),
        "f_short_description": _num("$.short_description", "string"),
        "f_url_key": _num("$.url_key", "string"),
        "f_price": _num("$.price"),
        "f_original_price": _num("$.original_price"),
        "f_discount": _num("$.discount"),
        "f_discount_rate": _num("$.discount_rate", "bigint"),
        "f_qty_null": is_null_value(v, "$.quantity_sold"),
        "f_quantity_sold": F.when(has_key(v, "$.quantity_sold.value"), _num("$.quantity_sold.value", "bigint"))
        .otherwise(F.lit(0).cast("long")),
        "f_all_time_quantity_sold": F.when(has_key(v, "$.all_time_quantity_sold"),
                                           _num("$.all_time_quantity_sold", "bigint"))
        .otherwise(F.lit(0).cast("long")),
        "f_lifetime_raw": _num("$.all_time_quantity_sold", "bigint"),
        "f_rating_average": _num("$.rating_average"),
        "f_review_count": _num("$.review_count", "bigint"),
        "f_brand": F.when(brand.isNotNull() & ~_empty_value(brand), F.to_json(brand)),
        "f_badges": F.when(badges.isNotNull() & ~_empty_value(badges), F.to_json(badges)),
        "f_brand_full": (F.when(nameless & _non_empty_array(authors), book)
                         .when(brand.isNotNull() & ~_empty_value(brand), F.to_json(brand))),
        "f_categories_full": F.coalesce(F.to_json(field(v, "$.categories")), F.lit("{}")),
        "f_specifications_full": F.coalesce(F.to_json(field(v, "$.specifications")), F.lit("[]")),
        "f_badges_full": (F.when(_non_empty_array(v3), F.to_json(v3))
                          .when(b.isNotNull() & ~_empty_value(b), F.to_json(b))
                          .otherwise(F.lit("[]"))),
        "f_seller_id": _num("$.seller_info_enriched.id", "bigint"),
        "f_seller_name": _num("$.seller_info_enriched.name", "string"),
        "f_seller_url": _num("$.seller_info_enriched.link", "string"),
        "f_seller_follower": _num("$.seller_info_enriched.total_follower", "bigint"),
        "f_seller_follower_or_zero": F.when(has_follower, _num("$.seller_info_enriched.total_follower", "bigint"))
        .otherwise(F.lit(0).cast("long")),
    }


# Fields the batch loader and the stream store; the full-insert detail form
# (``f_*_full``) is computed only where asked for.
LOADER_FIELDS = (
    "f_name", "f_short_description", "f_url_key", "f_price", "f_original_price", "f_discount", "f_discount_rate",
    "f_qty_null", "f_quantity_sold", "f_all_time_quantity_sold", "f_lifetime_raw", "f_rating_average",
    "f_review_count", "f_brand", "f_badges", "f_seller_id", "f_seller_name", "f_seller_url", "f_seller_follower",
    "f_seller_follower_or_zero")


PRODUCT_FIELDS = ("f_name", "f_short_description", "f_url_key")
PRICE_FIELDS = ("f_price", "f_original_price", "f_discount", "f_discount_rate")
SELLER_FIELDS = ("f_seller_id", "f_seller_name", "f_seller_url", "f_seller_follower", "f_seller_follower_or_zero")


def with_payload_fields(df: DataFrame, names=None) -> DataFrame:
    """Adds ``f_*`` payload field columns (all, or only ``names``); needs the
    parsed payload ``v``."""
    fields = payload_fields()
    names = list(fields) if names is None else names
    return df.select("*", *[fields[n].alias(n) for n in names])


def _fields(obs: DataFrame) -> DataFrame:
    return with_payload_fields(obs) if "v" in obs.columns and "f_price" not in obs.columns else obs


def product_rows(obs: DataFrame, id_col: str = "product_id", extra: tuple = ()) -> DataFrame:
    return _fields(obs).select("file_name", "position", F.col(id_col).alias("id"), F.col("f_name").alias("name"),
                               F.col("f_short_description").alias("short_description"),
                               F.col("f_url_key").alias("url_key"), "category_id", "category_name", *extra)


def price_rows(obs: DataFrame, id_col: str = "product_id", extra: tuple = ()) -> DataFrame:
    return _fields(obs).select("file_name", "position", F.col(id_col).alias("product_id"),
                               F.col("f_price").alias("price"), F.col("f_original_price").alias("original_price"),
                               F.col("f_discount").alias("discount"), F.col("f_discount_rate").alias("discount_rate"),
                               "crawl_timestamp", *extra)


def sales_rows(obs: DataFrame, id_col: str = "product_id", extra: tuple = ()) -> DataFrame:
    """Sales rows; an item with ``quantity_sold`` present as null gives none,
    an absent counter stores 0 and a null lifetime counter stays NULL."""
    return (_fields(obs).where(~F.col("f_qty_null"))
            .select("file_name", "position", F.col(id_col).alias("product_id"),
                    F.col("f_quantity_sold").alias("quantity_sold"),
                    F.col("f_all_time_quantity_sold").alias("all_time_quantity_sold"), "crawl_timestamp", *extra))


def rating_rows(obs: DataFrame, id_col: str = "product_id", extra: tuple = ()) -> DataFrame:
    return _fields(obs).select("file_name", "position", F.col(id_col).alias("product_id"),
                               F.col("f_rating_average").alias("rating_average"),
                               F.col("f_review_count").alias("review_count"), "crawl_timestamp", *extra)


def detail_rows(obs: DataFrame, id_col: str = "product_id", extra: tuple = ()) -> DataFrame:
    """Detail rows as the batch loader stores them: brand and badges as JSON
    text (``badges_v3`` when it is a non-empty list), no categories or
    specifications."""
    return _fields(obs).select(
        "file_name", "position", F.col(id_col).alias("product_id"), F.col("f_brand").alias("brand"),
        F.lit(None).cast("string").alias("categories"), F.lit(None).cast("string").alias("specifications"),
        F.col("f_badges").alias("badges"), F.col("f_seller_id").alias("seller_id"), "crawl_timestamp", *extra)


def detail_rows_full(obs: DataFrame, id_col: str = "product_id", extra: tuple = ()) -> DataFrame:
    """Detail rows as the full single-row insert stores them: categories and
    specifications kept, ``[]`` for no badges, and a nameless brand of a book
    turned into ``{"name": "Book", "authors": [...]}``."""
    return _fields(obs).select(
        "file_name", "position", F.col(id_col).alias("product_id"), F.col("f_brand_full").alias("brand"),
        F.col("f_categories_full").alias("categories"), F.col("f_specifications_full").alias("specifications"),
        F.col("f_badges_full").alias("badges"), F.col("f_seller_id").alias("seller_id"), "crawl_timestamp", *extra)


# ------------------------------------------------------------------ runs

def union_runs(crawl_runs: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    items = landed_items(crawl_runs, snapshot_items, distinct=False)
    return items.select("file_name", "position", "product_id", "success", "category_id", "crawl_timestamp")


def snapshot_catalog(crawl_runs: DataFrame) -> DataFrame:
    from shelfwatch.operators.load_order import file_rank
    files = parsed_runs(crawl_runs.select("file_name").distinct()
                        .withColumn("start_time", F.lit(None).cast("string"))
                        .withColumn("end_time", F.lit(None).cast("string")))
    ranked = file_rank(files.select("file_name", "file_time"))
    n = ranked.agg(F.max("load_rank").alias("_max"))
    return (attach(ranked, n)
            .select("file_name", "file_time", F.col("load_rank").cast("int").alias("load_rank"),
                    (F.col("load_rank") == F.col("_max")).alias("is_latest")))


def item_counts(crawl_runs: DataFrame, snapshot_items: DataFrame, landed: bool = False) -> DataFrame:
    """Per readable file: items, successful items and distinct categories; ``landed`` items were matched with their runs before."""
    items = snapshot_items if landed else landed_items(crawl_runs, snapshot_items)
    return items.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("success") == F.lit(True)).alias("successful"),
        F.count_distinct("category_id").alias("categories"),
        F.sort_array(F.collect_set("category_id")).alias("category_ids"))


def snapshot_scan(crawl_runs: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    runs = readable_runs(crawl_runs)
    counts = item_counts(crawl_runs, snapshot_items)
    return (runs.join(counts, "file_name", "left")
            .select("file_name", F.col("start_ts").alias("start_time"), F.col("end_ts").alias("end_time"),
                    "duration_seconds", F.coalesce("items", F.lit(0)).alias("items"),
                    F.coalesce("successful", F.lit(0)).alias("successful")))


def unreadable_files(crawl_runs: DataFrame) -> DataFrame:
    return parsed_runs(crawl_runs).where(~F.col("readable")).select("file_name", "start_time")


def category_run_stats(crawl_runs: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    items = landed_items(crawl_runs, snapshot_items)
    return items.groupBy("file_name", "category_id").agg(
        F.min("category_name").alias("category_name"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success") == F.lit(True)).alias("successful")
    ).withColumn("failed", F.col("total") - F.col("successful"))


def run_stats(crawl_runs: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    from shelfwatch.functions.timestamps import micros_between
    runs = readable_runs(crawl_runs)
    counts = item_counts(crawl_runs, snapshot_items)
    df = runs.join(counts, "file_name", "left")
    total = F.coalesce("items", F.lit(0))
    ok = F.coalesce("successful", F.lit(0))
    seconds = micros_between(F.col("start_ts"), F.col("end_ts")).cast("double") / F.lit(1e6)
    speed = (F.when(F.col("end_ts").isNull(), F.lit(None).cast("double"))
             .when(seconds <= 0, F.lit(0.0))
             .otherwise(total.cast("double") / seconds))
    return df.select("file_name", F.coalesce("categories", F.lit(0)).alias("total_categories"),
                     total.alias("total_products"), ok.alias("successful_products"),
                     (total - ok).alias("failed_products"), speed.alias("overall_speed"))


def run_log_rows(crawl_runs: DataFrame, snapshot_items: DataFrame, crawl_type: str = "full",
                 first_id: int = 1, landed: bool = False) -> DataFrame:
    runs = readable_runs(crawl_runs)
    counts = item_counts(crawl_runs, snapshot_items, landed)
    df = runs.join(counts, "file_name", "left")
    return df.select(
        (F.col("load_rank") + F.lit(first_id - 1)).cast("long").alias("id"),
        F.lit(crawl_type).alias("crawl_type"), F.col("start_ts").alias("start_time"),
        F.col("end_ts").alias("end_time"), F.coalesce("successful", F.lit(0)).alias("products_count"),
        (F.coalesce("items", F.lit(0)) - F.coalesce("successful", F.lit(0))).alias("errors_count"),
        F.lit("completed").alias("status"), F.lit(None).cast("string").alias("error_message"),
        F.to_json(F.coalesce("category_ids", F.array().cast("array<bigint>"))).alias("categories_crawled"))


# ------------------------------------------------------------------ keyed state

def _order() -> Column:
    return load_order_key()


def first_sightings(items: DataFrame, key: str) -> DataFrame:
    """Per key, the load-order key of its first stored item."""
    return items.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(_order()).alias("_first"))


def new_vs_updated(stored_items: DataFrame, products: DataFrame) -> DataFrame:
    """``new`` for the first stored sighting of an id unknown to products."""
    first = first_sightings(stored_items, "pid")
    unknown_first = first.join(products.select(F.col("id").alias("pid")), "pid", "left_anti")
    marked = stored_items.join(unknown_first, "pid", "left")
    is_new = F.coalesce(F.col("_first") == _order(), F.lit(False))
    return marked.select("file_name", "position", F.col("pid").alias("product_id"),
                         F.when(is_new, F.lit("new")).otherwise(F.lit("updated")).alias("status"))


def with_load_sequence(stored_items: DataFrame) -> DataFrame:
    """Adds ``seq``: the item's rank (1..n) in load order."""
    return sequence(stored_items, "load_rank", "position", "seq")


def table_max_id(df: DataFrame, col: str = "id") -> DataFrame:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("_max"))


def assign_ids(sequenced: DataFrame, maxima: dict) -> DataFrame:
    """History ids per stored item: each table's stored maximum plus the rank."""
    out = sequenced
    for name, max_df in maxima.items():
        out = attach(out, max_df.withColumnRenamed("_max", f"_max_{name}"))
    return out.select("file_name", "position",
                      *[(F.col(f"_max_{n}") + F.col("seq")).alias(f"{n}_id") for n in maxima])


HISTORY_PROJECTIONS = {"price_history": price_rows, "sales_history": sales_rows,
                       "rating_history": rating_rows, "product_details": detail_rows}


def history_rows(sequenced: DataFrame, max_id: DataFrame, table: str, details: str = "short") -> DataFrame:
    """Rows appended to one history: one per sequenced stored item, with id =
    the table's stored maximum (a one-row frame, attached as a constant) plus
    the item's rank.  ``details="full"`` gives detail rows in their full form."""
    src = attach(sequenced, max_id).withColumn("_id", F.col("_max") + F.col("seq"))
    project = detail_rows_full if (table, details) == ("product_details", "full") else HISTORY_PROJECTIONS[table]
    rows = project(src, id_col="pid", extra=("_id",))
    cols = [c for c in rows.columns if c not in ("file_name", "position", "_id")]
    return rows.select(F.col("_id").alias("id"), *cols)


def products_upsert(products: DataFrame, stored_items: DataFrame, load_time, keep_created: bool = False) -> DataFrame:
    """Products replaced by id with the last stored item in load order.

    They are stamped with the load time; ``keep_created`` leaves known products theirs.
    """
    latest = _fields(stored_items).groupBy("pid").agg(F.max_by(
        F.struct(F.col("f_name").alias("name"), F.col("f_short_description").alias("short_description"),
                 F.col("f_url_key").alias("url_key"), "category_id", "category_name"),
        _order()).alias("r"))
    fresh = latest.select(F.col("pid").alias("id"), "r.name", "r.short_description", "r.url_key",
                          "r.category_id", "r.category_name",
                          ntz_literal(load_time).alias("created_at"))
    kept = products.join(fresh.select("id"), "id", "left_anti")
    if keep_created:
        known = products.select("id", F.col("created_at").alias("_created"))
        fresh = fresh.join(known, "id", "left").select(*fresh.columns[:-1], F.coalesce("_created", "created_at").alias("created_at"))
    return kept.select(*fresh.columns).unionByName(fresh)


def _seller_struct(zero_follower_when_absent: bool) -> Column:
    follower = "f_seller_follower_or_zero" if zero_follower_when_absent else "f_seller_follower"
    return F.struct(F.col("f_seller_name").alias("seller_name"), F.col("f_seller_url").alias("seller_url"),
                    F.col(follower).alias("seller_total_follower"))


def _seller_items(stored_items: DataFrame) -> DataFrame:
    return (_fields(stored_items).withColumn("sid", F.col("f_seller_id"))
            .where(F.col("sid").isNotNull() & (F.col("sid") != 0)))


def sellers_insert_new(sellers: DataFrame, stored_items: DataFrame, load_time) -> DataFrame:
    """Known sellers unchanged, plus sellers seen for the first time (values
    from their first stored sighting)."""
    first = _seller_items(stored_items).groupBy("sid").agg(F.min_by(_seller_struct(False), _order()).alias("r"))
    new = (first.join(sellers.select(F.col("seller_id").alias("sid")), "sid", "left_anti")
           .select(F.col("sid").alias("seller_id"), "r.seller_name", "r.seller_url", "r.seller_total_follower",
                   ntz_literal(load_time).alias("last_updated")))
    return sellers.select(*new.columns).unionByName(new)


def sellers_upsert(sellers: DataFrame, stored_items: DataFrame, load_time) -> DataFrame:
    """Sellers refreshed from their last stored sighting and stamped."""
    last = _seller_items(stored_items).groupBy("sid").agg(F.max_by(_seller_struct(True), _order()).alias("r"))
    fresh = last.select(F.col("sid").alias("seller_id"), "r.seller_name", "r.seller_url", "r.seller_total_follower",
                        ntz_literal(load_time).alias("last_updated"))
    kept = sellers.join(fresh.select("seller_id"), "seller_id", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def new_seller_counts(stored_items: DataFrame, known_sellers: DataFrame | None) -> DataFrame:
    """Per file, distinct sellers whose first stored sighting is in it (and
    that are not already known)."""
    first = _seller_items(stored_items).groupBy("sid").agg(F.min(F.struct("load_rank", "position", "file_name"))
                                                           .alias("_f"))
    if known_sellers is not None:
        first = first.join(known_sellers.select(F.col("seller_id").alias("sid")), "sid", "left_anti")
    return first.groupBy(F.col("_f.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("new_sellers"))


def file_outcomes(classified: DataFrame) -> DataFrame:
    reason = F.col("reject_reason")
    return classified.groupBy("file_name").agg(
        F.count_if(reason.isNull()).alias("stored"),
        F.count_if(reason == "failed").alias("failed"),
        F.count_if(reason.isNotNull() & (reason != "failed")).alias("rejected"))


def build_report(crawl_runs: DataFrame, classified: DataFrame) -> DataFrame:
    runs = readable_runs(crawl_runs).select("file_name", F.col("start_ts").alias("crawl_timestamp"))
    new_sellers = new_seller_counts(stored(classified), None)
    return (runs.join(file_outcomes(classified), "file_name", "left")
            .join(new_sellers, "file_name", "left")
            .select("file_name", "crawl_timestamp",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("stored", "failed", "rejected", "new_sellers")]))


def update_report(crawl_runs: DataFrame, classified: DataFrame, products: DataFrame,
                  sellers: DataFrame) -> DataFrame:
    runs = readable_runs(crawl_runs).select("file_name")
    st = stored(classified)
    labels = new_vs_updated(st, products)
    new_products = labels.groupBy("file_name").agg(F.count_if(F.col("status") == "new").alias("new_products"))
    new_sellers = new_seller_counts(st, sellers)
    out = (runs.join(file_outcomes(classified), "file_name", "left")
           .join(new_products, "file_name", "left")
           .join(new_sellers, "file_name", "left"))
    c = {k: F.coalesce(k, F.lit(0)).cast("long") for k in ("stored", "failed", "rejected", "new_products",
                                                            "new_sellers")}
    return out.select("file_name", c["stored"].alias("stored"), c["failed"].alias("failed"),
                      c["rejected"].alias("rejected"), c["new_products"].alias("new_products"),
                      (c["stored"] - c["new_products"]).alias("updated_products"),
                      c["new_sellers"].alias("new_sellers"))


def with_total(report: DataFrame) -> DataFrame:
    counts = [c for c in report.columns if c != "file_name"]
    total = report.agg(*[F.sum(c).cast("long").alias(c) for c in counts]).select(
        F.lit(None).cast("string").alias("file_name"), *counts)
    return report.unionByName(total)


# ------------------------------------------------------------------ loads

def empty(spark, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def write_load(root: str, frames: dict[str, DataFrame], parallel: int = 4) -> int:
    """Append one load to the warehouse at ``root`` and return its number.

    Every table is ordinary Parquet, partitioned by load, histories by run date
    as well.  Independent tables are written as concurrent Spark jobs.  The load
    is entered in ``loads`` after all of them succeeded; until then readers
    pass it over, so a failed load changes nothing.
    """
    spark = next(iter(frames.values())).sparkSession
    number = time.time_ns() // 1000

    def write(table, df):
        path = f"{table_path(root, table)}/{LOAD}={number}"
        if table in HISTORY_PROJECTIONS:
            df.withColumn("run_date", F.to_date("crawl_timestamp")).hint("rebalance", "run_date").write.partitionBy("run_date").parquet(path)
        else:
            df.write.parquet(path)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for done in [pool.submit(write, table, df) for table, df in frames.items()]:
            done.result()
    spark.createDataFrame([(number, utc_now_seconds())], LOADS).write.mode("append").parquet(table_path(root, "loads"))
    return number


def parsed_items(crawl_runs: DataFrame, snapshot_items: DataFrame, fields=()) -> DataFrame:
    """Classified items with these payload ``fields`` (all for None), written without the payload.

    A filter on the classification would otherwise parse the payload text anew
    for each condition, and again for every output.
    """
    spark = crawl_runs.sparkSession
    parsed = with_payload_fields(classified_items(crawl_runs, snapshot_items), fields).drop("v", "details")
    path = work_dir(spark, "classified_items")
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def stage_items(crawl_runs: DataFrame, snapshot_items: DataFrame, fields=LOADER_FIELDS) -> DataFrame:
    """Classify the landed items, extract the payload ``fields`` (all for None) once, and write
    them with each stored item's load sequence.

    The classification is written first, so the payload text is parsed once
    and the sequence numbering (which reads its input twice) runs over the
    written, narrow columns.  Every output of the load reads the staging
    table, which also cuts the lineage back to the landed files.
    """
    spark = crawl_runs.sparkSession
    c = parsed_items(crawl_runs, snapshot_items, fields)
    keys = with_load_sequence(stored(c).select("file_name", "position", "load_rank")).select(
        "file_name", "position", "seq")
    staged = c.join(keys, ["file_name", "position"], "left")
    path = work_dir(spark, "staged_items")
    staged.write.parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def largest_ids(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The largest id of each given history and of the run log, 0 for missing and empty ones; one small job."""
    names = (*HISTORY_PROJECTIONS, "crawl_logs")
    parts = [table_max_id(tables[t]).select(F.lit(t).alias("table"), "_max") for t in names if t in tables]
    found = {r["table"]: int(r["_max"]) for r in reduce(DataFrame.unionByName, parts).collect()} if parts else {}
    return {t: found.get(t, 0) for t in names}


def load(root: str, crawl_runs: DataFrame, snapshot_items: DataFrame, before: dict[str, DataFrame] | None = None,
         load_time=None, refresh_sellers: bool = False, keep_created: bool = False, details: str = "short") -> DataFrame:
    """Load landed files into the warehouse at ``root``; returns the staged, classified items.

    ``before`` are the tables as they stand (none for a rebuild): ids continue
    theirs, and known products and sellers are told from new ones.
    ``keep_created`` leaves the creation time of known products as it was,
    instead of the load time.  ``details="full"`` stores categories,
    specifications and book authors too.
    """
    spark, before = crawl_runs.sparkSession, before or {}
    load_time = load_time or utc_now_seconds()
    products, sellers = (before[t] if t in before else empty(spark, t) for t in ("products", "sellers"))
    staged = stage_items(crawl_runs, snapshot_items, None if details == "full" else LOADER_FIELDS)
    st, last = stored(staged), largest_ids(before)
    frames = {t: history_rows(st, spark.createDataFrame([(last[t],)], "_max long"), t, details) for t in HISTORY_PROJECTIONS}
    frames |= {
        "products": products_upsert(products, st, load_time, keep_created),
        "sellers": (sellers_upsert if refresh_sellers else sellers_insert_new)(sellers, st, load_time),
        "quarantine": reject_invalid(staged),
        "crawl_logs": run_log_rows(crawl_runs, staged, first_id=last["crawl_logs"] + 1, landed=True),
    }
    write_load(root, frames)
    return staged


def tables_after(spark, root: str, before: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables after loads into a ``root`` of their own: ``before`` with what they appended, dimensions as last written."""
    after = {}
    for table in ("products", "sellers", *HISTORY_PROJECTIONS):
        new = read_table(spark, root, table)
        after[table] = before[table].select(*new.columns).unionByName(new) if table in HISTORY_PROJECTIONS and table in before else new
    return after


def load_documents(spark, landing: str, root: str, before: dict[str, DataFrame], files: str | list[str] = "all",
                   load_time=None) -> DataFrame:
    """Load JSON snapshot documents landed below ``landing`` into the warehouse at ``root``.

    ``files`` chooses all documents, the latest one, or named ones.  Returns one
    row for each chosen document with its outcome; one that can't be read is
    passed over and counts nothing.
    """
    runs, items = shred_documents(spark, landing, files)
    staged = load(root, runs, items, before, load_time)
    report = update_report(runs, staged, before["products"], before["sellers"])
    return (runs.select("file_name").join(report.withColumn("readable", F.lit(True)), "file_name", "left")
            .select("file_name", F.coalesce("readable", F.lit(False)).alias("readable"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in report.columns if c != "file_name"]))


# ------------------------------------------------------------------ equivalent SQL (DuckDB, tables as views)

_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$'"


def _ts_sql(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, {_ISO}) THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END)"


_FILE_TIME_SQL = ("try_strptime(nullif(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), "
                  "'(\\d{8}_\\d{6})', 1), ''), '%Y%m%d_%H%M%S')")

RUNS_SQL = f"""
SELECT file_name, {_ts_sql('start_time')} AS start_ts, {_ts_sql('end_time')} AS end_ts, duration_seconds,
       {_FILE_TIME_SQL} AS file_time
FROM crawl_runs
"""

READABLE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY file_time ASC NULLS LAST, file_name) AS load_rank
FROM ({RUNS_SQL}) r WHERE start_ts IS NOT NULL
"""

ITEMS_SQL = f"""
SELECT i.*, r.start_ts AS crawl_timestamp, r.load_rank
FROM (SELECT DISTINCT * FROM snapshot_items) i JOIN ({READABLE_SQL}) r ON r.file_name = i.file_name
"""

_OBJ = "(json_valid(details) AND json_type(details) = 'OBJECT')"

CLASSIFIED_SQL = f"""
SELECT *,
  CASE WHEN {_OBJ} THEN TRY_CAST(json_extract_string(details, '$.id') AS BIGINT) END AS pid,
  CASE WHEN NOT coalesce(success, false) THEN 'failed'
       WHEN NOT coalesce({_OBJ}, false) THEN 'bad_details'
       WHEN TRY_CAST(json_extract_string(details, '$.id') AS BIGINT) IS NULL THEN 'null_id'
       WHEN json_extract(details, '$.name') IS NULL OR json_type(details, '$.name') = 'NULL' THEN 'null_name'
       WHEN json_extract(details, '$.price') IS NULL OR json_type(details, '$.price') = 'NULL' THEN 'null_price'
       WHEN json_type(details, '$.quantity_sold') = 'NULL' THEN 'null_quantity_sold' END AS reject_reason
FROM ({ITEMS_SQL}) x
"""

SNAPSHOT_CATALOG_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, {_FILE_TIME_SQL} AS file_time FROM crawl_runs),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY file_time ASC NULLS LAST, file_name) AS INTEGER) AS load_rank FROM f)
SELECT file_name, file_time, load_rank, load_rank = (SELECT max(load_rank) FROM r) AS is_latest FROM r
"""

UNION_RUNS_SQL = f"""
SELECT i.file_name, i.position, i.product_id, i.success, i.category_id, r.start_ts AS crawl_timestamp
FROM snapshot_items i JOIN ({READABLE_SQL}) r ON r.file_name = i.file_name
"""

SNAPSHOT_FLATTEN_SQL = f"""
SELECT file_name, position, CASE WHEN {_OBJ} THEN TRY_CAST(json_extract_string(details, '$.id') AS BIGINT) END
         AS product_id, product_id AS outer_id, category_id, category_name, crawl_timestamp, details
FROM ({ITEMS_SQL}) x WHERE success
"""

REJECT_INVALID_SQL = f"""
SELECT file_name, position, product_id, error, reject_reason FROM ({CLASSIFIED_SQL}) c
WHERE reject_reason IS NOT NULL
"""

CATEGORY_RUN_STATS_SQL = f"""
SELECT file_name, category_id, min(category_name) AS category_name, count(*) AS total,
       count_if(success) AS successful, count(*) - count_if(success) AS failed
FROM ({ITEMS_SQL}) x GROUP BY file_name, category_id
"""

_COUNTS_SQL = f"""
SELECT file_name, count(*) AS items, count_if(success) AS successful, count(DISTINCT category_id) AS categories
FROM ({ITEMS_SQL}) x GROUP BY file_name
"""

SNAPSHOT_SCAN_SQL = f"""
SELECT r.file_name, r.start_ts AS start_time, r.end_ts AS end_time, r.duration_seconds,
       coalesce(c.items, 0) AS items, coalesce(c.successful, 0) AS successful
FROM ({READABLE_SQL}) r LEFT JOIN ({_COUNTS_SQL}) c ON c.file_name = r.file_name
"""

RUN_STATS_SQL = f"""
SELECT r.file_name, coalesce(c.categories, 0) AS total_categories, coalesce(c.items, 0) AS total_products,
       coalesce(c.successful, 0) AS successful_products,
       coalesce(c.items, 0) - coalesce(c.successful, 0) AS failed_products,
       CASE WHEN r.end_ts IS NULL THEN NULL
            WHEN epoch_us(r.end_ts) - epoch_us(r.start_ts) <= 0 THEN 0.0
            ELSE coalesce(c.items, 0) / ((epoch_us(r.end_ts) - epoch_us(r.start_ts)) / 1e6) END AS overall_speed
FROM ({READABLE_SQL}) r LEFT JOIN ({_COUNTS_SQL}) c ON c.file_name = r.file_name
"""

NEW_VS_UPDATED_SQL = f"""
WITH s AS (SELECT * FROM ({CLASSIFIED_SQL}) c WHERE reject_reason IS NULL),
f AS (SELECT pid, min((load_rank, position)) AS first FROM s GROUP BY pid)
SELECT s.file_name, s.position, s.pid AS product_id,
       CASE WHEN (s.load_rank, s.position) = f.first AND s.pid NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
            THEN 'new' ELSE 'updated' END AS status
FROM s JOIN f ON f.pid = s.pid
"""

ASSIGN_IDS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY load_rank, position) AS r
           FROM ({CLASSIFIED_SQL}) c WHERE reject_reason IS NULL)
SELECT file_name, position,
       (SELECT coalesce(max(id), 0) FROM price_history) + r AS price_id,
       (SELECT coalesce(max(id), 0) FROM sales_history) + r AS sales_id,
       (SELECT coalesce(max(id), 0) FROM rating_history) + r AS rating_id,
       (SELECT coalesce(max(id), 0) FROM product_details) + r AS detail_id
FROM s
"""

HISTORY_APPEND_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY load_rank, position) AS r
           FROM ({CLASSIFIED_SQL}) c WHERE reject_reason IS NULL)
SELECT (SELECT coalesce(max(id), 0) FROM price_history) + r AS id, pid AS product_id,
       TRY_CAST(json_extract(details, '$.price') AS DOUBLE) AS price,
       TRY_CAST(json_extract(details, '$.original_price') AS DOUBLE) AS original_price,
       TRY_CAST(json_extract(details, '$.discount') AS DOUBLE) AS discount,
       TRY_CAST(json_extract(details, '$.discount_rate') AS BIGINT) AS discount_rate, crawl_timestamp
FROM s
"""


def _new_sellers_sql(known: bool) -> str:
    """Each stored seller id (not null, not 0) with the file of its first
    stored sighting; with ``known`` sellers already stored are left out."""
    anti = "WHERE sid NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)" if known else ""
    return f"""
SELECT * FROM (
  SELECT arg_min(file_name, (load_rank, position)) AS file_name, sid FROM (
    SELECT *, TRY_CAST(json_extract(details, '$.seller_info_enriched.id') AS BIGINT) AS sid
    FROM ({CLASSIFIED_SQL}) c WHERE reject_reason IS NULL) x
  WHERE sid IS NOT NULL AND sid <> 0 GROUP BY sid) y
{anti}
"""


_OUTCOMES_SQL = f"""
SELECT file_name, count_if(reject_reason IS NULL) AS stored, count_if(reject_reason = 'failed') AS failed,
       count_if(reject_reason IS NOT NULL AND reject_reason <> 'failed') AS rejected
FROM ({CLASSIFIED_SQL}) c GROUP BY file_name
"""

BUILD_WAREHOUSE_SQL = f"""
SELECT r.file_name, r.start_ts AS crawl_timestamp, CAST(coalesce(o.stored, 0) AS BIGINT) AS stored,
       CAST(coalesce(o.failed, 0) AS BIGINT) AS failed, CAST(coalesce(o.rejected, 0) AS BIGINT) AS rejected,
       CAST(coalesce(n.new_sellers, 0) AS BIGINT) AS new_sellers
FROM ({READABLE_SQL}) r LEFT JOIN ({_OUTCOMES_SQL}) o ON o.file_name = r.file_name
LEFT JOIN (SELECT file_name, count(*) AS new_sellers FROM ({_new_sellers_sql(False)}) z GROUP BY file_name) n
  ON n.file_name = r.file_name
"""

UPDATE_WAREHOUSE_SQL = f"""
SELECT r.file_name, CAST(coalesce(o.stored, 0) AS BIGINT) AS stored, CAST(coalesce(o.failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(o.rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(p.new_products, 0) AS BIGINT) AS new_products,
       CAST(coalesce(o.stored, 0) - coalesce(p.new_products, 0) AS BIGINT) AS updated_products,
       CAST(coalesce(n.new_sellers, 0) AS BIGINT) AS new_sellers
FROM ({READABLE_SQL}) r LEFT JOIN ({_OUTCOMES_SQL}) o ON o.file_name = r.file_name
LEFT JOIN (SELECT file_name, count_if(status = 'new') AS new_products FROM ({NEW_VS_UPDATED_SQL}) v
           GROUP BY file_name) p ON p.file_name = r.file_name
LEFT JOIN (SELECT file_name, count(*) AS new_sellers FROM ({_new_sellers_sql(True)}) z GROUP BY file_name) n
  ON n.file_name = r.file_name
"""

INGEST_REPORT_SQL = f"""
WITH u AS ({UPDATE_WAREHOUSE_SQL})
SELECT * FROM u
UNION ALL
SELECT NULL, CAST(sum(stored) AS BIGINT), CAST(sum(failed) AS BIGINT), CAST(sum(rejected) AS BIGINT),
       CAST(sum(new_products) AS BIGINT), CAST(sum(updated_products) AS BIGINT), CAST(sum(new_sellers) AS BIGINT)
FROM u
"""

_FLAT_SQL = f"SELECT * FROM ({CLASSIFIED_SQL}) c WHERE success"


def _num_sql(path: str, type_: str = "DOUBLE") -> str:
    return f"TRY_CAST(json_extract(details, '{path}') AS {type_})"


PRODUCT_ROWS_SQL = f"""
SELECT file_name, position, pid AS id, json_extract_string(details, '$.name') AS name,
       json_extract_string(details, '$.short_description') AS short_description,
       json_extract_string(details, '$.url_key') AS url_key, category_id, category_name
FROM ({_FLAT_SQL}) f
"""

PRICE_ROWS_SQL = f"""
SELECT file_name, position, pid AS product_id, {_num_sql('$.price')} AS price,
       {_num_sql('$.original_price')} AS original_price, {_num_sql('$.discount')} AS discount,
       {_num_sql('$.discount_rate', 'BIGINT')} AS discount_rate, crawl_timestamp
FROM ({_FLAT_SQL}) f
"""

SALES_ROWS_SQL = f"""
SELECT file_name, position, pid AS product_id,
       CASE WHEN json_extract(details, '$.quantity_sold.value') IS NULL THEN 0
            ELSE {_num_sql('$.quantity_sold.value', 'BIGINT')} END AS quantity_sold,
       CASE WHEN json_extract(details, '$.all_time_quantity_sold') IS NULL THEN 0
            ELSE {_num_sql('$.all_time_quantity_sold', 'BIGINT')} END AS all_time_quantity_sold,
       crawl_timestamp
FROM ({_FLAT_SQL}) f WHERE coalesce(json_type(details, '$.quantity_sold'), '') <> 'NULL'
"""

RATING_ROWS_SQL = f"""
SELECT file_name, position, pid AS product_id, {_num_sql('$.rating_average')} AS rating_average,
       {_num_sql('$.review_count', 'BIGINT')} AS review_count, crawl_timestamp
FROM ({_FLAT_SQL}) f
"""

_DECIMAL_SQL = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'"


def _coerced_sql(field: str) -> str:
    t = f"json_type(details, '$.{field}')"
    txt = f"json_extract_string(details, '$.{field}')"
    return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(details, '$.{field}') AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches({txt}, {_DECIMAL_SQL}) THEN TRY_CAST(trim({txt}) AS DOUBLE) END)")


COERCE_NUMERIC_SQL = f"""
SELECT file_name, position, {_coerced_sql('price')} AS price, {_coerced_sql('original_price')} AS original_price,
       {_coerced_sql('discount_rate')} AS discount_rate, {_coerced_sql('review_count')} AS review_count
FROM ({_FLAT_SQL}) f
"""

COERCION_LOSS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, CAST(count_if(coalesce(json_type(details, '$.{c}'), 'NULL') <> 'NULL' "
    f"AND {_coerced_sql(c)} IS NULL) AS BIGINT) AS lost FROM ({_FLAT_SQL}) f"
    for c in ["price", "original_price", "discount", "discount_rate", "rating_average", "review_count",
              "all_time_quantity_sold"])

STREAM_INGEST_SQL = f"""
SELECT file_name, position, pid AS product_id, crawl_timestamp, {_num_sql('$.price')} AS price,
       {_num_sql('$.all_time_quantity_sold', 'BIGINT')} AS all_time_quantity_sold,
       {_num_sql('$.review_count', 'BIGINT')} AS review_count
FROM ({CLASSIFIED_SQL}) c WHERE reject_reason IS NULL
"""

RUN_LOG_APPEND_SQL = f"""
SELECT CAST(r.load_rank AS BIGINT) AS id, 'full' AS crawl_type, r.start_ts AS start_time, r.end_ts AS end_time,
       coalesce(c.successful, 0) AS products_count, coalesce(c.items, 0) - coalesce(c.successful, 0) AS errors_count,
       'completed' AS status, CAST(NULL AS VARCHAR) AS error_message,
       CAST(to_json(coalesce(c.cats, [])) AS VARCHAR) AS categories_crawled
FROM ({READABLE_SQL}) r LEFT JOIN (
  SELECT file_name, count(*) AS items, count_if(success) AS successful, list_sort(list_distinct(list(category_id))) AS cats
  FROM ({ITEMS_SQL}) x GROUP BY file_name) c ON c.file_name = r.file_name
"""
