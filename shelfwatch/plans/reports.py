"""Denormalised reports over the warehouse.

History reports attach each row's current product name and category with an
inner join (rows of unknown products are dropped); the detail report also
left-joins sellers and summarises the JSON attribute columns.  The latest
snapshot pairs every product with its newest price, sales and rating rows and
its detail rows, then flags discounts, high ratings and bestsellers.

Joins go from the large history side to dimension frames; adaptive execution
broadcasts a dimension when its measured size is under the broadcast limit and
uses a sort-merge join (with skewed partitions split) otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.attributes import (
    export_authors, export_badge_names, export_brand_name, json_array_count)
from shelfwatch.operators.latest import latest_row, latest_rows_with_ties
from shelfwatch.operators.quantiles import approx_quantiles, exact_quantiles, flag_above
from shelfwatch.operators.ranking import ranked_report
from shelfwatch.sources.csv import NTZ_FORMAT, report_name, write_csv

log = logging.getLogger(__name__)

HISTORY_MEASURES = {
    "price_history": ["price", "original_price", "discount", "discount_rate"],
    "sales_history": ["quantity_sold", "all_time_quantity_sold"],
    "rating_history": ["rating_average", "review_count"],
}

def history_order():
    return [F.col("crawl_timestamp").asc_nulls_first(), F.col("product_id").asc(), F.col("id").asc()]


def details_order():
    return [F.col("product_id").asc(), F.col("id").asc()]


def products_order():
    return [F.col("category_id").asc_nulls_first(), F.col("id").asc()]


def sellers_order():
    return [F.col("seller_total_follower").desc_nulls_last(), F.col("seller_id").asc()]


def snapshot_order():
    return [F.col("category_id").asc_nulls_first(), F.col("product_id").asc()]


SNAPSHOT_COLUMNS = [
    "product_id", "product_name", "short_description", "url_key", "category_id", "category_name",
    "current_price", "original_price", "discount", "discount_rate", "quantity_sold",
    "all_time_quantity_sold", "rating_average", "review_count", "seller_id", "seller_name",
    "seller_total_follower", "last_price_update", "last_sales_update", "last_rating_update",
    "brand_name", "authors", "badge_names", "price_drop_amount", "has_discount", "is_bestseller",
    "high_rating"]


def _product_names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_name")


def export_history(history: DataFrame, products: DataFrame, table: str) -> DataFrame:
    """A history report: id, product, current name and category, measures, time."""
    measures = HISTORY_MEASURES[table]
    return (history.join(_product_names(products), "product_id")
            .select("id", "product_id", "product_name", "category_name", *measures, "crawl_timestamp"))


def detail_json_fields(details: DataFrame) -> DataFrame:
    """The export's summaries of each detail row (strict JSON only)."""
    return details.select(
        "id",
        export_brand_name(F.col("brand")).alias("brand_name"),
        export_authors(F.col("brand")).alias("authors"),
        json_array_count(F.col("specifications")).alias("spec_count"),
        json_array_count(F.col("badges")).alias("badge_count"),
        export_badge_names(F.col("badges")).alias("badge_names"))


def export_product_details(details: DataFrame, products: DataFrame, sellers: DataFrame,
                           order: list | None = None) -> DataFrame:
    """Detail rows with product and seller names and attribute summaries.

    With ``order`` the rows are sorted first and the JSON summaries computed
    after the sort, so the range sort's sampling pass does not parse JSON.
    """
    s = sellers.select("seller_id", "seller_name", "seller_total_follower")
    joined = (details.join(_product_names(products), "product_id")
              .join(s, "seller_id", "left"))
    if order:
        joined = joined.orderBy(*order)
    return joined.select("id", "product_id", "product_name", "category_name", "brand", "categories",
                         "specifications", "badges", "seller_id", "seller_name", "seller_total_follower",
                         "crawl_timestamp",
                         export_brand_name(F.col("brand")).alias("brand_name"),
                         json_array_count(F.col("specifications")).alias("spec_count"),
                         json_array_count(F.col("badges")).alias("badge_count"),
                         export_badge_names(F.col("badges")).alias("badge_names"))


def full_detail_report(details: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every detail row of a known product with names and summaries, ordered by product, then id."""
    joined = (details.join(_product_names(products), "product_id")
              .join(sellers.select("seller_id", "seller_name", "seller_total_follower"), "seller_id", "left").orderBy(*details_order()))
    return joined.select(
        "id", "product_id", "product_name", "category_name", "seller_id", "seller_name", "seller_total_follower", "crawl_timestamp",
        export_brand_name(F.col("brand")).alias("brand_name"), export_authors(F.col("brand")).alias("authors"),
        json_array_count(F.col("specifications")).alias("spec_count"), json_array_count(F.col("badges")).alias("badge_count"),
        export_badge_names(F.col("badges")).alias("badge_names"))


def _snapshot_join(products, prices, sales, ratings, details, sellers, one_row: bool) -> DataFrame:
    def pick(df, *cols):
        return latest_row(df, keep=[*cols, "crawl_timestamp"]) if one_row else latest_rows_with_ties(df)
    p = pick(prices, "price", "original_price", "discount", "discount_rate").select("product_id", F.col("price").alias("current_price"), "original_price", "discount",
                            "discount_rate", F.col("crawl_timestamp").alias("last_price_update"))
    s = pick(sales, "quantity_sold", "all_time_quantity_sold").select("product_id", "quantity_sold", "all_time_quantity_sold",
                           F.col("crawl_timestamp").alias("last_sales_update"))
    r = pick(ratings, "rating_average", "review_count").select("product_id", "rating_average", "review_count",
                             F.col("crawl_timestamp").alias("last_rating_update"))
    d = (pick(details, "seller_id", "brand", "badges") if one_row else details).select(
        "product_id", "seller_id", "brand", "badges")
    base = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                           "short_description", "url_key", "category_id", "category_name")
    sel = sellers.select("seller_id", "seller_name", "seller_total_follower")
    d = d.join(sel, "seller_id", "left")
    return (base.join(p, "product_id", "left").join(s, "product_id", "left")
            .join(r, "product_id", "left").join(d, "product_id", "left"))


def latest_snapshot(products, prices, sales, ratings, details, sellers, one_row: bool = False,
                    order: list | None = None) -> DataFrame:
    """The latest-state report.

    By default every combination of the newest price, sales and rating rows
    (time ties kept) and all detail rows of a product is returned, and the
    bestseller percentile is taken over those rows.  ``one_row=True`` keeps only
    the newest row (then highest id) of each table: one row per product, the
    recommended form at scale since ties multiply rows.

    With ``order`` the rows are sorted before the JSON summaries and flags are
    computed, so the sort's sampling pass only sees the joined columns.
    """
    joined = _snapshot_join(products, prices, sales, ratings, details, sellers, one_row)
    threshold = exact_quantiles(joined, "all_time_quantity_sold", [0.75]).select(F.col("q0").alias("threshold"))
    flagged = flag_above(joined, "all_time_quantity_sold", threshold, "is_bestseller")
    if order:
        flagged = flagged.orderBy(*order)
    return flagged.select(
        "product_id", "product_name", "short_description", "url_key", "category_id", "category_name",
        "current_price", "original_price", "discount", "discount_rate", "quantity_sold",
        "all_time_quantity_sold", "rating_average", "review_count", "seller_id", "seller_name",
        "seller_total_follower", "last_price_update", "last_sales_update", "last_rating_update",
        export_brand_name(F.col("brand")).alias("brand_name"),
        export_authors(F.col("brand")).alias("authors"),
        export_badge_names(F.col("badges")).alias("badge_names"),
        (F.col("original_price") - F.col("current_price")).alias("price_drop_amount"),
        F.coalesce(F.col("discount_rate") > 0, F.lit(False)).alias("has_discount"),
        "is_bestseller",
        F.coalesce(F.col("rating_average") >= 4.5, F.lit(False)).alias("high_rating"))


def snapshot_text(snapshot: DataFrame) -> DataFrame:
    """The latest-state report as its text export shows it: flags as True or False, ISO times without empty fractions."""
    def shown(f):
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            return F.when(c, "True").otherwise("False").alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
            return F.when(c == F.date_trunc("second", c), whole).otherwise(F.date_format(c, NTZ_FORMAT)).alias(f.name)
        return c
    return snapshot.select(*[shown(f) for f in snapshot.schema.fields])


def bestseller_flag(sales: DataFrame, approximate: bool = False) -> DataFrame:
    """Latest lifetime counter per product against the 75th percentile of all
    products' latest counters."""
    latest = latest_row(sales, keep=["all_time_quantity_sold"])
    quant = approx_quantiles if approximate else exact_quantiles
    threshold = quant(latest, "all_time_quantity_sold", [0.75]).select(F.col("q0").alias("threshold"))
    return flag_above(latest, "all_time_quantity_sold", threshold, "is_bestseller").select(
        "product_id", "all_time_quantity_sold", "threshold", "is_bestseller")


def export_products(products: DataFrame, path: str) -> DataFrame:
    """Products in category (NULL first), id order, written with their rank."""
    return ranked_report(products, products_order(), path)


def export_sellers(sellers: DataFrame, path: str) -> DataFrame:
    """Sellers by followers (largest first, NULL last), then id, with their rank."""
    return ranked_report(sellers, sellers_order(), path)


def report_frames(products, sellers, prices, sales, ratings, details) -> dict:
    """The seven reports, lazily, with their write order."""
    return {
        "products": (lambda: products, products_order()),
        "sellers": (lambda: sellers, sellers_order()),
        "price_history": (lambda: export_history(prices, products, "price_history"), history_order()),
        "sales_history": (lambda: export_history(sales, products, "sales_history"), history_order()),
        "rating_history": (lambda: export_history(ratings, products, "rating_history"), history_order()),
        "product_details": (lambda: export_product_details(details, products, sellers, details_order()), None),
        "latest_snapshot": (lambda: latest_snapshot(products, prices, sales, ratings, details, sellers,
                                                    order=snapshot_order()), None),
    }


def export_all(frames: dict, out_dir: str, only: str | None = None, names: dict | None = None,
               parallel: int = 4) -> DataFrame:
    """Write every report (or only one) as headed CSV with a byte-order mark.

    Reports are independent, so they are written as concurrent Spark jobs.
    Rows are counted while writing (an observed metric, no second pass).  A
    report that fails is logged and listed with a NULL row count; the others
    still run.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import SparkSession

    names = names or {}
    selected = [(r, build, order) for r, (build, order) in frames.items() if not only or r == only]

    def write_one(report, build, order):
        path = f"{out_dir}/{report_name(report, names.get(report))}"
        try:
            df = build()
            if order:
                df = df.orderBy(*order)
            # observed above the sort: the sort's sampling pass must not count rows
            obs = Observation(f"rows_{report}")
            write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
            return report, int(obs.get["rows"])
        except Exception as exc:  # one failed report must not stop the others
            log.error("report %s failed: %s", report, exc)
            return report, None

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(lambda t: write_one(*t), selected))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(results, "report string, rows bigint")


# Equivalent SQL (DuckDB, tables as views).
def _history_sql(table: str) -> str:
    m = ", ".join(f"h.{c}" for c in HISTORY_MEASURES[table])
    return (f"SELECT h.id, h.product_id, p.name AS product_name, p.category_name, {m}, h.crawl_timestamp "
            f"FROM {table} h JOIN products p ON p.id = h.product_id")


EXPORT_PRICE_HISTORY_SQL = _history_sql("price_history")
EXPORT_SALES_HISTORY_SQL = _history_sql("sales_history")
EXPORT_RATING_HISTORY_SQL = _history_sql("rating_history")

LATEST_ROWS_SQL = """
SELECT h.* FROM price_history h
WHERE h.product_id IS NOT NULL AND h.crawl_timestamp IS NOT NULL
  AND h.crawl_timestamp = (SELECT max(crawl_timestamp) FROM price_history x WHERE x.product_id = h.product_id)
"""

EXPORT_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY category_id ASC NULLS FIRST, id) AS rank, * FROM products
"""

EXPORT_SELLERS_SQL = """
SELECT row_number() OVER (ORDER BY seller_total_follower DESC NULLS LAST, seller_id) AS rank, * FROM sellers
"""

BESTSELLER_FLAG_SQL = """
WITH l AS (
  SELECT product_id, arg_max_null(all_time_quantity_sold, (crawl_timestamp, id)) AS v
  FROM sales_history WHERE crawl_timestamp IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT quantile_cont(v, 0.75) AS threshold FROM l)
SELECT l.product_id, l.v AS all_time_quantity_sold, t.threshold, coalesce(l.v > t.threshold, false) AS is_bestseller
FROM l, t
"""


def _json_sql(col: str) -> str:
    return f"(CASE WHEN json_valid({col}) THEN CAST({col} AS JSON) END)"


def _names_sql(arr_json: str) -> str:
    return (f"array_to_string(list_transform(CAST({arr_json} AS JSON[]), "
            f"lambda x: coalesce(json_extract_string(x, '$.name'), '')), ', ')")


def brand_name_sql(col: str = "brand") -> str:
    j = _json_sql(col)
    return (f"(CASE WHEN json_type({j}, '$.name') = 'NULL' THEN NULL "
            f"ELSE coalesce(json_extract_string({j}, '$.name'), '') END)")


def authors_sql(col: str = "brand") -> str:
    j = _json_sql(col)
    authors = f"json_extract({j}, '$.authors')"
    return f"(CASE WHEN json_type({j}, '$.authors') = 'ARRAY' THEN {_names_sql(authors)} ELSE '' END)"


def array_count_sql(col: str) -> str:
    j = _json_sql(col)
    return f"CAST(CASE WHEN json_type({j}) = 'ARRAY' THEN json_array_length({j}) ELSE 0 END AS INTEGER)"


def badge_names_sql(col: str = "badges") -> str:
    j = _json_sql(col)
    return f"(CASE WHEN json_type({j}) = 'ARRAY' THEN {_names_sql(j)} ELSE '' END)"


DETAIL_JSON_FIELDS_SQL = f"""
SELECT id, {brand_name_sql()} AS brand_name, {authors_sql()} AS authors,
       {array_count_sql('specifications')} AS spec_count, {array_count_sql('badges')} AS badge_count,
       {badge_names_sql()} AS badge_names
FROM product_details
"""

EXPORT_PRODUCT_DETAILS_SQL = f"""
SELECT d.id, d.product_id, p.name AS product_name, p.category_name, d.brand, d.categories, d.specifications,
       d.badges, d.seller_id, s.seller_name, s.seller_total_follower, d.crawl_timestamp,
       {brand_name_sql('d.brand')} AS brand_name, {array_count_sql('d.specifications')} AS spec_count,
       {array_count_sql('d.badges')} AS badge_count, {badge_names_sql('d.badges')} AS badge_names
FROM product_details d JOIN products p ON p.id = d.product_id LEFT JOIN sellers s ON s.seller_id = d.seller_id
"""


def _latest_ties_sql(table: str) -> str:
    return (f"(SELECT h.* FROM {table} h WHERE h.product_id IS NOT NULL AND h.crawl_timestamp IS NOT NULL AND "
            f"h.crawl_timestamp = (SELECT max(x.crawl_timestamp) FROM {table} x WHERE x.product_id = h.product_id))")


def _latest_one_sql(table: str) -> str:
    return (f"(SELECT * FROM (SELECT h.*, row_number() OVER (PARTITION BY product_id "
            f"ORDER BY crawl_timestamp DESC, id DESC) AS _rn FROM {table} h "
            f"WHERE h.product_id IS NOT NULL AND h.crawl_timestamp IS NOT NULL) WHERE _rn = 1)")


def _latest_snapshot_sql(pick, details: str) -> str:
    return f"""
WITH j AS (
  SELECT p.id AS product_id, p.name AS product_name, p.short_description, p.url_key, p.category_id,
         p.category_name, lp.price AS current_price, lp.original_price, lp.discount, lp.discount_rate,
         ls.quantity_sold, ls.all_time_quantity_sold, lr.rating_average, lr.review_count, d.seller_id,
         s.seller_name, s.seller_total_follower, lp.crawl_timestamp AS last_price_update,
         ls.crawl_timestamp AS last_sales_update, lr.crawl_timestamp AS last_rating_update, d.brand, d.badges
  FROM products p
  LEFT JOIN {pick('price_history')} lp ON lp.product_id = p.id
  LEFT JOIN {pick('sales_history')} ls ON ls.product_id = p.id
  LEFT JOIN {pick('rating_history')} lr ON lr.product_id = p.id
  LEFT JOIN {details} d ON d.product_id = p.id
  LEFT JOIN sellers s ON s.seller_id = d.seller_id),
t AS (SELECT quantile_cont(all_time_quantity_sold, 0.75) AS thr FROM j)
SELECT product_id, product_name, short_description, url_key, category_id, category_name, current_price,
       original_price, discount, discount_rate, quantity_sold, all_time_quantity_sold, rating_average,
       review_count, seller_id, seller_name, seller_total_follower, last_price_update, last_sales_update,
       last_rating_update, {brand_name_sql('brand')} AS brand_name, {authors_sql('brand')} AS authors,
       {badge_names_sql('badges')} AS badge_names, original_price - current_price AS price_drop_amount,
       coalesce(discount_rate > 0, false) AS has_discount, coalesce(all_time_quantity_sold > thr, false) AS is_bestseller,
       coalesce(rating_average >= 4.5, false) AS high_rating
FROM j, t
"""


LATEST_SNAPSHOT_SQL = _latest_snapshot_sql(_latest_ties_sql, "product_details")
LATEST_SNAPSHOT_ONE_ROW_SQL = _latest_snapshot_sql(_latest_one_sql, _latest_one_sql("product_details"))

_ISO_TEXT = "CASE WHEN epoch_us({0}) % 1000000 = 0 THEN strftime({0}, '%Y-%m-%dT%H:%M:%S') ELSE strftime({0}, '%Y-%m-%dT%H:%M:%S.%f') END AS {0}"
LATEST_SNAPSHOT_CSV_SQL = f"""
SELECT * REPLACE (
  {", ".join(f"nullif({c}, '') AS {c}" for c in ("product_name", "short_description", "url_key", "category_name", "seller_name", "brand_name", "authors", "badge_names"))},
  {", ".join(_ISO_TEXT.format(c) for c in ("last_price_update", "last_sales_update", "last_rating_update"))},
  {", ".join(f"CASE WHEN {c} THEN 'True' ELSE 'False' END AS {c}" for c in ("has_discount", "is_bestseller", "high_rating"))})
FROM ({LATEST_SNAPSHOT_SQL}) s
"""
