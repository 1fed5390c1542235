"""Turning a run's raw replies into snapshot items and documents.

A collection run lists each category page by page, fetches each listed
product's payload, and asks for the follower count of each product's seller.
The replies land as tables keyed by (run, node).  These jobs rebuild what the
collector would have written:

* :func:`listing_cap` - the first N listed ids per category, reading pages in
  order and stopping at a missing page, an empty page, or after the last page.
* :func:`listing_outcomes` - whether each listed id got a payload.
* :func:`seller_enrich` - the enriched seller record of each payload.
* :func:`assemble_items` / :func:`snapshot_documents` - the run's items and
  its nested snapshot document.

Windows here run per (run, node, category) over pages, or over at most N plus
one page of ids, never over a whole run: pages are first reduced to the
prefix that can contribute to the first N ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.json_text import parse_strict

GROUP = ["run", "node", "category_id"]
DEFAULT_CAP = 250


def readable_pages(pages: DataFrame) -> DataFrame:
    """Pages read before stopping, with their ids: copies count once; reading
    stops at the first missing page number, before an empty page, and after a
    page at or beyond its last page."""
    p = pages.dropDuplicates(GROUP + ["page"]).where(F.col("page") >= 1)
    w = Window.partitionBy(*GROUP).orderBy("page")
    p = p.withColumn("_rn", F.row_number().over(w))
    empty = F.coalesce(F.size("data"), F.lit(0)) == 0
    last = F.col("paging.last_page").isNotNull() & (F.col("paging.current_page") >= F.col("paging.last_page"))
    stops = p.groupBy(*GROUP).agg(
        F.min(F.when(F.col("_rn") != F.col("page"), F.col("_rn"))).alias("_missing"),
        F.min(F.when(empty, F.col("page"))).alias("_empty"),
        F.min(F.when(last, F.col("page"))).alias("_last"))
    limit = F.least(F.coalesce(F.col("_missing") - 1, F.lit(2 ** 31 - 1)),
                    F.coalesce(F.col("_empty") - 1, F.lit(2 ** 31 - 1)),
                    F.coalesce(F.col("_last"), F.lit(2 ** 31 - 1)))
    return (p.join(stops.select(*GROUP, limit.alias("_k")), GROUP)
            .where(F.col("page") <= F.col("_k"))
            .select(*GROUP, "page", "data"))


def listing_cap(pages: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The first ``cap`` listed ids per (run, node, category) in page, then
    array order; repeated ids are kept."""
    p = readable_pages(pages).withColumn("_n", F.size("data"))
    w = Window.partitionBy(*GROUP).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    p = p.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).where(F.col("_before") < cap)
    ids = p.select(*GROUP, "page", "_before", F.posexplode("data").alias("_i", "_e"))
    ids = ids.withColumn("position", (F.col("_before") + F.col("_i") + 1).cast("int"))
    return ids.where(F.col("position") <= cap).select(*GROUP, "position", F.col("_e.id").alias("product_id"))


def _payload_keys(payloads: DataFrame) -> DataFrame:
    return payloads.select("run", "node", "product_id").distinct()


def listing_outcomes(pages: DataFrame, payloads: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    listed = listing_cap(pages, cap).withColumn("_pid", F.col("product_id").cast("string"))
    keys = _payload_keys(payloads).withColumnRenamed("product_id", "_pid").withColumn("_hit", F.lit(True))
    return (listed.join(keys, ["run", "node", "_pid"], "left")
            .select(*GROUP, "position", "product_id", F.coalesce("_hit", F.lit(False)).alias("success")))


def follower_counts(replies: DataFrame) -> DataFrame:
    """Per (run, node, seller): the largest follower count among its replies,
    0 when every reply lacks it (replies exist, so the seller was asked)."""
    return replies.groupBy("run", "node", "seller_id").agg(
        F.coalesce(F.max("data.following.total_follower"), F.lit(0)).cast("long").alias("total_follower"))


def seller_enrich(payloads: DataFrame, replies: DataFrame) -> DataFrame:
    v = parse_strict(F.col("details"))
    seller = F.struct(
        F.try_variant_get(v, "$.current_seller.id", "bigint").alias("seller_id"),
        F.try_variant_get(v, "$.current_seller.name", "string").alias("seller_name"),
        F.try_variant_get(v, "$.current_seller.store_id", "bigint").alias("store_id"),
        F.try_variant_get(v, "$.current_seller.link", "string").alias("link"))
    s = (payloads.select("run", "node", "product_id", seller.alias("s"))
         .where(F.col("s.seller_id").isNotNull() & (F.col("s.seller_id") != 0))
         .distinct()
         .select("run", "node", "product_id", "s.*"))
    return (s.join(follower_counts(replies), ["run", "node", "seller_id"], "left")
            .select("run", "node", "product_id", "seller_id", "seller_name", "store_id", "link", "total_follower"))


def assemble_items(pages: DataFrame, payloads: DataFrame, replies: DataFrame, categories: DataFrame,
                   cap: int = DEFAULT_CAP) -> DataFrame:
    """One item per listed id occurrence, with its outcome and enriched seller."""
    listed = listing_cap(pages, cap).withColumn("product_id", F.col("product_id").cast("string"))
    v = parse_strict(F.col("details"))
    per_product = payloads.groupBy("run", "node", "product_id").agg(
        F.max(F.try_variant_get(v, "$.current_seller.id", "bigint")).alias("seller_id"),
        F.lit(True).alias("success"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    out = (listed.join(per_product, ["run", "node", "product_id"], "left")
           .join(follower_counts(replies), ["run", "node", "seller_id"], "left")
           .join(cats, "category_id", "left"))
    return out.select("run", "node", "category_id", "category_name", "position", "product_id",
                      F.coalesce("success", F.lit(False)).alias("success"), "seller_id",
                      F.when(F.col("seller_id").isNotNull(), F.col("total_follower")).alias("total_follower"))


def _enriched_details(payloads: DataFrame, replies: DataFrame) -> DataFrame:
    """Payload text with ``seller_info_enriched`` added (current seller plus
    follower count), as the collector stores it."""
    v = parse_strict(F.col("details"))
    p = payloads.withColumn("seller_id", F.try_variant_get(v, "$.current_seller.id", "bigint"))
    p = p.join(follower_counts(replies), ["run", "node", "seller_id"], "left")
    seller = F.try_variant_get(v, "$.current_seller", "variant")
    enriched = F.to_json(F.struct(
        F.try_variant_get(v, "$.current_seller.id", "bigint").alias("id"),
        F.try_variant_get(v, "$.current_seller.name", "string").alias("name"),
        F.try_variant_get(v, "$.current_seller.store_id", "bigint").alias("store_id"),
        F.try_variant_get(v, "$.current_seller.link", "string").alias("link"),
        F.col("total_follower").alias("total_follower")))
    trimmed = F.trim(F.col("details"))
    absent = F.try_variant_get(v, "$.seller_info_enriched", "variant").isNull()
    merged = F.when(seller.isNotNull() & absent & trimmed.endswith("}"),
                    F.concat(F.expr("substring(trim(details), 1, length(trim(details)) - 1)"),
                             F.lit(', "seller_info_enriched": '), enriched, F.lit("}"))).otherwise(F.col("details"))
    # one payload per (run, node, product): the fetch of a repeated id is the same reply
    return (p.select("run", "node", "product_id", merged.alias("details"))
            .groupBy("run", "node", "product_id").agg(F.min("details").alias("details")))


def snapshot_documents(pages: DataFrame, payloads: DataFrame, replies: DataFrame, categories: DataFrame,
                       cap: int = DEFAULT_CAP) -> DataFrame:
    """One nested snapshot document per (run, node).

    A document holds the run's items (at most ``cap`` per category, so its
    size is bounded by the configuration, not by the data), per-category
    statistics and run totals.  Listed ids without a payload are failed items.
    """
    items = assemble_items(pages, payloads, replies, categories, cap)
    details = _enriched_details(payloads, replies)
    items = (items.join(details, ["run", "node", "product_id"], "left")
             .withColumn("error", F.when(~F.col("success"), F.lit("no product payload"))))
    item = F.struct("position", "product_id", "success", "category_id", "category_name", "error", "details")
    per_cat = items.groupBy("run", "node", "category_id", "category_name").agg(
        F.sort_array(F.collect_list(item)).alias("products"),
        F.count(F.lit(1)).alias("total"), F.count_if("success").alias("successful"))
    cat = F.struct("category_id", "category_name",
                   F.struct("total", "successful", (F.col("total") - F.col("successful")).alias("failed")).alias("stats"))
    docs = per_cat.groupBy("run", "node").agg(
        F.sort_array(F.collect_list(F.struct("category_id", cat.alias("c")))).alias("_cats"),
        F.flatten(F.collect_list("products")).alias("_items"),
        F.sum("total").alias("total_products"), F.sum("successful").alias("successful_products"),
        F.count(F.lit(1)).alias("total_categories"))
    ordered = F.transform(F.array_sort(F.col("_items"), lambda a, b: F.when(
        a["category_id"] < b["category_id"], -1).when(a["category_id"] > b["category_id"], 1).otherwise(
        a["position"] - b["position"])),
        lambda e: F.struct(e["product_id"].alias("product_id"), e["success"].alias("success"),
                           e["category_id"].alias("category_id"), e["category_name"].alias("category_name"),
                           e["error"].alias("error"), e["details"].alias("details")))
    return docs.select(
        "run", "node",
        F.date_format("run", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("start_time"),
        F.lit(None).cast("string").alias("end_time"),
        F.lit(None).cast("double").alias("duration_seconds"),
        F.struct(F.col("total_categories").cast("long").alias("total_categories"),
                 F.col("total_products").cast("long").alias("total_products"),
                 F.col("successful_products").cast("long").alias("successful_products"),
                 (F.col("total_products") - F.col("successful_products")).cast("long").alias("failed_products"))
        .alias("stats"),
        F.transform("_cats", lambda c: c["c"]).alias("categories"),
        ordered.alias("all_products"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per (run, node) below ``path``; the item details
    are embedded as JSON objects, not strings."""
    out = docs.withColumn("all_products", F.transform("all_products", lambda e: e.withField(
        "details", F.try_parse_json(e["details"]))))
    (out.repartition("run", "node")
     .write.mode("overwrite").partitionBy("run", "node").json(path))


# Equivalent SQL (DuckDB, tables as views).
def _listing_cap_sql(cap: int = DEFAULT_CAP) -> str:
    big = 2147483647
    return f"""
WITH p AS (SELECT DISTINCT run, node, category_id, page, data, paging FROM listing_pages WHERE page >= 1),
r AS (SELECT *, row_number() OVER (PARTITION BY run, node, category_id ORDER BY page) AS rn FROM p),
s AS (SELECT run, node, category_id,
             min(CASE WHEN rn <> page THEN rn END) AS missing,
             min(CASE WHEN coalesce(len(data), 0) = 0 THEN page END) AS empty,
             min(CASE WHEN paging.last_page IS NOT NULL AND paging.current_page >= paging.last_page THEN page END) AS last
      FROM r GROUP BY run, node, category_id),
k AS (SELECT run, node, category_id,
             least(coalesce(missing - 1, {big}), coalesce(empty - 1, {big}), coalesce(last, {big})) AS k FROM s),
ids AS (SELECT p.run, p.node, p.category_id, p.page, unnest(p.data).id AS product_id,
               generate_subscripts(p.data, 1) AS i
        FROM p JOIN k ON k.run = p.run AND k.node = p.node AND k.category_id = p.category_id
        WHERE p.page <= k.k),
n AS (SELECT run, node, category_id,
             CAST(row_number() OVER (PARTITION BY run, node, category_id ORDER BY page, i) AS INTEGER) AS position,
             product_id FROM ids)
SELECT * FROM n WHERE position <= {cap}
"""


LISTING_CAP_SQL = _listing_cap_sql()

LISTING_OUTCOMES_SQL = f"""
SELECT c.*, EXISTS (SELECT 1 FROM product_payloads x WHERE x.run = c.run AND x.node = c.node
                    AND x.product_id = CAST(c.product_id AS VARCHAR)) AS success
FROM ({LISTING_CAP_SQL}) c
"""

_FOLLOWERS_SQL = """
SELECT run, node, seller_id, CAST(coalesce(max(data.following.total_follower), 0) AS BIGINT) AS total_follower
FROM follower_replies GROUP BY run, node, seller_id
"""

SELLER_ENRICH_SQL = f"""
WITH s AS (
  SELECT DISTINCT run, node, product_id,
         TRY_CAST(json_extract(details, '$.current_seller.id') AS BIGINT) AS seller_id,
         json_extract_string(details, '$.current_seller.name') AS seller_name,
         TRY_CAST(json_extract(details, '$.current_seller.store_id') AS BIGINT) AS store_id,
         json_extract_string(details, '$.current_seller.link') AS link
  FROM product_payloads WHERE json_valid(details))
SELECT s.run, s.node, s.product_id, s.seller_id, s.seller_name, s.store_id, s.link, f.total_follower
FROM s LEFT JOIN ({_FOLLOWERS_SQL}) f ON f.run = s.run AND f.node = s.node AND f.seller_id = s.seller_id
WHERE s.seller_id IS NOT NULL AND s.seller_id <> 0
"""

ASSEMBLE_SNAPSHOT_SQL = f"""
WITH c AS ({LISTING_CAP_SQL}),
pp AS (SELECT run, node, product_id,
              max(TRY_CAST(json_extract(details, '$.current_seller.id') AS BIGINT)) AS seller_id
       FROM product_payloads GROUP BY run, node, product_id)
SELECT c.run, c.node, c.category_id, g.name AS category_name, c.position, CAST(c.product_id AS VARCHAR) AS product_id,
       pp.product_id IS NOT NULL AS success, pp.seller_id,
       CASE WHEN pp.seller_id IS NOT NULL THEN f.total_follower END AS total_follower
FROM c LEFT JOIN pp ON pp.run = c.run AND pp.node = c.node AND pp.product_id = CAST(c.product_id AS VARCHAR)
LEFT JOIN ({_FOLLOWERS_SQL}) f ON f.run = c.run AND f.node = c.node AND f.seller_id = pp.seller_id
LEFT JOIN categories g ON g.id = c.category_id
"""
