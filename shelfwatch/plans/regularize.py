"""Regularising the irregular price history to one observation per product,
business date and daily time section.

Order matters and is fixed: label sections and business dates first (so the
after-midnight part of the night window moves to the previous day), drop rows
outside every section, drop exact re-loads (equal in everything but the id),
and only then keep one row per (product, business date, section).
Deduplicating before the date shift would wrongly merge an evening row with the
next day's after-midnight row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.sections import DEFAULT_SECTIONS, business_date, section_column_name, section_label
from shelfwatch.functions.timestamps import micros_since_midnight
from shelfwatch.operators.dedup import dedup_ignoring, keep_first, keep_last, keep_unique
from shelfwatch.operators.one_row import attach

DEDUP_KEYS = ["product_id", "date", "crawl_section"]


def with_sections(df: DataFrame, ts: str = "crawl_timestamp", sections=DEFAULT_SECTIONS) -> DataFrame:
    """Adds section_date, time (microseconds since midnight), crawl_section and
    the business date ``date``; rows with NULL time are dropped."""
    t = F.col(ts)
    out = (df.where(t.isNotNull())
           .withColumn("section_date", F.to_date(t))
           .withColumn("time", micros_since_midnight(t))
           .withColumn("crawl_section", section_label(t, sections)))
    return out.withColumn("date", business_date(t, F.col("crawl_section"), sections))


def section_labels(prices: DataFrame) -> DataFrame:
    return with_sections(prices).select("id", "product_id", "crawl_timestamp", "section_date", "time",
                                        "crawl_section", "date")


def section_filter(prices: DataFrame) -> DataFrame:
    cols = prices.columns
    return (prices.where(F.col("crawl_timestamp").isNotNull())
            .withColumn("crawl_section", section_label(F.col("crawl_timestamp")))
            .where(F.col("crawl_section").isNotNull())
            .select(*cols, "crawl_section"))


def section_counts(prices: DataFrame) -> DataFrame:
    """Rows per section; rows outside every section or without a time count
    under a NULL section."""
    return (prices.select(section_label(F.col("crawl_timestamp")).alias("crawl_section"))
            .groupBy("crawl_section").agg(F.count(F.lit(1)).alias("n")))


def daily_section_pivot(prices: DataFrame, date_col: str = "section_date", sections=DEFAULT_SECTIONS) -> DataFrame:
    """Rows per date and section as a zero-filled matrix (sectioned rows only).

    The pivot values are given, so Spark does not scan for them; the counts are
    conditional sums in a single aggregation.
    """
    labelled = with_sections(prices.select("crawl_timestamp"), sections=sections).where(
        F.col("crawl_section").isNotNull())
    aggs = [F.sum(F.when(F.col("crawl_section") == s.label, 1).otherwise(0)).cast("long")
            .alias(section_column_name(s.label)) for s in sections]
    return labelled.groupBy(F.col(date_col).alias("date")).agg(*aggs)


def section_coverage(pivot: DataFrame, sections=DEFAULT_SECTIONS) -> DataFrame:
    """Presence of each section per observed date and whether all are present."""
    flags = [(F.col(section_column_name(s.label)) > 0).alias("has_" + section_column_name(s.label)[2:])
             for s in sections]
    out = pivot.select("date", *flags)
    complete = None
    for s in sections:
        c = F.col("has_" + section_column_name(s.label)[2:])
        complete = c if complete is None else complete & c
    return out.withColumn("complete", complete)


def dedup_sections(labelled: DataFrame, keep: str = "first") -> DataFrame:
    """One row per (product, business date, section): the earliest (``first``),
    the latest (``last``), or none of a duplicated group (``none``)."""
    if keep == "first":
        return keep_first(labelled, DEDUP_KEYS, ["crawl_timestamp", "id"])
    if keep == "last":
        return keep_last(labelled, DEDUP_KEYS, ["crawl_timestamp", "id"])
    if keep == "none":
        return keep_unique(labelled, DEDUP_KEYS)
    raise ValueError(f"keep must be first, last or none, not {keep!r}")


PRICE_COLUMNS = ["id", "product_id", "price", "original_price", "discount", "discount_rate", "crawl_timestamp"]
RESULT_COLUMNS = ["id", "product_id", "product_name", "category_name", "price", "original_price", "discount",
                  "discount_rate", "crawl_timestamp", "date", "crawl_section", "section_date", "time"]


def regularize_steps(prices: DataFrame, products: DataFrame) -> dict:
    """The intermediate frames of the regularisation, by step name.

    Product names and categories depend only on the product id, so the
    deduplications run on the narrow price rows (kept by a semi join against
    the product ids, which drops the same orphan rows as the inner join) and
    the names are attached once, to the result.
    """
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category_name")
    joined = prices.select(*PRICE_COLUMNS).join(names.select("product_id"), "product_id", "left_semi")
    labelled = with_sections(joined)
    sectioned = labelled.where(F.col("crawl_section").isNotNull())
    unique_rows = dedup_ignoring(sectioned, "id")
    kept = dedup_sections(unique_rows, "first")
    result = kept.join(names, "product_id").select(*RESULT_COLUMNS)
    return {"joined": joined, "labelled": labelled, "sectioned": sectioned, "unique": unique_rows,
            "kept": kept, "result": result}


def regularize_history(prices: DataFrame, products: DataFrame) -> DataFrame:
    """One price row per product, business date and time section."""
    return regularize_steps(prices, products)["result"]


def daily_counts(regular: DataFrame) -> DataFrame:
    return regular.groupBy("date").agg(F.count(F.lit(1)).alias("n"))


def observation_frequency(regular: DataFrame) -> DataFrame:
    per_product = regular.groupBy("product_id").agg(F.count(F.lit(1)).alias("observations"))
    return per_product.groupBy("observations").agg(F.count(F.lit(1)).alias("products"))


def observation_histogram(regular: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of rows per product; empty bins included.

    A constant input spans ±0.5 around the value; the last bin is closed.
    The per-product counts are reduced to one (lo, hi) row that is attached
    as a constant, and the bin rows come from ``range``.
    """
    spark = regular.sparkSession
    c = regular.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("c"))
    b = c.agg(F.min("c").alias("lo0"), F.max("c").alias("hi0"))
    b = b.select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                 F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    k = F.least(F.floor((F.col("c") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1, F.lit(bins))
    counted = attach(c, b).select(k.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("products"))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .transform(lambda g: attach(g, b))
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("bin_end")))
    return (grid.join(counted, "bin", "left")
            .select("bin", "bin_start", "bin_end", F.coalesce("products", F.lit(0)).cast("long").alias("products"))
            .orderBy("bin"))


def price_slots(regular: DataFrame, sections=DEFAULT_SECTIONS) -> DataFrame:
    """(position, date, crawl_section) of every slot in which some product was observed, numbered from 1 in time order."""
    order = F.array_position(F.array(*[F.lit(s.label) for s in sections]), F.col("crawl_section"))
    slots = regular.select("date", "crawl_section").distinct()
    # A slot is a third of a day, so this window stays small for any number of prices.
    return slots.select(F.row_number().over(Window.orderBy("date", order)).alias("position"), "date", "crawl_section")


def price_matrix(regular: DataFrame, slots: DataFrame) -> DataFrame:
    """Each product's prices, one for every slot, null where it wasn't observed.

    ``regular`` holds one row for each product and slot.  A list is put together
    from the observed prices and the runs of nulls between them, so its cost
    follows its length.
    """
    n_slots = slots.count()
    placed = regular.join(F.broadcast(slots), ["date", "crawl_section"])
    seen = placed.groupBy("product_id").agg(F.first("product_name").alias("product_name"),
                                            F.sort_array(F.collect_list(F.struct("position", "price"))).alias("seen"))
    gap = lambda n: F.array_repeat(F.lit(None).cast("double"), n.cast("int"))
    before = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("seen", i - 1)["position"])
    parts = F.transform("seen", lambda x, i: F.concat(gap(x["position"] - before(i) - 1), F.array(x["price"])))
    rest = gap(F.lit(n_slots) - F.element_at("seen", -1)["position"])
    return seen.select("product_id", "product_name", F.concat(F.flatten(parts), rest).alias("prices"))


# Equivalent SQL (DuckDB, tables as views).
_LABEL_SQL = """
SELECT *, CAST(crawl_timestamp AS DATE) AS section_date,
       CAST(epoch_us(crawl_timestamp) - epoch_us(CAST(CAST(crawl_timestamp AS DATE) AS TIMESTAMP)) AS BIGINT) AS time,
       CASE WHEN CAST(crawl_timestamp AS TIME) BETWEEN TIME '10:00:00' AND TIME '13:00:00' THEN '10h-13h'
            WHEN CAST(crawl_timestamp AS TIME) BETWEEN TIME '15:30:00' AND TIME '17:30:00' THEN '15h30-17h30'
            WHEN CAST(crawl_timestamp AS TIME) >= TIME '20:30:00' OR CAST(crawl_timestamp AS TIME) <= TIME '01:00:00'
              THEN '20h30-1h' END AS crawl_section
FROM {src} WHERE crawl_timestamp IS NOT NULL
"""


def _labelled_sql(src: str) -> str:
    return (f"SELECT *, CASE WHEN crawl_section = '20h30-1h' AND hour(crawl_timestamp) = 0 "
            f"THEN CAST(section_date - INTERVAL 1 DAY AS DATE) ELSE section_date END AS date "
            f"FROM ({_LABEL_SQL.format(src=src)}) l")


SECTION_LABELS_SQL = (f"SELECT id, product_id, crawl_timestamp, section_date, time, crawl_section, date "
                      f"FROM ({_labelled_sql('price_history')}) x")

SECTION_FILTER_SQL = (f"SELECT id, product_id, price, original_price, discount, discount_rate, crawl_timestamp, "
                      f"crawl_section FROM ({_labelled_sql('price_history')}) x WHERE crawl_section IS NOT NULL")

SECTION_COUNTS_SQL = f"""
SELECT s.crawl_section, count(*) AS n FROM price_history h
LEFT JOIN ({_labelled_sql('price_history')}) s ON s.id = h.id
GROUP BY s.crawl_section
"""

DAILY_SECTION_PIVOT_SQL = f"""
SELECT section_date AS date,
       CAST(count_if(crawl_section = '10h-13h') AS BIGINT) AS n_10h_13h,
       CAST(count_if(crawl_section = '15h30-17h30') AS BIGINT) AS n_15h30_17h30,
       CAST(count_if(crawl_section = '20h30-1h') AS BIGINT) AS n_20h30_1h
FROM ({_labelled_sql('price_history')}) x WHERE crawl_section IS NOT NULL GROUP BY section_date
"""

SECTION_COVERAGE_SQL = f"""
SELECT date, n_10h_13h > 0 AS has_10h_13h, n_15h30_17h30 > 0 AS has_15h30_17h30, n_20h30_1h > 0 AS has_20h30_1h,
       n_10h_13h > 0 AND n_15h30_17h30 > 0 AND n_20h30_1h > 0 AS complete
FROM ({DAILY_SECTION_PIVOT_SQL}) p
"""

DEDUP_IGNORING_ID_SQL = """
SELECT min(id) AS id, product_id, price, original_price, discount, discount_rate, crawl_timestamp
FROM price_history GROUP BY ALL
"""

DEDUP_SECTIONS_SQL = f"""
SELECT id, product_id, date, crawl_section, crawl_timestamp, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, date, crawl_section ORDER BY crawl_timestamp, id) AS rn
  FROM ({_labelled_sql('price_history')}) x WHERE crawl_section IS NOT NULL) y
WHERE rn = 1
"""

REGULARIZE_HISTORY_SQL = f"""
WITH j AS (
  SELECT h.id, h.product_id, p.name AS product_name, p.category_name, h.price, h.original_price, h.discount,
         h.discount_rate, h.crawl_timestamp
  FROM price_history h JOIN products p ON p.id = h.product_id),
l AS (SELECT * FROM ({_labelled_sql('j')}) x WHERE crawl_section IS NOT NULL),
u AS (SELECT min(id) AS id, product_id, product_name, category_name, price, original_price, discount,
             discount_rate, crawl_timestamp, section_date, time, crawl_section, date FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, date, crawl_section ORDER BY crawl_timestamp, id) AS rn
      FROM u)
SELECT id, product_id, product_name, category_name, price, original_price, discount, discount_rate,
       crawl_timestamp, date, crawl_section, section_date, time
FROM r WHERE rn = 1
"""

DAILY_COUNTS_SQL = f"SELECT date, count(*) AS n FROM ({REGULARIZE_HISTORY_SQL}) g GROUP BY date"

OBSERVATION_FREQUENCY_SQL = f"""
SELECT observations, count(*) AS products FROM (
  SELECT product_id, count(*) AS observations FROM ({REGULARIZE_HISTORY_SQL}) g GROUP BY product_id) c
GROUP BY observations
"""

OBSERVATION_HISTOGRAM_SQL = f"""
WITH c AS (SELECT product_id, CAST(count(*) AS DOUBLE) AS c FROM ({REGULARIZE_HISTORY_SQL}) g GROUP BY product_id),
b AS (SELECT CASE WHEN min(c) = max(c) THEN min(c) - 0.5 ELSE min(c) END AS lo,
             CASE WHEN min(c) = max(c) THEN max(c) + 0.5 ELSE max(c) END AS hi FROM c),
k AS (SELECT least(CAST(floor((c - lo) * 50.0 / (hi - lo)) AS INTEGER) + 1, 50) AS bin FROM c, b)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 50.0 AS bin_start,
       b.lo + g.bin * (b.hi - b.lo) / 50.0 AS bin_end,
       CAST((SELECT count(*) FROM k WHERE k.bin = g.bin) AS BIGINT) AS products
FROM range(1, 51) g(bin), b
"""

REGULARIZED_PRICE_MATRIX_SQL = f"""
WITH r AS ({REGULARIZE_HISTORY_SQL}),
s AS (SELECT DISTINCT date, crawl_section FROM r),
p AS (SELECT DISTINCT product_id, product_name FROM r)
SELECT p.product_id, p.product_name, list(r.price ORDER BY s.date, list_position(['10h-13h', '15h30-17h30', '20h30-1h'], s.crawl_section)) AS prices
FROM p CROSS JOIN s LEFT JOIN r ON r.product_id = p.product_id AND r.date = s.date AND r.crawl_section = s.crawl_section
GROUP BY ALL
"""
