"""Typing and cleaning of the exported tables.

The cleaned detail table resolves a brand name (using the first author for
books), replaces the badge JSON by the list of badge codes, keeps the
specifications text with its element count, and drops rows without a seller.
JSON-like text is parsed tolerantly: JSON, or Python literals with single
quotes, ``None``, ``True`` and ``False``.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.attributes import (
    badge_code_list, clean_brand_name, export_brand_name, json_array_count)
from shelfwatch.functions.json_text import as_array, field, is_object, parse_lenient, value_text
from shelfwatch.functions.numeric import text_to_double
from shelfwatch.functions.timestamps import parse_iso_timestamp
from shelfwatch.operators.one_row import attach
from shelfwatch.plans.reports import HISTORY_MEASURES, export_product_details
from shelfwatch.sources.csv import MISSING_WORDS, read_text, typed_column, write_csv
from shelfwatch.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

NUMERIC_FIELDS = ["price", "original_price", "discount", "discount_rate", "rating_average", "review_count",
                  "all_time_quantity_sold"]


def parse_json_column(details: DataFrame, column: str = "brand") -> DataFrame:
    """Tolerant parse of a JSON-like brand column: is it an object, its name,
    and the names of its author objects."""
    v = parse_lenient(F.col(column))
    obj = is_object(v)
    authors = as_array(field(v, "$.authors"))
    names = F.transform(F.filter(authors, lambda a: is_object(a)),
                        lambda a: F.try_variant_get(a, "$.name", "string"))
    return details.select(
        "id",
        obj.alias("brand_ok"),
        F.when(obj, value_text(v, "$.name")).alias("brand_name"),
        F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>")).alias("author_names"))


def clean_brand(details: DataFrame) -> DataFrame:
    old = export_brand_name(F.col("brand"))
    return details.select("id", clean_brand_name(F.col("brand"), old).alias("brand_name"))


def badge_codes(details: DataFrame) -> DataFrame:
    codes = badge_code_list(F.col("badges"))
    return details.select("id", codes.alias("badge_names"), F.size(codes).alias("badge_count"))


def spec_count_lenient(spec):
    """Element count of specifications parsed tolerantly as an array, else 0."""
    return F.coalesce(F.size(as_array(parse_lenient(spec))), F.lit(0))


def clean_details(details: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """The cleaned detail table (rows without a seller removed)."""
    exported = export_product_details(details, products, sellers)
    return clean_exported_details(exported.where(F.col("seller_id").isNotNull()))


def clean_exported_details(exported: DataFrame) -> DataFrame:
    codes = badge_code_list(F.col("badges"))
    return exported.select(
        "id", "product_id", "product_name", "category_name", "specifications", "seller_id", "seller_name",
        "seller_total_follower", "crawl_timestamp",
        spec_count_lenient(F.col("specifications")).cast("int").alias("spec_count"),
        F.size(codes).alias("badge_count"),
        codes.alias("badge_names"),
        clean_brand_name(F.col("brand"), export_brand_name(F.col("brand"))).alias("brand_name"))


def numeric_value(v, path: str):
    """A payload field as a double when it is a JSON number or decimal text, else NULL."""
    as_text = F.try_variant_get(v, path, "string")
    number = F.try_variant_get(v, path, "double")
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return F.when(is_number, number).when(kind == "STRING", text_to_double(as_text))


def coerce_numeric(observations: DataFrame) -> DataFrame:
    v = F.col("v")
    return observations.select(
        "file_name", "position",
        *[numeric_value(v, f"$.{c}").alias(c) for c in ["price", "original_price", "discount_rate", "review_count"]])


def coercion_loss(observations: DataFrame, fields=NUMERIC_FIELDS) -> DataFrame:
    """Per field, items whose value is present and not null but not a number."""
    v = F.col("v")
    aggs = []
    for f in fields:
        raw = F.try_variant_get(v, f"$.{f}", "variant")
        present = raw.isNotNull() & ~F.is_variant_null(raw)
        lost = present & numeric_value(v, f"$.{f}").isNull()
        aggs.append(F.count_if(lost).alias(f))
    wide = observations.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("long").alias("lost"))
                                            for f in fields])).alias("r")).select("r.*")


def parse_timestamps(runs: DataFrame, strict: bool = False) -> DataFrame:
    return runs.select(
        "file_name",
        parse_iso_timestamp(F.col("start_time"), strict, "start_time").alias("start_time"),
        parse_iso_timestamp(F.col("end_time"), strict, "end_time").alias("end_time"))


def cleaning_audit(details: DataFrame, products: DataFrame, sellers: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows in and out of each cleaning and regularisation step, and rows re-dated.

    Built as a union of one-row aggregates, each counting two things in one
    pass, so the audit is a single job and nothing is collected in between.
    """
    from shelfwatch.plans.regularize import regularize_steps

    steps = regularize_steps(prices, products)
    seller_step = export_product_details(details, products, sellers).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("seller_id").isNotNull()).alias("rows_out")
    ).select(F.lit("drop_missing_seller").alias("step"), "rows_in", "rows_out", F.lit(0).alias("changed"))
    counts = steps["joined"].agg(F.count(F.lit(1)).alias("joined"))
    for one in (steps["sectioned"].agg(F.count(F.lit(1)).alias("sectioned")),
                steps["unique"].agg(F.count(F.lit(1)).alias("unique"),
                                    F.count_if(F.col("date") != F.col("section_date")).alias("moved")),
                steps["kept"].agg(F.count(F.lit(1)).alias("result"))):
        counts = attach(counts, one)
    def step(name, rows_in, rows_out, changed):
        return F.struct(F.lit(name).alias("step"), F.col(rows_in).alias("rows_in"),
                        F.col(rows_out).alias("rows_out"), changed.cast("long").alias("changed"))

    rows = F.explode(F.array(
        step("section_filter", "joined", "sectioned", F.lit(0)),
        step("dedup_ignoring_id", "sectioned", "unique", F.lit(0)),
        step("night_date_shift", "unique", "unique", F.col("moved")),
        step("dedup_sections", "unique", "result", F.lit(0))))
    price_steps = counts.select(rows.alias("x")).select("x.*")
    return seller_step.select("step", F.col("rows_in").cast("long"), F.col("rows_out").cast("long"),
                              F.col("changed").cast("long")).unionByName(price_steps)


def clean_tables(frames: dict, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the cleaned detail table and the typed other tables; return the
    cleaned details.  ``frames`` holds the typed report frames by table name;
    ``fmt="csv"`` writes plain UTF-8 CSV with arrays as JSON text."""
    details = frames["product_details"]
    cleaned = clean_exported_details(details.where(F.col("seller_id").isNotNull()))
    outputs = dict(frames, product_details=cleaned)
    # independent tables: written as concurrent Spark jobs
    def write(name, df):
        if fmt == "csv":
            write_csv(df, f"{out_dir}/{name}", bom=False)
        else:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(write, name, df) for name, df in outputs.items()]:
            f.result()
    if fmt == "csv":
        return cleaned
    return cleaned.sparkSession.read.parquet(f"{out_dir}/product_details")


def _report_schema(name: str) -> T.StructType:
    """Columns and types of a text report."""
    product = [T.StructField("product_name", T.StringType()), T.StructField("category_name", T.StringType())]
    stored = {f.name: f for f in SCHEMAS[name].fields}
    if name in ("products", "sellers"):
        return SCHEMAS[name]
    if name in HISTORY_MEASURES:
        return T.StructType([stored["id"], stored["product_id"], *product, *[stored[c] for c in HISTORY_MEASURES[name]], stored["crawl_timestamp"]])
    sellers = {f.name: f for f in SCHEMAS["sellers"].fields}
    return T.StructType([stored["id"], stored["product_id"], *product, *[stored[c] for c in ("brand", "categories", "specifications", "badges", "seller_id")],
                         sellers["seller_name"], sellers["seller_total_follower"], stored["crawl_timestamp"],
                         T.StructField("brand_name", T.StringType()), T.StructField("spec_count", T.IntegerType()),
                         T.StructField("badge_count", T.IntegerType()), T.StructField("badge_names", T.StringType())])


def clean_exports(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Type the six text reports below ``folder`` and write them cleaned below ``out_dir``.

    Returns the cleaned details and, for every column, how many values typing
    turned to null (``table_name``, ``column``, ``lost``).  The losses, and the
    detail rows removed for a missing seller, are counted while the tables are
    written.
    """
    def clean(name: str) -> list[tuple]:
        schema = _report_schema(name)
        text = read_text(spark, f"{folder}/{name}", schema.fieldNames())
        typed = {f.name: typed_column(F.col(f.name), f.dataType) for f in schema.fields}
        lost = {c: F.count_if(~F.col(c).isin(*MISSING_WORDS) & typed[c].isNull()).alias(c) for c in typed}
        seen = Observation(f"typed_{name}")
        df = text.observe(seen, F.count(F.lit(1)).alias("_rows"), *lost.values()).select(*[v.alias(c) for c, v in typed.items()])
        if name == "product_details":
            kept = Observation("kept_details")
            df = clean_exported_details(df.where(F.col("seller_id").isNotNull()).observe(kept, F.count(F.lit(1)).alias("n")))
        df.write.parquet(f"{out_dir}/{name}")
        if name == "product_details":
            log.info("clean_exports: %d of %d detail rows removed for a missing seller", seen.get["_rows"] - kept.get["n"], seen.get["_rows"])
        return [(name, c, seen.get[c]) for c in typed]

    names = ("products", "sellers", *HISTORY_MEASURES, "product_details")
    with ThreadPoolExecutor(max_workers=4) as pool:
        losses = [row for rows in pool.map(clean, names) for row in rows]
    return (spark.read.parquet(f"{out_dir}/product_details"),
            spark.createDataFrame(losses, "table_name string, column string, lost bigint"))


# Equivalent SQL (DuckDB, tables as views).
def _audit_sql() -> str:
    from shelfwatch.plans.regularize import _labelled_sql

    joined = ("SELECT h.id, h.product_id, p.name AS product_name, p.category_name, h.price, h.original_price, "
              "h.discount, h.discount_rate, h.crawl_timestamp FROM price_history h JOIN products p ON p.id = h.product_id")
    return f"""
WITH j AS ({joined}),
l AS (SELECT * FROM ({_labelled_sql('j')}) x WHERE crawl_section IS NOT NULL),
u AS (SELECT min(id) AS id, product_id, product_name, category_name, price, original_price, discount, discount_rate,
             crawl_timestamp, section_date, time, crawl_section, date FROM l GROUP BY ALL),
r AS (SELECT DISTINCT product_id, date, crawl_section FROM u),
d AS (SELECT d.seller_id FROM product_details d JOIN products p ON p.id = d.product_id
      LEFT JOIN sellers s ON s.seller_id = d.seller_id)
SELECT 'drop_missing_seller' AS step, CAST(count(*) AS BIGINT) AS rows_in, CAST(count(seller_id) AS BIGINT) AS rows_out,
       CAST(0 AS BIGINT) AS changed FROM d
UNION ALL SELECT 'section_filter', (SELECT count(*) FROM j), (SELECT count(*) FROM l), 0
UNION ALL SELECT 'dedup_ignoring_id', (SELECT count(*) FROM l), (SELECT count(*) FROM u), 0
UNION ALL SELECT 'night_date_shift', (SELECT count(*) FROM u), (SELECT count(*) FROM u),
                 (SELECT count(*) FROM u WHERE date <> section_date)
UNION ALL SELECT 'dedup_sections', (SELECT count(*) FROM u), (SELECT count(*) FROM r), 0
"""


CLEANING_AUDIT_SQL = _audit_sql()
