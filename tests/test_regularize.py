import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfwatch.plans import regularize as g


def _prices(spark, times, product=1):
    rows = [(i + 1, product, 10.0, None, None, None, t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "id long, product_id long, price double, original_price double, "
                                       "discount double, discount_rate long, crawl_timestamp string") \
        .withColumn("crawl_timestamp", F.col("crawl_timestamp").cast("timestamp_ntz"))


BOUNDARIES = [
    ("2025-03-05 00:00:00", "20h30-1h", "2025-03-04"),
    ("2025-03-05 00:59:59.999999", "20h30-1h", "2025-03-04"),
    ("2025-03-05 01:00:00", "20h30-1h", "2025-03-05"),
    ("2025-03-05 01:00:00.000001", None, None),
    ("2025-03-05 09:59:59", None, None),
    ("2025-03-05 13:00:00.000001", None, None),
    ("2025-03-05 20:29:59", None, None),
    ("2025-03-05 10:00:00", "10h-13h", "2025-03-05"),
    ("2025-03-05 13:00:00", "10h-13h", "2025-03-05"),
    ("2025-03-05 15:30:00", "15h30-17h30", "2025-03-05"),
    ("2025-03-05 17:30:00", "15h30-17h30", "2025-03-05"),
    ("2025-03-05 20:30:00", "20h30-1h", "2025-03-05"),
    ("2025-03-05 23:59:59", "20h30-1h", "2025-03-05"),
]


def test_section_boundaries(spark):
    df = g.section_labels(_prices(spark, [t for t, _, _ in BOUNDARIES])).orderBy("id").collect()
    for row, (t, section, date) in zip(df, BOUNDARIES):
        assert row.crawl_section == section, t
        if section is not None:
            assert row.date == dt.date.fromisoformat(date), t


def test_midnight_example_keeps_all_four(spark):
    # one product seen at 00:52, 10:14, 15:50 and 23:15 on the same day
    prices = _prices(spark, ["2025-03-10 00:52:00", "2025-03-10 10:14:00", "2025-03-10 15:50:00",
                             "2025-03-10 23:15:00"])
    products = spark.createDataFrame([(1, "P", "C")], "id long, name string, category_name string")
    out = g.regularize_history(prices, products).orderBy("id").collect()
    assert len(out) == 4
    assert out[0].date == dt.date(2025, 3, 9)


def test_regularize_is_idempotent_and_unique(spark, sf_dir):
    products = spark.read.parquet(f"{sf_dir}/products.parquet")
    once = g.regularize_history(spark.read.parquet(f"{sf_dir}/price_history.parquet"), products)
    base_cols = ["id", "product_id", "price", "original_price", "discount", "discount_rate", "crawl_timestamp"]
    twice = g.regularize_history(once.select(*base_cols), products)
    assert once.count() == twice.count()
    assert once.groupBy("product_id", "date", "crawl_section").count().where("count > 1").count() == 0
    pairs = once.select("date", "crawl_section").distinct().count()
    assert once.groupBy("product_id").count().agg(F.max("count")).first()[0] <= pairs


def test_dedup_keep_modes(spark):
    prices = _prices(spark, ["2025-03-05 10:10:00", "2025-03-05 10:20:00", "2025-03-05 15:40:00"])
    labelled = g.with_sections(prices)
    first = {r.id for r in g.dedup_sections(labelled, "first").collect()}
    last = {r.id for r in g.dedup_sections(labelled, "last").collect()}
    none = {r.id for r in g.dedup_sections(labelled, "none").collect()}
    assert first == {1, 3} and last == {2, 3} and none == {3}


def test_histogram_constant_input(spark):
    regular = spark.createDataFrame([(1,), (1,), (2,), (2,)], "product_id long")
    h = g.observation_histogram(regular).collect()
    assert len(h) == 50
    assert h[0].bin_start == 1.5 and h[-1].bin_end == 2.5
    assert sum(r.products for r in h) == 2
