"""Repaired histories, price matrices, market shares and text reports on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import features, regularize, repair, reports
from shelfwatch.sources import tables

T1, T2 = dt.datetime(2025, 3, 1, 11), dt.datetime(2025, 3, 2, 16)


@pytest.fixture(scope="module")
def products(spark):
    rows = [(1, "a", None, None, 7, "c", T1), (2, "b, \"x\"\n é ", "NA", None, 7, "c", T1), (3, "None", None, None, None, None, T1)]
    return spark.createDataFrame(rows, tables.PRODUCTS)


def test_copies_go_and_orphans_stand_apart(spark, products, tmp_path):
    rows = [(5, 1, 1.0, None, None, None, T1), (3, 1, 1.0, None, None, None, T1), (6, 1, 1.0, 2.0, None, None, T1),
            (7, 9, 1.0, None, None, None, None), (8, 9, 1.0, None, None, None, None)]
    prices = spark.createDataFrame(rows, tables.PRICE_HISTORY)
    counts = lambda df, out: tuple(repair.repair_histories({"price_history": df}, products, str(tmp_path / out)).first())
    assert counts(prices, "one") == ("price_history", 5, 2, 1, 2)
    kept = repair.repaired(spark, str(tmp_path / "one" / "price_history"), prices.columns)
    assert sorted(r.id for r in kept.collect()) == [3, 6]
    assert [r.id for r in repair.repaired(spark, str(tmp_path / "one" / "price_history"), prices.columns, orphans=True).collect()] == [7]
    assert counts(kept, "again") == ("price_history", 2, 0, 0, 2)
    assert counts(prices.unionByName(prices.limit(1).withColumn("id", F.lit(99).cast("long"))), "more") == ("price_history", 6, 3, 1, 2)
    assert counts(prices.limit(0), "none") == ("price_history", 0, 0, 0, 0)


def test_tasks_group_a_bounded_number_of_rows(spark, products, tmp_path, monkeypatch):
    monkeypatch.setattr(repair, "TASK_ROWS", 100, raising=False)
    products.write.parquet(str(tmp_path / "products"))  # a small file, so the join leaves the parts as they are
    stored, out = spark.read.parquet(str(tmp_path / "products")), tmp_path / "many"
    numbers = spark.range(2000).select("id", (F.col("id") % 2 + 1).alias("product_id"), (F.col("id") % 1900).alias("price"))
    assert tuple(repair.repair_history(numbers, stored, str(out), "prices").first()) == ("prices", 2000, 100, 0, 1900)
    assert len(list((out / "part=kept").glob("*.parquet"))) > 15


def test_matrix_lines_up_all_products(spark):
    day = lambda n: dt.date(2025, 3, n)
    rows = [(1, "a", day(1), "20h30-1h", 5.0), (1, "a", day(3), "10h-13h", 0.0), (2, "b", day(1), "10h-13h", 2.0), (3, "c", day(3), "15h30-17h30", 4.0)]
    regular = spark.createDataFrame(rows, "product_id int, product_name string, date date, crawl_section string, price double")
    slots = regularize.price_slots(regular)
    assert [tuple(r) for r in slots.orderBy("position").collect()] == [
        (1, day(1), "10h-13h"), (2, day(1), "20h30-1h"), (3, day(3), "10h-13h"), (4, day(3), "15h30-17h30")]
    found = {r.product_id: r.prices for r in regularize.price_matrix(regular, slots).collect()}
    assert found == {1: [None, 5.0, 0.0, None], 2: [2.0, None, None, None], 3: [None, None, None, 4.0]}
    assert regularize.price_matrix(regular.limit(0), regularize.price_slots(regular.limit(0))).count() == 0


def test_shares_count_missing_sellers_and_categories(spark, products):
    sales = spark.createDataFrame([(1, 1, 0, 10, T1), (2, 2, 0, 0, T1), (3, 1, 0, 40, T2), (4, 2, 0, 10, T2)], tables.SALES_HISTORY)
    detail = lambda n, product, seller, at: (n, product, None, None, None, None, seller, at)
    details = spark.createDataFrame([detail(1, 1, 5, T1), detail(2, 1, 6, T2), detail(3, 1, 8, None), detail(4, 2, None, T2)], tables.PRODUCT_DETAILS)
    sellers = spark.createDataFrame([(6, "s", None, None, T1)], tables.SELLERS)
    rows = features.seller_market_share(products, sales, details, sellers).collect()
    assert {tuple(r) for r in rows} == {(7, 6, "s", 1, 30, 0.75), (7, None, None, 1, 10, 0.25), (None, None, None, 1, 0, None)}


def test_snapshot_text_shows_flags_and_times(spark):
    df = spark.createDataFrame([(True, T1, 1.5), (None, dt.datetime(2025, 3, 1, 10, 7, 43, 892190), None), (False, None, 2.0)],
                               "flag boolean, at timestamp_ntz, x double")
    assert [tuple(r) for r in reports.snapshot_text(df).collect()] == [
        ("True", "2025-03-01T11:00:00", 1.5), ("False", "2025-03-01T10:07:43.892190", None), ("False", None, 2.0)]
