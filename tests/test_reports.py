import pytest
from pyspark.sql import functions as F

from shelfwatch import queries as q
from shelfwatch.plans import reports as r
from tests.compare import spark_rows


def test_approx_threshold_rank_error(spark, sf_dir):
    exact = q.bestseller_flag(spark, sf_dir)
    approx = q.bestseller_flag_approx(spark, sf_dir)
    values = sorted(r[0] for r in exact.select("all_time_quantity_sold").collect() if r[0] is not None)
    n = len(values)
    t = approx.select("threshold").distinct().collect()
    assert len(t) == 1
    thr = t[0][0]
    assert thr in values
    ranks = [i + 1 for i, v in enumerate(values) if v == thr]
    assert any(abs(k - 0.75 * n) <= 0.01 * n + 1 for k in ranks)
    bad = approx.where(F.coalesce(F.col("all_time_quantity_sold") > F.col("threshold"), F.lit(False))
                       != F.col("is_bestseller")).count()
    assert bad == 0


def test_snapshot_fanout_and_one_row(spark):
    # made-up rows: one product in three runs, listed twice in the last run
    products = spark.createDataFrame(
        [(1, "P", None, None, 7, "C", None)],
        "id bigint, name string, short_description string, url_key string, category_id bigint, "
        "category_name string, created_at timestamp_ntz")
    t = ["2025-03-01 10:00:00", "2025-03-02 10:00:00", "2025-03-03 10:00:00", "2025-03-03 10:00:00"]
    prices = spark.createDataFrame([(i + 1, 1, 10.0 + i, 20.0, 1.0, 5, t[i]) for i in range(4)],
                                   "id long, product_id long, price double, original_price double, discount double, "
                                   "discount_rate long, crawl_timestamp string") \
        .withColumn("crawl_timestamp", F.col("crawl_timestamp").cast("timestamp_ntz"))
    sales = prices.select("id", "product_id", F.lit(1).cast("long").alias("quantity_sold"),
                          (F.col("id") * 10).alias("all_time_quantity_sold"), "crawl_timestamp")
    ratings = prices.select("id", "product_id", F.lit(4.6).alias("rating_average"),
                            F.col("id").alias("review_count"), "crawl_timestamp")
    details = prices.select("id", "product_id", F.lit('{"name": "B"}').alias("brand"),
                            F.lit(None).cast("string").alias("categories"),
                            F.lit(None).cast("string").alias("specifications"),
                            F.lit('[{"code": "a", "name": "X"}, {"name": "Y"}]').alias("badges"),
                            F.lit(9).cast("long").alias("seller_id"), "crawl_timestamp")
    sellers = spark.createDataFrame([(9, "S", "u", 5, None)],
                                    "seller_id long, seller_name string, seller_url string, "
                                    "seller_total_follower long, last_updated timestamp_ntz")
    full = r.latest_snapshot(products, prices, sales, ratings, details, sellers)
    assert full.count() == 2 * 2 * 2 * 4
    one = r.latest_snapshot(products, prices, sales, ratings, details, sellers, one_row=True).collect()
    assert len(one) == 1
    row = one[0]
    assert row.current_price == 13.0 and row.brand_name == "B" and row.badge_names == "X, Y"
    assert row.high_rating and row.has_discount and not row.is_bestseller
