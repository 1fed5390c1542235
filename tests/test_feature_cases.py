"""Hand-computed feature cases: four runs, R1..R4, on two days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import features as f
from shelfwatch.plans import model

R = [dt.datetime(2025, 3, 1, 10, 30), dt.datetime(2025, 3, 1, 21, 0), dt.datetime(2025, 3, 5, 10, 30),
     dt.datetime(2025, 3, 5, 21, 0)]
AS_OF = dt.datetime(2025, 4, 1)

# product: (counters at R1..R4, (first price, last price) or None)
CASES = {
    1: ([100, 110, 130, 143], (200.0, 160.0)),   # ordinary
    2: ([None, None, 500, 520], (50.0, 55.0)),    # absent on day one
    3: ([10, 12, 40, None], (80.0, 80.0)),        # absent from the last run
    4: ([None, None, 7, None], (30.0, 30.0)),     # seen only mid-period
    5: ([50, None, None, 45], (100.0, 125.0)),    # counter falls
    6: ([10, None, None, 20], None),              # no price rows
    7: ([10, None, None, 20], (0.0, 10.0)),       # zero first price
    8: ([None, None, None, None], None),          # no history
}
EXPECTED = {  # qty_old, qty_new, sold, rate, elasticity
    1: (110, 143, 33, -20.0, -1.5), 2: (0, 520, 520, 10.0, 0.0), 3: (12, 12, 0, 0.0, 0.0),
    4: (0, 0, 0, 0.0, 0.0), 5: (50, 45, -5, 25.0, -0.4), 6: (10, 20, 10, None, None),
    7: (10, 20, 10, None, 0.0), 8: (0, 0, 0, None, 0.0),
}


def _frames(spark):
    sales, prices = [], []
    sid = 0
    for pid, (counters, price) in CASES.items():
        for run, c in zip(R, counters):
            if c is not None:
                sid += 1
                sales.append((sid, pid, 1, c, run))
        if price:
            prices.append((sid * 10 + 1, pid, price[0], R[0]))
            prices.append((sid * 10 + 2, pid, price[1], R[3]))
    products = spark.createDataFrame(
        [(pid, f"p{pid}", AS_OF - dt.timedelta(days=10)) for pid in CASES],
        "id long, name string, created_at timestamp_ntz")
    sales_df = spark.createDataFrame(sales, "id long, product_id long, quantity_sold long, "
                                            "all_time_quantity_sold long, crawl_timestamp timestamp_ntz")
    prices_df = spark.createDataFrame(prices, "id long, product_id long, price double, crawl_timestamp timestamp_ntz")
    ratings = spark.createDataFrame([(1, 1, 4.0, 10, R[0])], "id long, product_id long, rating_average double, "
                                                             "review_count long, crawl_timestamp timestamp_ntz")
    return products, sales_df, prices_df, ratings


def test_feature_cases(spark):
    out = {r.product_id: r for r in f.product_features(*_frames(spark), as_of=AS_OF).collect()}
    for pid, (qo, qn, sold, rate, el) in EXPECTED.items():
        r = out[pid]
        assert (r.qty_old, r.qty_new, r.quantity_sold_in_period) == (qo, qn, sold), pid
        assert r.price_change_rate == rate, pid
        assert r.price_elasticity == el, pid
    assert out[1].review_density == 1.0 and out[2].review_density == 0.0


@pytest.mark.parametrize("reviews,age,want", [
    (10, dt.timedelta(days=4, hours=12), 2.5), (10, dt.timedelta(hours=2), 10.0), (1, dt.timedelta(days=8), 0.12),
    (10, -dt.timedelta(hours=2), -10.0)])
def test_review_density(spark, reviews, age, want):
    products = spark.createDataFrame([(1, "p", AS_OF - age)], "id long, name string, created_at timestamp_ntz")
    empty_sales = spark.createDataFrame([], "id long, product_id long, quantity_sold long, "
                                            "all_time_quantity_sold long, crawl_timestamp timestamp_ntz")
    empty_prices = spark.createDataFrame([], "id long, product_id long, price double, crawl_timestamp timestamp_ntz")
    ratings = spark.createDataFrame([(1, 1, 4.0, reviews, R[0])], "id long, product_id long, rating_average double, "
                                                                  "review_count long, crawl_timestamp timestamp_ntz")
    row = f.product_features(products, empty_sales, empty_prices, ratings, as_of=AS_OF).first()
    assert row.review_density == want


def test_rounding_is_half_even_without_negative_zero(spark):
    import numpy as np

    from shelfwatch.functions.numeric import round_half_even
    values = [0.125, 0.135, -0.0001, 2.675, 1.005, -2.5e-3, 123.455, 0.285, 1e-9, -1.115]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_even(F.col("x")).alias("y")).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]
    assert str(got[2]) == "0.0"


def test_model_beats_mean_on_held_out_products(spark):
    # made-up products whose period sales follow their review counts and category
    rows = [(i, float(i % 7 - 3), 0.5, float(i % 50), float(i % 50) / 10.0, (i % 50) * 3 + (40 if i % 3 == 0 else 0))
            for i in range(1, 601)]
    feats = spark.createDataFrame(rows, "product_id long, price_change_rate double, price_elasticity double, "
                                        "review_count double, review_density double, quantity_sold_in_period long")
    products = spark.createDataFrame([(i, i % 3) for i in range(1, 601)], "id long, category_id long")
    frame = model.model_frame(feats, products)
    predictions = model.predict(model.train(frame), frame)
    metrics = model.evaluate(predictions).first()
    assert metrics.test_products > 50
    assert metrics.rmse < 0.5 * metrics.baseline_rmse


def test_feature_outputs_as_plain_csv(spark, tmp_path):
    import os

    feats = f.product_features(*_frames(spark), as_of=AS_OF)
    paths = f.write_feature_outputs(feats, str(tmp_path), fmt="csv",
                                    columns=["product_id", "name", "quantity_sold_in_period"])
    top = [p for p in os.listdir(paths["top_sellers"]) if p.endswith(".csv")]
    assert len(top) == 1
    with open(os.path.join(paths["top_sellers"], top[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "product_id,name,quantity_sold_in_period"
    assert lines[1].startswith("2,p2,520") and len(lines) == 9
