"""Training rows, category trends and price response on made-up histories, and against equivalent SQL."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch import queries as q
from shelfwatch.plans import demand
from shelfwatch.sources.tables import PRODUCT_DETAILS, PRODUCTS, RATING_HISTORY
from shelfwatch.streaming import ingest, price_watch
from tests.compare import assert_same
from tests.landing_fixture import frames
from tests.test_daily import at, prices_of, sales_of


@pytest.mark.parametrize("name,sql", [
    ("forecast_training_set", demand.FORECAST_TRAINING_SET_SQL), ("category_trends", demand.CATEGORY_TRENDS_SQL),
    ("stream_price_changes", price_watch.STREAM_PRICE_CHANGES_SQL)])
def test_matches_equivalent_sql(spark, duck, sf_dir, name, sql):
    assert_same(getattr(q, name)(spark, sf_dir), duck, sql)


def products_of(spark, categories):
    return spark.createDataFrame([(p, "P", None, None, c, None, at(1)) for p, c in categories.items()], PRODUCTS)


def test_later_rows_change_only_the_targets(spark):
    rng = random.Random(3)
    sales = sales_of(spark, [(p, at(d, rng.randrange(24)), 10 * d + rng.randrange(9)) for p in range(3) for d in range(1, 20) if rng.random() < 0.7])
    prices = prices_of(spark, [(p, at(d, 12), float(rng.randint(1, 4))) for p in range(3) for d in (2, 5, 9, 12, 15)])
    ratings = spark.createDataFrame([(d, d % 3, 4.0, d, at(d)) for d in range(1, 20)], RATING_HISTORY)
    details = spark.createDataFrame([(1, 0, None, None, None, '[{"code": "a"}]', 7, at(3)), (2, 0, None, None, None, None, None, at(11))], PRODUCT_DETAILS)

    def rows(until):
        tables = [t.where(F.col("crawl_timestamp") < F.lit(at(until + 1))) for t in (sales, prices, ratings, details)]
        found = demand.forecast_training_set(*tables).drop("next_units", "next_days").where(F.col("date") <= F.lit(dt.date(2025, 3, 10)))
        return sorted(map(tuple, found.collect()), key=str)

    assert rows(10) == rows(25) and len(rows(10)) > 10
    badges = {r.date.day: (r.seller_id, r.badge_count) for r in demand.forecast_training_set(sales, prices, ratings, details).where("product_id = 0").collect()}
    assert all(v == ((None, None) if d < 3 else (7, 1) if d < 11 else (None, 0)) for d, v in badges.items())


def test_units_of_a_gap_are_spread_over_its_days(spark):
    sales = sales_of(spark, [(1, at(1), 0), (1, at(5), 8), (2, at(10), 0), (2, at(11), 3), (3, at(1), 5), (3, at(2), 6)])
    rows = demand.category_trends(sales, prices_of(spark, [(1, at(5, 23), 2.0), (2, at(12), 9.0)]), products_of(spark, {1: 7, 2: 7}),
                                  spark.createDataFrame([(7, "C")], "id long, name string")).orderBy("category_id", "date").collect()
    assert tuple(rows[0]) == (None, None, dt.date(2025, 3, 2), 1.0, 0.0, None, None)
    assert [(r.date.day, r.units, r.revenue) for r in rows[1:]] == [(d, 2.0 if d <= 5 else 3.0 if d == 11 else 0.0, 4.0 if d <= 5 else 0.0) for d in range(2, 12)]
    assert [r.week_units for r in rows[1:]] == [None] * 6 + [8.0, 6.0, 4.0, 5.0]


def likeliest(products):
    """Elasticity and standard error by bisection of the slope, in plain numpy."""
    def slope_and_bend(e):
        slope = bend = 0.0
        for price, days, units in products:
            x = np.log(price)
            share = days * np.exp(e * (x - x.mean()))
            share /= share.sum()
            mean = share @ x
            slope += units @ x - units.sum() * mean
            bend += units.sum() * (share @ (x - mean) ** 2)
        return slope, bend
    low, high = -60.0, 60.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if slope_and_bend(middle)[0] > 0 else (low, middle)
    return low, slope_and_bend(low)[1] ** -0.5


def test_elasticities_are_the_likeliest_ones(spark):
    """Category 1 has a finite answer, a null category a steep one; 2 sold only at its lowest price, 3 at one price."""
    rng = np.random.default_rng(4)
    sales, prices, held = [], [], {1: [], None: []}
    category = {**dict.fromkeys(range(10), 1), **dict.fromkeys(range(10, 13), None), 20: 2, 21: 3}
    for product, group in category.items():
        counter, rows = 100, []
        sales.append((product, at(1, 20), counter))
        for day in range(2, 25):
            price = {2: 1.0 + day % 2, 3: 5.0}.get(group, float(rng.choice([80, 100, 125])) * (product + 1))
            mean = 9 * (price / (100 * (product + 1))) ** (-1.5 if group == 1 else -12)
            units = (day % 2 == 0) * 3 if group == 2 else int(rng.poisson(min(mean, 1000)))
            counter += units
            sales.append((product, at(day, 20), counter))
            prices.append((product, at(day, 9), price))
            rows.append((price, 1, units))
        if group in held:
            held[group].append(tuple(np.array(c, dtype=float) for c in zip(*rows)))
    found = {r.category_id: r for r in demand.price_response(sales_of(spark, sales), prices_of(spark, prices), products_of(spark, category)).collect()}
    assert set(found) == {1, None, 2, 3}
    for group, rows in held.items():
        assert (found[group].elasticity, found[group].std_error) == pytest.approx(likeliest(rows), rel=1e-7)
        assert found[group].products == len(rows)
    assert tuple(found[2])[1:] == (1, None, None) and tuple(found[3])[1:] == (0, None, None)
    scaled = prices_of(spark, [(p, t, x * (7 if p == 4 else 1)) for p, t, x in prices])
    again = {r.category_id: r.elasticity for r in demand.price_response(sales_of(spark, sales), scaled, products_of(spark, category)).collect()}
    assert again[1] == pytest.approx(found[1].elasticity, rel=1e-7)
    assert demand.price_response(sales_of(spark, sales).limit(0), scaled, products_of(spark, category)).count() == 0


def test_price_changes_do_not_depend_on_the_order_of_files(spark, tmp_path):
    runs, items = frames(spark)
    items = items.withColumn("details", F.when(F.col("file_name") == runs.first().file_name, F.replace("details", F.lit("10.0"), F.lit("12.5")))
                             .otherwise(F.col("details")))
    stored = prices_of(spark, [(100, dt.datetime(2025, 2, 1), 9.0), (103, dt.datetime(2025, 3, 1, 10, 30, 0, 500_000), 11.0), (105, at(9), 1.0)])
    files = sorted(r[0] for r in runs.select("file_name").collect())

    def told(name, batches, late=()):
        root = str(tmp_path / name)
        for n, batch in enumerate(batches):
            items.where(F.col("file_name").isin(batch)).write.parquet(f"{root}/landing/{n}")
            known = runs if n == len(batches) - 1 else runs.where(~F.col("file_name").isin(list(late)))
            price_watch.watch(spark, ingest.item_stream(spark, f"{root}/landing"), lambda s: known, lambda s: stored, f"{root}/tables", f"{root}/ckpt")
        return sorted(map(tuple, price_watch.current_changes(spark, f"{root}/tables").collect()))

    want = told("once", [files])
    assert [(r[0], r[2], r[3]) for r in want] == [(100, 10.0, 9.0), (100, 12.5, 10.0), (100, 10.0, 12.5)]
    assert told("forth", [[f] for f in files]) == told("back", [[f] for f in reversed(files)]) == want
    assert told("late run", [files[:2], files[2:]], late=files[:1]) == want
