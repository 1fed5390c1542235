"""Daily sales, price episodes, forecasts and as-of lookups on made-up histories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwatch.operators.as_of import as_of
from shelfwatch.plans import daily, forecast
from shelfwatch.sources.tables import PRICE_HISTORY, SALES_HISTORY


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def sales_of(spark, rows):
    return spark.createDataFrame([(n, p, 0, c, t) for n, (p, t, c) in enumerate(rows)], SALES_HISTORY)


def prices_of(spark, rows):
    return spark.createDataFrame([(n, p, x, None, None, None, t) for n, (p, t, x) in enumerate(rows)], PRICE_HISTORY)


def test_units_per_day_over_gaps_ties_and_falls(spark):
    sales = sales_of(spark, [(1, at(1, 9), 10), (1, at(1, 20), 14), (1, at(1, 20), 15), (1, at(4), 25), (1, at(5), 20),
                             (1, None, 99), (1, at(6), None), (2, at(2), 7)])
    rows = daily.daily_sales(sales).orderBy("product_id", "date").collect()
    assert [tuple(r) for r in rows] == [
        (1, dt.date(2025, 3, 1), 15, None, None), (1, dt.date(2025, 3, 4), 25, 3, 10), (1, dt.date(2025, 3, 5), 20, 1, -5),
        (2, dt.date(2025, 3, 2), 7, None, None)]
    again = sales.unionByName(sales.withColumn("id", F.col("id") + 100))
    assert sorted(daily.daily_sales(again).collect(), key=str) == sorted(rows, key=str)


def test_episodes_run_from_change_to_change(spark):
    prices = prices_of(spark, [(1, at(1, 9), 5.0), (1, at(1, 9), 5.0), (1, at(2, 1), 5.0), (1, at(2, 8), 6.0), (1, at(2, 8), 5.0),
                               (1, at(9), 5.0), (1, None, 8.0), (2, at(3), 0.0)])
    sales = sales_of(spark, [(1, at(1, 9), 10), (1, at(2, 8), 30), (1, at(2, 8), 31), (1, at(12), 40), (2, at(4), 5)])
    rows = daily.price_episodes(prices, sales).orderBy("product_id", "episode").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, 5.0, at(1, 9), at(2, 8), 3, 21), (1, 2, 6.0, at(2, 8), at(2, 8), 1, 0), (1, 3, 5.0, at(2, 8), None, 2, 9),
        (2, 1, 0.0, at(3), None, 1, None)]


def test_as_of_equals_a_search_of_all_rows(spark):
    rng = random.Random(6)
    history = [(n, rng.randrange(3), rng.choice([None, at(rng.randint(1, 5), rng.randrange(4))]), rng.choice([None, n])) for n in range(120)]
    asked = [(rng.randrange(4), at(rng.randint(1, 6), rng.randrange(4))) for _ in range(60)]
    found = as_of(spark.createDataFrame(asked, "product_id int, at timestamp_ntz"),
                  spark.createDataFrame(history, "id int, product_id int, crawl_timestamp timestamp_ntz, x int"), ["id", "x"]).collect()
    assert len(found) == len(set(asked))
    for r in found:
        known = [(t, n, x) for n, p, t, x in history if p == r.product_id and t is not None and t <= r["at"]]
        assert (r.id, r.x) == (max(known, key=lambda k: k[:2])[1:] if known else (None, None))


def test_forecasts_ignore_the_day_they_are_for(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for product in range(30):
        counter, rate = 100, rng.uniform(0, 12)
        for day in range(1, 12):
            last_hour = rng.choice([13, 17, 22])
            rows.append((product, at(day, last_hour), int(counter + rate * (day + last_hour / 24))))
    sales = sales_of(spark, rows)
    last_day = F.to_date("crawl_timestamp") == F.lit(dt.date(2025, 3, 11))
    changed = sales.withColumn("all_time_quantity_sold", F.when(last_day, 10_000).otherwise(F.col("all_time_quantity_sold")))
    one = forecast.forecast(daily.last_readings(sales), str(tmp_path / "one"))
    other = forecast.forecast(daily.last_readings(changed), str(tmp_path / "other"))
    told = lambda df: sorted((r.product_id, r.predicted_units) for r in df.collect())
    assert told(one) == told(other) and len(told(one)) == 30
    errors = forecast.held_out_errors(one).first()
    assert errors.products == 30 and errors.forecast < 0.9 * errors.previous
    assert spark.read.parquet(str(tmp_path / "one" / "held_out")).count() == 1
    assert forecast.forecast(daily.last_readings(sales.limit(0)), str(tmp_path / "empty")).count() == 0


def test_a_product_with_one_earlier_date_takes_the_common_rate(spark, tmp_path):
    sales = sales_of(spark, [(1, at(1, 12), 0), (1, at(2, 12), 24), (1, at(3, 12), 48), (2, at(2, 12), 5), (2, at(3, 12), 6)])
    rows = {r.product_id: r for r in forecast.forecast(daily.last_readings(sales), str(tmp_path)).collect()}
    assert rows[2].previous_units is None and rows[2].predicted_units == 24.0 == rows[1].predicted_units
