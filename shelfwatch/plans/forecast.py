"""Forecasting daily unit sales from each product's own series.

A product sells at its own rate per hour so far.  A day's units are counted from
the last reading of the date before to the day's own last reading, and readings
stop at different times of day, so the forecast covers the hours from the known
last reading to the usual time of the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.timestamps import MICROS_PER_HOUR, micros_between, micros_since_midnight
from shelfwatch.operators.one_row import attach
from shelfwatch.plans.daily import with_changes

#: Rates over fewer hours than these count as if spread over them.
LEAST_HOURS = 12


def rates(readings: DataFrame) -> DataFrame:
    """The daily series with each product's hourly rate from its first reading to the row's, and the hour of the row's.

    A falling counter gives a rate of 0, the first date none.
    """
    so_far = Window.partitionBy("product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    hours = micros_between(F.first("read_at").over(so_far), F.col("read_at")) / MICROS_PER_HOUR
    sold = F.greatest(F.col("counter") - F.first("counter").over(so_far), F.lit(0))
    return with_changes(readings).select("*", F.when(F.col("days").isNotNull(), sold / F.greatest(hours, F.lit(LEAST_HOURS))).alias("rate"),
                                         (micros_since_midnight(F.col("read_at")) / MICROS_PER_HOUR).alias("hour"))


def fit(series: DataFrame) -> DataFrame:
    """One row: the usual hour of a date's last reading, and the hourly rate of all products together."""
    return series.agg(F.coalesce(F.avg("hour"), F.lit(0.0)).alias("usual_hour"),
                      F.coalesce(F.greatest(F.try_divide(F.sum("units_sold"), F.sum("days") * 24), F.lit(0.0)), F.lit(0.0)).alias("common_rate"))


def forecast(readings: DataFrame, model_path: str) -> DataFrame:
    """Forecasts for the last date, made without it, and for the day after.

    ``readings`` are those of :func:`shelfwatch.plans.daily.last_readings`.
    There is one row for each product that sold a known number of units on the
    last date.  A product without a rate of its own gets the common one.  The
    fitted values for either day are written below ``model_path``.  An empty
    series gives no rows.
    """
    spark, series = readings.sparkSession, rates(readings)
    last = F.lit(readings.agg(F.max("date")).first()[0])
    fit(series.where(F.col("date") < last)).write.parquet(f"{model_path}/held_out")
    fit(series).write.parquet(f"{model_path}/latest")
    held_out, latest = (spark.read.parquet(f"{model_path}/{name}") for name in ("held_out", "latest"))
    before = Window.partitionBy("product_id").orderBy("date")
    known = series.select("*", *[F.lag(c).over(before).alias(f"previous_{c}") for c in ("units_sold", "rate", "hour")])
    rows = known.where((F.col("date") == last) & F.col("units_sold").isNotNull())

    def expected(rate: str, hour: str, days) -> F.Column:
        return F.coalesce(rate, "common_rate") * (24 * days + F.col("usual_hour") - F.col(hour))

    rows = attach(rows, held_out).withColumn("predicted_units", expected("previous_rate", "previous_hour", F.col("days")))
    rows = attach(rows.drop(*held_out.columns), latest).withColumn("next_day_units", expected("rate", "hour", F.lit(1)))
    return rows.select("product_id", F.col("units_sold").alias("actual_units"), F.col("previous_units_sold").alias("previous_units"),
                       "predicted_units", "next_day_units")


def held_out_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of repeating the previous units, over products that have both."""
    both = forecasts.where(F.col("previous_units").isNotNull())
    return both.agg(F.count("*").alias("products"), F.avg(F.abs(F.col("predicted_units") - F.col("actual_units"))).alias("forecast"),
                    F.avg(F.abs(F.col("previous_units") - F.col("actual_units"))).alias("previous"))
