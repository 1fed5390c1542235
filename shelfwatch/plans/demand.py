"""Daily sales beside what was known on each day: training rows, category trends and the response to prices.

Every history is first reduced to one row per product and day.  The days then
meet in one window per product, so several histories cost one shuffle and no
row is matched with more than one other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.attributes import json_array_count
from shelfwatch.plans.daily import DAILY_SALES_SQL, daily_sales
from shelfwatch.plans.reports import array_count_sql
from shelfwatch.session import work_dir

#: Smaller weekly sales are no base for a growth rate.
LEAST_WEEK_UNITS = 0.01
#: Elasticities are settled when a step changes them by less than this share.
SETTLED = 1e-10


def with_known(series: DataFrame, **histories: tuple[DataFrame, list]) -> DataFrame:
    """``series`` (product_id, date, ...) with what each history last said by the end of that date.

    ``histories`` gives a table and its columns for each new struct column, null
    where the history has no row so early.  Rows of equal time go by the highest id.
    """
    own = [c for c in series.columns if c not in ("product_id", "date")]
    rows = series.select("product_id", "date", F.struct(*own).alias("_own"))
    for name, (history, columns) in histories.items():
        newest = F.max_by(F.struct(*columns), F.struct("crawl_timestamp", "id")).alias(name)
        by_day = (history.where(F.col("crawl_timestamp").isNotNull())
                  .groupBy("product_id", F.to_date("crawl_timestamp").alias("date")).agg(newest))
        rows = rows.unionByName(by_day, allowMissingColumns=True)
    so_far = Window.partitionBy("product_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.select("product_id", "date", "_own", *[F.last(name, True).over(so_far).alias(name) for name in histories])
    return known.where(F.col("_own").isNotNull()).select("product_id", "date", "_own.*", *histories)


def forecast_training_set(sales: DataFrame, prices: DataFrame, ratings: DataFrame, details: DataFrame) -> DataFrame:
    """Per product and date with a reading: what was known by then, and the units sold by its next date.

    Nothing observed after a date enters its row, except for the targets
    ``next_units`` and ``next_days``.
    """
    order = Window.partitionBy("product_id").orderBy(F.unix_date("date"))
    week_ago = F.last(F.struct("counter", "date"), True).over(order.rangeBetween(Window.unboundedPreceding, -7))
    series = daily_sales(sales).select(
        "*", week_ago.alias("_before"), F.lead("units_sold").over(order).alias("next_units"), F.lead("days").over(order).alias("next_days"))
    known = with_known(series, price=(prices, ["price", "discount_rate"]), rating=(ratings, ["rating_average", "review_count"]),
                       detail=(details, ["seller_id", json_array_count(F.col("badges")).alias("badge_count")]))
    return known.select(
        "product_id", "date", "units_sold", "days", (F.col("counter") - F.col("_before.counter")).alias("week_units"),
        F.date_diff("date", "_before.date").alias("week_days"), "price.price", "price.discount_rate", "rating.rating_average",
        "rating.review_count", "detail.seller_id", "detail.badge_count", "next_units", "next_days")


def _priced_sales(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily sales with known units and the price of the day."""
    sold = daily_sales(sales).where(F.col("units_sold").isNotNull()).drop("counter")
    return with_known(sold, known=(prices, ["price"])).select("product_id", "date", "days", "units_sold", "known.price")


def category_trends(sales: DataFrame, prices: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and revenue per category and day, the units of the last seven days, and their growth over a week.

    Units sold over a gap in the readings are spread evenly over its days.
    Days without sales count as 0, and products without a category form one of
    their own.
    """
    sold = _priced_sales(sales, prices).join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id", "left")
    spans = sold.groupBy("category_id", "date", "days").agg(
        F.sum("units_sold").alias("units"), F.sum(F.col("units_sold") * F.coalesce("price", F.lit(0.0))).alias("revenue"))
    covered = lambda first, last: F.explode(F.sequence(first, last)).alias("date")
    spread = spans.select("category_id", covered(F.date_sub("date", F.col("days") - 1), F.col("date")),
                          (F.col("units") / F.col("days")).alias("units"), (F.col("revenue") / F.col("days")).alias("revenue"))
    calendar = spans.groupBy("category_id").agg(F.min(F.date_sub("date", F.col("days") - 1)).alias("first"), F.max("date").alias("last"))
    calendar = calendar.select("category_id", covered(F.col("first"), F.col("last")), F.lit(0.0).alias("units"), F.lit(0.0).alias("revenue"))
    by_day = spread.unionByName(calendar).groupBy("category_id", "date").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    days = Window.partitionBy("category_id").orderBy("date")
    week = F.when(F.row_number().over(days) >= 7, F.sum("units").over(days.rowsBetween(-6, 0)))
    weekly = by_day.withColumn("week_units", week).withColumn("_before", F.lag("week_units", 7).over(days))
    growth = F.when(F.col("_before") >= LEAST_WEEK_UNITS, F.col("week_units") / F.col("_before") - 1)
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (weekly.withColumn("growth", growth).join(names, "category_id", "left")
            .select("category_id", "category_name", "date", "units", "revenue", "week_units", "growth"))


def _price_levels(sales: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: its category, units, and days at each price.

    ``levels`` holds (x, days, units) for each price, x being its logarithm from
    the middle of the product's range; ``half`` is half that range.
    """
    sold = _priced_sales(sales, prices).where("units_sold >= 0 and price > 0")
    at_price = (sold.join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id")
                .groupBy("category_id", "product_id", "price").agg(F.sum("days").alias("days"), F.sum("units_sold").alias("units")))
    level = F.struct(F.log("price").alias("x"), "days", "units")
    ranged = at_price.groupBy("category_id", "product_id").agg(
        F.array_sort(F.collect_list(level)).alias("levels"), F.sum("units").alias("units"),
        F.min(F.log("price")).alias("low"), F.max(F.log("price")).alias("high"))
    middle = (F.col("low") + F.col("high")) / 2
    levels = F.transform("levels", lambda v: F.struct((v.x - middle).alias("x"), v.days.alias("days"), v.units.alias("units")))
    return ranged.select("category_id", "units", levels.alias("levels"), ((F.col("high") - F.col("low")) / 2).alias("half"))


def _kept(df: DataFrame, label: str) -> DataFrame:
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slopes(sold: DataFrame, at: DataFrame) -> DataFrame:
    """``at`` with the first and the negative second derivative of each category's log-likelihood there."""
    here = sold.join(at, sold["category_id"].eqNullSafe(at["category_id"])).drop(sold["category_id"])
    weight = lambda v: v.days * F.exp(F.col("elasticity") * v.x - F.abs("elasticity") * F.col("half"))
    total = lambda power: F.aggregate("levels", F.lit(0.0), lambda held, v: held + weight(v) * F.pow(v.x, F.lit(power)))
    sold_at = F.aggregate("levels", F.lit(0.0), lambda held, v: held + v.units * v.x)
    moments = here.select(*at.columns, "units", sold_at.alias("sold_at"), total(0).alias("w"), total(1).alias("wx"), total(2).alias("wxx"))
    mean = F.col("wx") / F.col("w")
    return moments.groupBy(*at.columns).agg(F.sum(F.col("sold_at") - F.col("units") * mean).alias("slope"),
                                            F.sum(F.col("units") * (F.col("wxx") / F.col("w") - mean * mean)).alias("bend"))


def price_response(sales: DataFrame, prices: DataFrame, products: DataFrame) -> DataFrame:
    """Price elasticity of each category's demand, with its standard error.

    Units are Poisson counts around level x days x price ^ elasticity, and each
    product has its own level.  Given a product's total, its level drops out:
    what counts is how the total splits over its prices.  The log-likelihood is
    concave, so Newton steps inside a shrinking bracket find its one maximum for
    all categories at once.  There is none where no product sold at two prices,
    or all of them sold only at their highest, or only at their lowest price.
    """
    sold = _kept(_price_levels(sales, prices, products), "price_levels")
    bears = (F.col("units") > 0) & (F.size("levels") > 1)
    sold_where = lambda test: F.exists("levels", lambda v: (v.units > 0) & test(v.x))
    groups = _kept(sold.groupBy("category_id").agg(
        F.count_if(bears).alias("products"),
        (F.coalesce(F.bool_or(bears & sold_where(lambda x: x < F.col("levels")[F.size("levels") - 1].x)), F.lit(False))
         & F.coalesce(F.bool_or(bears & sold_where(lambda x: x > F.col("levels")[0].x)), F.lit(False))).alias("finite")), "categories")
    at = groups.where("finite").select("category_id", F.lit(0.0).alias("elasticity"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    while True:
        step = F.try_divide("slope", "bend")
        limit = 1 + 2 * F.abs("elasticity")
        aim = F.col("elasticity") + F.coalesce(F.greatest(-limit, F.least(limit, step)), F.signum("slope") * limit)
        settled = F.coalesce(F.abs(step) <= SETTLED * (1 + F.abs("elasticity")), F.lit(False))
        bracket = (_slopes(sold.where(bears), at).withColumn("low", F.when(F.col("slope") > 0, F.col("elasticity")).otherwise(F.col("low")))
                   .withColumn("high", F.when(F.col("slope") < 0, F.col("elasticity")).otherwise(F.col("high"))))
        inside = (aim > F.col("low")) & (aim < F.col("high"))
        found = _kept(bracket.select("category_id", F.when(settled | inside, aim).otherwise((F.col("low") + F.col("high")) / 2).alias("elasticity"),
                                     "low", "high", "bend", settled.alias("settled")), "elasticities")
        if found.where("not settled").isEmpty():
            break
        at = found.select("category_id", "elasticity", "low", "high")
    found = found.select(F.col("category_id").alias("_category"), "elasticity", (1 / F.sqrt("bend")).alias("std_error"))
    return (groups.join(found, groups["category_id"].eqNullSafe(found["_category"]), "left")
            .select("category_id", "products", "elasticity", "std_error"))


# Equivalent SQL (DuckDB, tables as views).
def _known_sql(table: str, columns: str) -> str:
    """The newest row of a history by the end of date ``s.date``, as a struct."""
    return (f"(SELECT arg_max({{{columns}}}, (h.crawl_timestamp, h.id)) FROM {table} h "
            f"WHERE h.product_id = s.product_id AND CAST(h.crawl_timestamp AS DATE) <= s.date)")


FORECAST_TRAINING_SET_SQL = f"""
WITH s AS ({DAILY_SALES_SQL}),
k AS (SELECT *, lead(units_sold) OVER w AS next_units, lead(days) OVER w AS next_days,
             (SELECT max({{'date': b.date, 'counter': b.counter}}) FROM s b WHERE b.product_id = s.product_id AND b.date <= s.date - 7) AS before,
             {_known_sql('price_history', "'price': h.price, 'discount_rate': h.discount_rate")} AS p,
             {_known_sql('rating_history', "'rating_average': h.rating_average, 'review_count': h.review_count")} AS r,
             {_known_sql('product_details', f"'seller_id': h.seller_id, 'badge_count': {array_count_sql('h.badges')}")} AS d
      FROM s WINDOW w AS (PARTITION BY product_id ORDER BY date))
SELECT product_id, date, units_sold, days, counter - before.counter AS week_units, CAST(date - before.date AS INTEGER) AS week_days,
       p.price, p.discount_rate, r.rating_average, r.review_count, d.seller_id, d.badge_count, next_units, next_days
FROM k
"""

CATEGORY_TRENDS_SQL = f"""
WITH s AS (SELECT * FROM ({DAILY_SALES_SQL}) WHERE units_sold IS NOT NULL),
k AS (SELECT p.category_id, s.date, s.days, s.units_sold, coalesce({_known_sql('price_history', "'price': h.price")}.price, 0) AS price
      FROM s LEFT JOIN products p ON p.id = s.product_id),
u AS (SELECT category_id, CAST(unnest(generate_series(date - days + 1, date, INTERVAL 1 DAY)) AS DATE) AS date,
             units_sold / days AS units, units_sold * price / days AS revenue FROM k),
c AS (SELECT category_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM u GROUP BY category_id),
d AS (SELECT c.category_id, c.date, coalesce(sum(units), 0) AS units, coalesce(sum(revenue), 0) AS revenue
      FROM c LEFT JOIN u ON u.category_id IS NOT DISTINCT FROM c.category_id AND u.date = c.date GROUP BY ALL),
w AS (SELECT *, CASE WHEN row_number() OVER o >= 7 THEN sum(units) OVER (o ROWS 6 PRECEDING) END AS week_units
      FROM d WINDOW o AS (PARTITION BY category_id ORDER BY date)),
g AS (SELECT *, lag(week_units, 7) OVER (PARTITION BY category_id ORDER BY date) AS before FROM w)
SELECT g.category_id, n.name AS category_name, date, units, revenue, week_units,
       CASE WHEN before >= {LEAST_WEEK_UNITS} THEN week_units / before - 1 END AS growth
FROM g LEFT JOIN categories n ON n.id = g.category_id
"""
