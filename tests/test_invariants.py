import datetime as dt

from pyspark.sql import functions as F

from shelfwatch import queries as q
from shelfwatch.operators import load_order
from shelfwatch.operators.ranking import ranked_report
from shelfwatch.plans import features
from shelfwatch.plans import warehouse as w
from shelfwatch.sources.tables import read_table
from tests.landing_fixture import F2, frames

LOAD_TIME = dt.datetime(2025, 3, 5)
HISTORIES = list(w.HISTORY_PROJECTIONS)


def _rows(df):
    return sorted(tuple(r) for r in df.drop("run_date").collect())


def test_two_loads_equal_one(spark, tmp_path):
    runs, items = frames(spark)
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    w.load(once, runs, items, load_time=LOAD_TIME)
    second = F.col("file_name") == F2
    w.load(twice, runs.where(~second), items.where(~second), load_time=LOAD_TIME)
    before = {t: read_table(spark, twice, t) for t in ("products", "sellers", "crawl_logs", *HISTORIES)}
    w.load(twice, runs.where(second), items.where(second), before, load_time=LOAD_TIME)
    for t in before:
        assert _rows(read_table(spark, twice, t)) == _rows(read_table(spark, once, t)), t


def test_sequence_independent_of_partitioning_and_blocks(spark):
    rows = [(r, p) for r in (1, 2, 3) for p in (5, 0, 3, 9, 1, 7)]
    df = spark.createDataFrame(rows, "load_rank long, position int")
    expected = sorted(rows)
    for parts, block in ((1, 1_000_000), (5, 2), (7, 1)):
        got = load_order.sequence(df.repartition(parts), block_rows=block).orderBy("seq").collect()
        assert [(r.load_rank, r.position) for r in got] == expected
        assert [r.seq for r in got] == list(range(1, len(rows) + 1))


def test_ranked_report_independent_of_partitioning(spark, tmp_path):
    df = spark.createDataFrame([(i % 4 if i % 5 else None, i) for i in range(60)], "category_id long, id long")
    order = [F.col("category_id").asc_nulls_first(), F.col("id").asc()]
    expected = [r.id for r in df.orderBy(*order).collect()]
    for parts in (1, 6):
        ranked = ranked_report(df.repartition(parts), order, str(tmp_path / f"r{parts}")).orderBy("rank").collect()
        assert [r.id for r in ranked] == expected
        assert [r["rank"] for r in ranked] == list(range(1, 61))


def test_no_python_udf_in_any_plan(spark, sf_dir):
    names = ["product_features", "latest_snapshot", "clean_brand", "badge_codes", "parse_json_column",
             "export_product_details", "regularize_history", "snapshot_flatten", "seller_enrich", "listing_cap",
             "describe_table", "assign_ids", "coercion_loss"]
    for name in names:
        plan = getattr(q, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert marker not in plan, (name, marker)


def test_period_bounds_reach_the_scan(spark, sf_dir):
    sold = features.target_variable(read_table(spark, sf_dir, "products"), read_table(spark, sf_dir, "sales_history"))
    plan = sold._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(crawl_timestamp" in plan and "EqualTo(crawl_timestamp" in plan
    lookup = q.product_day_lookup(spark, sf_dir, product_id=1, day=dt.date(2025, 3, 2))
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(product_id,1)" in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf_dir):
    names = ["target_variable", "product_features", "section_labels", "run_stats", "products_upsert"]
    load_time = dt.datetime(2025, 3, 30, 1, 2, 3)

    def run(name):
        fn = getattr(q, name)
        df = fn(spark, sf_dir, load_time=load_time) if name == "products_upsert" else fn(spark, sf_dir)
        return sorted(tuple(r) for r in df.collect())

    base = {n: run(n) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for n in names:
            assert run(n) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
