"""One warehouse from load to features, and the edge cases of parsing, profiles and reports, with rows made up here."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwatch import queries as q
from shelfwatch.functions.json_text import parse_lenient
from shelfwatch.functions.timestamps import file_name_time
from shelfwatch.operators import profiling
from shelfwatch.plans import regularize, warehouse
from shelfwatch.sources import tables


def test_updated_warehouse_holds_old_and_new_history(spark, sf_dir, tmp_path):
    before = q._stored_tables(spark, sf_dir)
    staged = warehouse.load(str(tmp_path), *q._landed(spark, sf_dir), before)
    new = staged.where("reject_reason is null").count()
    after = warehouse.tables_after(spark, str(tmp_path), before)
    for table in tables.HISTORY_TABLES:
        assert after[table].count() == after[table].select("id").distinct().count() == before[table].count() + new
    assert after["products"].count() > before["products"].count()


def test_refreshed_features_keep_creation_times(spark, sf_dir):
    old = {r.id: r.created_at for r in tables.read_table(spark, sf_dir, "products").collect()}
    rows = q.refresh_features(spark, sf_dir).collect()
    assert {r.product_id for r in rows} >= set(old)
    assert all(r.created_at == old.get(r.product_id, dt.datetime(2025, 4, 1)) for r in rows)


def test_run_log_continues_the_stored_one(spark, sf_dir):
    stored = tables.read_table(spark, sf_dir, "crawl_logs")
    log, new = q.crawl_log_history(spark, sf_dir), q.run_log_append(spark, sf_dir).count()
    last = stored.agg(F.max("id")).first()[0]
    assert log.count() == stored.count() + new
    assert sorted(r.id for r in log.where(F.col("id") > last).collect()) == list(range(last + 1, last + new + 1))


def test_only_whole_values_parse(spark):
    cases = {'{"a":1}': '{"a":1}', '{"a":1} more': None, "{'a':1}, 2": None, '{"a":1}] x': None, "('a', 'b')": None,
             "{'a': '5\\\" pipe'}": '{"a":"5\\" pipe"}', "{'a': 'it\\'s'}": '{"a":"it\'s"}', " [1, 2] ": "[1,2]", "": None, "x": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", F.to_json(parse_lenient(F.col("t"))).alias("v"))
    assert {r.t: r.v for r in df.collect()} == cases


def test_file_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("x/run_20250309_023000.json",), ("x/run_20251399_000000.json",), ("x/run.json",)], "f string")
        assert [r[0] for r in df.select(file_name_time(F.col("f"))).collect()] == [dt.datetime(2025, 3, 9, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_histogram_edges_and_empty_columns(spark):
    counts = spark.createDataFrame([(n,) for n in range(1, 16) for _ in range(n)], "product_id int")
    bins = {r.bin for r in regularize.observation_histogram(counts).where("products > 0").collect()}
    assert bins == {min(50, (c - 1) * 50 // 14 + 1) for c in range(1, 16)}
    empty = spark.createDataFrame([(None, None), (None, None)], "n double, t string")
    assert [tuple(r)[:5] for r in profiling.describe([(empty, ["n"])], [(empty, ["t"])]).collect()] == [
        ("n", 0, None, None, None), ("t", 0, 0, None, None)]


def test_no_price_in_any_section(spark, tmp_path):
    prices = spark.createDataFrame([(1, 7, 5.0, 5.0, 0.0, 0, dt.datetime(2025, 3, 1, 6))], tables.PRICE_HISTORY)
    for name, df in (("price_history", prices), ("products", spark.createDataFrame(
            [(7, "a", None, None, 1, "c", dt.datetime(2025, 3, 1))], tables.PRODUCTS))):
        df.write.parquet(tables.table_path(str(tmp_path), name))
    assert q.regularize_history(spark, str(tmp_path)).count() == 0


def test_empty_tables_still_profile_every_column(spark):
    empty = spark.createDataFrame([], "n double, t string")
    rows = {r["column"]: r for r in profiling.describe([(empty, ["n"])], [(empty, ["t"])]).collect()}
    assert {c: (r["count"], r["distinct"], r["mean"]) for c, r in rows.items()} == {"n": (0, None, None), "t": (0, 0, None)}
    assert [r["count"] for r in profiling.describe_approx(empty, ["n"]).collect()] == [0]


def test_full_detail_report_keeps_stored_rows_and_adds_full_ones(spark, sf_dir):
    report = {r.id: r for r in q.full_detail_report(spark, sf_dir).collect()}
    fields = {r.id: r for r in q.detail_json_fields(spark, sf_dir).collect()}
    last = max(fields)
    assert all(tuple(report[n][c] for c in ("brand_name", "authors", "spec_count", "badge_count", "badge_names")) == tuple(fields[n])[1:]
               for n in report if n <= last)
    new = [r for r in report.values() if r.id > last]
    assert len(new) == warehouse.stored(warehouse.classified_items(*q._landed(spark, sf_dir))).count()
    assert any(r.authors for r in new) and any(r.spec_count for r in new)


def test_model_of_empty_tables_predicts_nothing(spark, tmp_path):
    for name in ("products", "sales_history", "price_history", "rating_history"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(tables.table_path(str(tmp_path), name))
    assert q.period_sales_model(spark, str(tmp_path)).count() == 0
