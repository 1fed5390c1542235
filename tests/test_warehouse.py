import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch import queries as q
from shelfwatch.plans import warehouse as w
from shelfwatch.sources.snapshots import observations
from shelfwatch.sources.tables import read_table
from tests.landing_fixture import F1, F2, F4, frames

LOAD_TIME = dt.datetime(2025, 3, 5, 0, 0, 0)


def test_classification_and_report(spark):
    runs, items = frames(spark)
    classified = w.classified_items(runs, items)
    reasons = {(r.file_name, r.position): r.reject_reason for r in classified.collect()}
    assert reasons[(F1, 2)] == "failed"
    assert reasons[(F2, 1)] == "null_price"
    assert reasons[(F2, 2)] == "null_quantity_sold"
    assert reasons[(F2, 3)] == "bad_details"
    assert reasons[(F1, 1)] is None
    report = {r.file_name: r for r in w.build_report(runs, classified).collect()}
    assert set(report) == {F1, F2, F4}  # the truncated file is skipped
    assert (report[F1].stored, report[F1].failed, report[F1].rejected) == (4, 1, 0)
    assert (report[F2].stored, report[F2].failed, report[F2].rejected) == (2, 0, 3)
    # seller 7 is first stored in the late re-delivered file, which loads first
    assert report[F4].new_sellers == 1 and report[F1].new_sellers == 0


def test_projections(spark):
    runs, items = frames(spark)
    obs = observations(runs, items)
    sales = {(r.file_name, r.position): r for r in w.sales_rows(obs).collect()}
    assert sales[(F1, 1)].quantity_sold == 0
    assert (F2, 2) not in sales
    details = {(r.file_name, r.position): r for r in w.detail_rows(obs).collect()}
    assert details[(F1, 1)].badges == '[{"code":"a"}]'
    assert details[(F1, 0)].categories is None
    full = {(r.file_name, r.position): r for r in w.detail_rows_full(obs).collect()}
    assert full[(F1, 0)].badges == "[]" and full[(F1, 0)].specifications == "[]"


def test_upserts_and_first_sight(spark):
    runs, items = frames(spark)
    st = w.stored(w.classified_items(runs, items))
    empty_p = w.empty(spark, "products")
    products = {r.id: r for r in w.products_upsert(empty_p, st, LOAD_TIME).collect()}
    assert products[100].name == "New name"
    assert products[100].created_at == LOAD_TIME
    empty_s = w.empty(spark, "sellers")
    sellers = {r.seller_id: r for r in w.sellers_insert_new(empty_s, st, LOAD_TIME).collect()}
    assert set(sellers) == {7} and sellers[7].seller_total_follower == 5
    refreshed = {r.seller_id: r for r in w.sellers_upsert(empty_s, st, LOAD_TIME).collect()}
    assert refreshed[7].seller_total_follower == 99 and refreshed[7].seller_name == "S7b"


def test_new_vs_updated_and_ids(spark):
    runs, items = frames(spark)
    st = w.stored(w.classified_items(runs, items))
    known = spark.createDataFrame([(101,)], "id long")
    labels = {(r.file_name, r.position): r.status for r in w.new_vs_updated(st, known).collect()}
    assert labels[(F4, 0)] == "new" and labels[(F1, 0)] == "updated"
    assert labels[(F1, 3)] == "new" and labels[(F1, 4)] == "updated"
    assert labels[(F1, 1)] == "updated"
    seq = w.with_load_sequence(st)
    order = [(r.file_name, r.position) for r in seq.orderBy("seq").collect()]
    assert order[0] == (F4, 0) and order[1] == (F1, 0)
    assert [r.seq for r in seq.orderBy("seq").collect()] == list(range(1, len(order) + 1))
    maxima = {"price": spark.createDataFrame([(41,)], "_max long")}
    ids = w.assign_ids(seq, maxima).orderBy("price_id").collect()
    assert ids[0].price_id == 42


def test_build_writes_all_tables(spark, tmp_path):
    runs, items = frames(spark)
    root = str(tmp_path)
    w.load(root, runs, items, load_time=LOAD_TIME)
    assert sorted(r.id for r in read_table(spark, root, "price_history").collect()) == list(range(1, 8))
    assert {t: read_table(spark, root, t).count() for t in ("quarantine", "crawl_logs", "sellers")} == {"quarantine": 4, "crawl_logs": 3, "sellers": 1}


def test_a_load_without_stored_items_leaves_a_readable_warehouse(spark, tmp_path):
    runs, items = frames(spark)
    root = str(tmp_path)
    w.load(root, runs, items.where("not success"), load_time=LOAD_TIME)
    assert read_table(spark, root, "price_history").count() == read_table(spark, root, "products").count() == 0
    w.load(root, runs, items, {t: read_table(spark, root, t) for t in ("products", "sellers", *w.HISTORY_PROJECTIONS)}, load_time=LOAD_TIME)
    assert read_table(spark, root, "price_history").count() == 7


def test_a_failed_load_changes_nothing(spark, tmp_path):
    runs, items = frames(spark)
    root = str(tmp_path)
    w.load(root, runs, items, load_time=LOAD_TIME)
    prices, products = read_table(spark, root, "price_history"), read_table(spark, root, "products")
    with pytest.raises(Exception, match="broken"):
        w.write_load(root, {"price_history": prices, "products": products.withColumn("name", F.raise_error(F.lit("broken")).cast("string"))})
    assert read_table(spark, root, "price_history").count() == 7 and read_table(spark, root, "products").count() == products.count()


def test_reloading_a_file_doubles_history(spark):
    runs, items = frames(spark)
    twice = items.unionByName(items.where(F.col("file_name") == F1).withColumn(
        "file_name", F.lit("landing/n1/parallel_crawl_results_20250304_110000.json")))
    runs2 = runs.unionByName(spark.createDataFrame(
        [("landing/n1/parallel_crawl_results_20250304_110000.json", "2025-03-01T10:30:00.5", None, None)],
        runs.schema))
    st = w.stored(w.classified_items(runs2, twice))
    assert st.count() == 2 * 4 + 2 + 1


def test_payloads_are_parsed_before_they_are_filtered(spark, sf_dir, capsys):
    for job in (q.new_vs_updated, q.ingest_report, q.sellers_insert_new):
        job(spark, sf_dir).explain()
        assert "parse_json" not in capsys.readouterr().out
