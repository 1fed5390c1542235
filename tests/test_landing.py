import datetime as dt
import json

from pyspark.sql import functions as F

from shelfwatch.plans import landing
from shelfwatch.sources.snapshots import read_snapshot_documents

RUN = dt.datetime(2025, 3, 27, 10, 0, 0)
PAGE_SCHEMA = ("run timestamp_ntz, node string, category_id bigint, page int, data array<struct<id bigint>>, "
               "paging struct<current_page int, last_page int>")


def _page(cat, page, ids, last):
    return (RUN, "n", cat, page, [(i,) for i in ids], (page, last))


def _pages(spark):
    rows = [
        _page(1, 1, [11, 12], 3), _page(1, 2, [13, 11], 3), _page(1, 2, [13, 11], 3), _page(1, 3, [14], 3),
        _page(1, 4, [15], 3),                      # past the last page: not read
        _page(2, 1, [21], None), _page(2, 3, [23], None),  # page 2 missing: stop after page 1
        _page(3, 1, [31], None), _page(3, 2, [], None), _page(3, 3, [33], None),  # empty page stops
        _page(4, 2, [42], 2),                     # no page 1: nothing
        _page(5, 1, list(range(500, 510)), None), _page(5, 2, list(range(510, 520)), None),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_listing_cap_stop_rules(spark):
    got = {}
    for r in landing.listing_cap(_pages(spark), cap=12).collect():
        got.setdefault(r.category_id, []).append((r.position, r.product_id))
    assert sorted(got[1]) == [(1, 11), (2, 12), (3, 13), (4, 11), (5, 14)]
    assert got[2] == [(1, 21)]
    assert got[3] == [(1, 31)]
    assert 4 not in got
    assert sorted(got[5]) == [(i + 1, 500 + i) for i in range(12)]


def _payload(pid, seller):
    d = {"id": pid, "name": f"p{pid}", "price": 1.0}
    if seller is not None:
        d["current_seller"] = {"id": seller, "name": f"s{seller}", "store_id": 9, "link": "l"}
    return json.dumps(d)


def test_outcomes_enrichment_and_document_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([_page(1, 1, [11, 12, 13, 11], 1)], PAGE_SCHEMA)
    payloads = spark.createDataFrame(
        [(RUN, "n", "11", _payload(11, 7)), (RUN, "n", "11", _payload(11, 7)), (RUN, "n", "12", _payload(12, 0)),
         (RUN, "n", "13", _payload(13, 8))],
        "run timestamp_ntz, node string, product_id string, details string")
    replies = spark.createDataFrame(
        [(RUN, "n", 7, (None,)), (RUN, "n", 7, ((50,),)), (RUN, "n", 7, ((51,),)), (RUN, "n", 9, ((1,),))],
        "run timestamp_ntz, node string, seller_id bigint, data struct<following struct<total_follower bigint>>")
    cats = spark.createDataFrame([(1, "C", "u")], "id bigint, name string, url string")
    outcomes = {r.position: r.success for r in landing.listing_outcomes(pages, payloads).collect()}
    assert outcomes == {1: True, 2: True, 3: True, 4: True}
    enrich = {r.product_id: r for r in landing.seller_enrich(payloads, replies).collect()}
    assert set(enrich) == {"11", "13"}
    assert enrich["11"].total_follower == 51 and enrich["13"].total_follower is None
    items = {r.position: r for r in landing.assemble_items(pages, payloads, replies, cats).collect()}
    assert items[1].seller_id == 7 and items[1].total_follower == 51 and items[4].product_id == "11"
    assert items[3].total_follower is None and items[1].category_name == "C"
    docs = landing.snapshot_documents(pages, payloads, replies, cats)
    path = str(tmp_path / "docs")
    landing.write_documents(docs, path)
    runs, back = read_snapshot_documents(spark, path, glob="*.json")
    assert runs.count() == 1
    rows = sorted(back.collect(), key=lambda r: r.position)
    assert [r.product_id for r in rows] == ["11", "12", "13", "11"]
    assert json.loads(rows[0].details)["seller_info_enriched"]["total_follower"] == 51
