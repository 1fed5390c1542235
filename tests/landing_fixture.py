"""Small made-up landed snapshots that exercise every load rule."""

import json

RUNS = [
    ("landing/n1/parallel_crawl_results_20250301_110000.json", "2025-03-01T10:30:00.5", "2025-03-01T11:00:00", 1770.0),
    ("landing/n1/parallel_crawl_results_20250302_220000.json", "2025-03-02T21:00:00", "2025-03-02T21:00:00", 0.0),
    ("landing/n1/parallel_crawl_results_20250303_110000.json", "2025-03-0", None, None),
    ("landing/n1/resend/parallel_crawl_results_20250228_110000.json", "2025-02-28T10:30:00", None, None),
]

F1, F2, F3, F4 = (r[0] for r in RUNS)


def payload(pid, name="P", price=10.0, **extra):
    d = {"id": pid, "name": name, "price": price, "quantity_sold": {"text": "x", "value": 3},
         "all_time_quantity_sold": 30, "rating_average": 4.0, "review_count": 2,
         "seller_info_enriched": {"id": 7, "name": "S7", "link": "u7", "total_follower": 5}}
    d.update(extra)
    return json.dumps({k: v for k, v in d.items() if v is not ...})


ITEMS = [
    # file 1: ordinary, renamed later, listed twice, failed, no quantity_sold key, badges_v3 empty
    (F1, 0, "100", True, 1, "C1", None, payload(100, "Old name")),
    (F1, 1, "101", True, 1, "C1", None, payload(101, quantity_sold=...,
                                                badges_v3=[], badges=[{"code": "a"}])),
    (F1, 2, "102", False, 2, "C2", "timeout", None),
    (F1, 3, "103", True, 2, "C2", None, payload(103)),
    (F1, 3, "103", True, 2, "C2", None, payload(103)),  # re-delivered copy
    (F1, 4, "103", True, 2, "C2", None, payload(103)),  # listed twice in one file
    # file 2: rename, null price, explicit null quantity_sold, seller follower change
    (F2, 0, "100", True, 1, "C1", None, payload(100, "New name", seller_info_enriched={
        "id": 7, "name": "S7b", "link": "u7", "total_follower": 99})),
    (F2, 1, "104", True, 1, "C1", None, payload(104, price=None)),
    (F2, 2, "105", True, 1, "C1", None, payload(105, quantity_sold=None)),
    (F2, 3, "106", True, 1, "C1", None, "not json"),
    (F2, 4, "107", True, 1, "C1", None, payload(107, seller_info_enriched={"id": 0, "name": "zero"})),
    # file 3: unreadable (truncated start time)
    (F3, 0, "108", True, 1, "C1", None, payload(108)),
    # file 4: late re-delivery of an earlier run, loads first by its name time
    (F4, 0, "100", True, 1, "C1", None, payload(100, "Oldest")),
]

ITEM_SCHEMA = ("file_name string, position int, product_id string, success boolean, category_id bigint, "
               "category_name string, error string, details string")
RUN_SCHEMA = "file_name string, start_time string, end_time string, duration_seconds double"


def frames(spark):
    return spark.createDataFrame(RUNS, RUN_SCHEMA), spark.createDataFrame(ITEMS, ITEM_SCHEMA)
