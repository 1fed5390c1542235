"""Spark jobs against plain-Python versions of the same rules over real tables."""

import ast
import datetime as dt
import json
import re

import pytest

from shelfwatch import queries as q
from shelfwatch.plans import warehouse as w

LOAD_TIME = dt.datetime(2025, 3, 30, 1, 2, 3)


def parse_like(text):
    """JSON, else a Python literal built from dicts, lists and scalars only."""
    if text is None or not text.strip():
        return None
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None

    def plain(v):
        if isinstance(v, dict):
            return all(isinstance(k, str) and plain(x) for k, x in v.items())
        if isinstance(v, list):
            return all(plain(x) for x in v)
        return v is None or isinstance(v, (str, int, float, bool))
    return value if plain(value) else None


def strict(text):
    try:
        return json.loads(text) if text is not None else None
    except ValueError:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else str(v)


def blank(s):
    return s is None or re.fullmatch(r"\s*", s) is not None


def clean_brand(brand):
    data = parse_like(brand)
    b = None
    if isinstance(data, dict):
        name = as_text(data.get("name"))
        b = name
        if name == "Book":
            authors = data.get("authors")
            b = "Book"
            if isinstance(authors, list) and authors and isinstance(authors[0], dict):
                b = as_text(authors[0].get("name"))
    s = strict(brand)
    if isinstance(s, dict) and "name" in s:
        old = None if s["name"] is None else as_text(s["name"])
    else:
        old = ""
    if not blank(b):
        return b
    if not blank(old):
        return old
    return "unknown_brand" if brand is None else None


def badge_codes(badges):
    data = parse_like(badges)
    if not isinstance(data, list):
        return []
    return [as_text(e["code"]) for e in data if isinstance(e, dict) and e.get("code") is not None]


@pytest.fixture(scope="module")
def details(spark, sf_dir):
    return {r.id: r for r in spark.read.parquet(f"{sf_dir}/product_details.parquet").collect()}


def test_clean_brand(spark, sf_dir, details):
    got = {r.id: r.brand_name for r in q.clean_brand(spark, sf_dir).collect()}
    bad = [(i, details[i].brand, got[i], clean_brand(details[i].brand)) for i in details
           if got[i] != clean_brand(details[i].brand)]
    assert not bad, bad[:5]


def test_badge_codes(spark, sf_dir, details):
    got = {r.id: (list(r.badge_names), r.badge_count) for r in q.badge_codes(spark, sf_dir).collect()}
    for i, row in details.items():
        want = badge_codes(row.badges)
        assert got[i] == (want, len(want)), (i, row.badges)


def test_parse_json_column(spark, sf_dir, details):
    for r in q.parse_json_column(spark, sf_dir).collect():
        data = parse_like(details[r.id].brand)
        ok = isinstance(data, dict)
        names = [as_text(a["name"]) for a in (data.get("authors") or [])
                 if isinstance(a, dict) and a.get("name") is not None] if ok and isinstance(
            data.get("authors"), list) else []
        assert (r.brand_ok, r.brand_name, list(r.author_names)) == (
            ok, as_text(data.get("name")) if ok else None, names), details[r.id].brand


@pytest.fixture(scope="module")
def stored_items(spark, sf_dir):
    st = w.stored(w.classified_items(*q._landed(spark, sf_dir)))
    return st.select("file_name", "position", "load_rank", "category_id", "category_name", "details").collect()


def test_detail_rows(spark, sf_dir):
    obs = {(r.file_name, r.position): json.loads(r.details)
           for r in q.snapshot_flatten(spark, sf_dir).collect()}
    for r in q.detail_rows(spark, sf_dir).collect():
        d = obs[(r.file_name, r.position)]
        brand = d.get("brand")
        want_brand = brand if brand not in (None, {}, [], "") else None
        v3, b = d.get("badges_v3"), d.get("badges")
        badges = v3 if isinstance(v3, list) and v3 else b
        want_badges = badges if badges not in (None, {}, [], "") else None
        assert (json.loads(r.brand) if r.brand else None) == want_brand
        assert (json.loads(r.badges) if r.badges else None) == want_badges
        assert r.seller_id == (d.get("seller_info_enriched") or {}).get("id")
        assert r.categories is None and r.specifications is None


def test_detail_rows_full(spark, sf_dir):
    obs = {(r.file_name, r.position): json.loads(r.details)
           for r in q.snapshot_flatten(spark, sf_dir).collect()}
    for r in q.detail_rows_full(spark, sf_dir).collect():
        d = obs[(r.file_name, r.position)]
        brand, authors = d.get("brand"), d.get("authors")
        name = brand.get("name") if isinstance(brand, dict) else None
        if (brand in (None, {}, [], "") or name in (None, {}, [], "")) and isinstance(authors, list) and authors:
            want = {"name": "Book", "authors": authors}
        else:
            want = brand if brand not in (None, {}, [], "") else None
        assert (json.loads(r.brand) if r.brand else None) == want
        assert json.loads(r.categories) == d.get("categories", {})
        assert json.loads(r.specifications) == d.get("specifications", [])
        v3, b = d.get("badges_v3"), d.get("badges")
        want_badges = v3 if isinstance(v3, list) and v3 else (b if b not in (None, {}, [], "") else [])
        assert json.loads(r.badges) == want_badges


def test_dimension_upserts(spark, sf_dir, stored_items):
    order = sorted(stored_items, key=lambda r: (r.load_rank, r.position))
    products = {r.id: tuple(r) for r in spark.read.parquet(f"{sf_dir}/products.parquet").collect()}
    sellers = {r.seller_id: tuple(r) for r in spark.read.parquet(f"{sf_dir}/sellers.parquet").collect()}
    want_products, new_sellers, last_sellers = dict(products), {}, {}
    for r in order:
        d = json.loads(r.details)
        want_products[d["id"]] = (d["id"], d.get("name"), d.get("short_description"), d.get("url_key"),
                                  r.category_id, r.category_name, LOAD_TIME)
        s = d.get("seller_info_enriched") or {}
        sid = s.get("id")
        if sid not in (None, 0):
            if sid not in sellers and sid not in new_sellers:
                new_sellers[sid] = (sid, s.get("name"), s.get("link"), s.get("total_follower"), LOAD_TIME)
            last_sellers[sid] = (sid, s.get("name"), s.get("link"), s.get("total_follower", 0), LOAD_TIME)
    got = {r.id: tuple(r) for r in q.products_upsert(spark, sf_dir, load_time=LOAD_TIME).collect()}
    assert got == want_products
    got = {r.seller_id: tuple(r) for r in q.sellers_insert_new(spark, sf_dir, load_time=LOAD_TIME).collect()}
    assert got == {**sellers, **new_sellers}
    got = {r.seller_id: tuple(r) for r in q.sellers_upsert(spark, sf_dir, load_time=LOAD_TIME).collect()}
    assert got == {**sellers, **last_sellers}


def test_describe_approx_rank_error(spark, sf_dir):
    prices = spark.read.parquet(f"{sf_dir}/price_history.parquet").collect()
    for r in q.describe_table_approx(spark, sf_dir).collect():
        values = sorted(float(getattr(p, r.column)) for p in prices if getattr(p, r.column) is not None)
        n = len(values)
        assert r["count"] == n and r.min == values[0] and r.max == values[-1]
        assert r.q25 <= r.q50 <= r.q75
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1, (r.column, p)


def test_clean_tables(spark, sf_dir, details):
    product_ids = {r.id for r in spark.read.parquet(f"{sf_dir}/products.parquet").collect()}
    want_ids = {i for i, r in details.items() if r.product_id in product_ids and r.seller_id is not None}
    got = {r.id: r for r in q.clean_tables(spark, sf_dir).collect()}
    assert set(got) == want_ids
    for i in want_ids:
        d, r = details[i], got[i]
        specs = parse_like(d.specifications)
        assert r.spec_count == (len(specs) if isinstance(specs, list) else 0)
        assert list(r.badge_names) == badge_codes(d.badges) and r.badge_count == len(r.badge_names)
        assert r.brand_name == clean_brand(d.brand)
        assert r.specifications == d.specifications and r.seller_id == d.seller_id


def test_snapshot_documents_round_trip(spark, sf_dir):
    assembled = {(r.product_id, r.category_id, r.position, r.success)
                 for r in q.assemble_snapshot(spark, sf_dir).collect()}
    back = q.snapshot_write(spark, sf_dir).collect()
    ranks = {}
    for r in sorted(back, key=lambda r: (r.file_name, r.position)):
        ranks.setdefault((r.file_name, r.category_id), []).append(r)
    read = {(r.product_id, r.category_id, i + 1, r.success)
            for rows in ranks.values() for i, r in enumerate(rows)}
    assert read == assembled
    assert all(r.details is None for r in back if not r.success)
