"""Loading landed JSON documents: which are chosen, and what a broken one does to the rest."""

import json

import pytest

from shelfwatch.plans import warehouse as w
from shelfwatch.sources.tables import read_table
from tests.landing_fixture import F1, F2, F3, F4, frames


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The made-up runs as documents; the unreadable one is cut off."""
    folder = tmp_path_factory.mktemp("landed docs")
    runs, items = frames(spark)
    by_file = {}
    for r in items.dropDuplicates(["file_name", "position"]).orderBy("position").collect():
        try:
            details = json.loads(r.details) if r.details else None
        except ValueError:
            details = r.details
        by_file.setdefault(r.file_name, []).append({k: r[k] for k in ("product_id", "success", "category_id", "category_name", "error")} | {"details": details})
    for r in runs.collect():
        text = json.dumps({"start_time": r.start_time, "end_time": r.end_time, "all_products": by_file.get(r.file_name, [])}, indent=1)
        path = folder / r.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text[:len(text) // 2] if r.file_name == F3 else text)
    return str(folder)


def none_before(spark):
    return {t: w.empty(spark, t) for t in ("products", "sellers", *w.HISTORY_PROJECTIONS)}


def test_all_documents_load_like_their_tables(spark, landed, tmp_path):
    runs, items = frames(spark)
    before = none_before(spark)
    rows = w.load_documents(spark, landed, str(tmp_path), before).collect()
    assert {r.file_name: r.readable for r in rows} == {F1: True, F2: True, F3: False, F4: True}
    want = w.update_report(runs, w.classified_items(runs, items), before["products"], before["sellers"]).collect()
    assert sorted(tuple(r[c] for c in want[0].asDict()) for r in rows if r.readable) == sorted(map(tuple, want))
    assert all(sum(r[2:]) == 0 for r in rows if not r.readable)
    assert read_table(spark, str(tmp_path), "price_history").count() == 7


def test_latest_and_named_documents(spark, landed, tmp_path):
    load = lambda files, out: w.load_documents(spark, landed, str(tmp_path / out), none_before(spark), files).collect()
    assert [(r.file_name, r.readable) for r in load("latest", "a")] == [(F3, False)]
    assert [(r.file_name, r.stored) for r in load([F2], "b")] == [(F2, 2)]
    with pytest.raises(FileNotFoundError, match="no such file"):
        load([F2, "no such file"], "c")
