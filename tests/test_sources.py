import datetime as dt
import os

from shelfwatch import queries
from shelfwatch.sources import categories
from shelfwatch.sources.snapshots import list_snapshot_files
from shelfwatch.sources.tables import PRODUCTS, read_table


def test_list_snapshot_files_orders_by_name_time(spark, tmp_path):
    folder = tmp_path / "landing"
    (folder / "resend").mkdir(parents=True)
    names = ["parallel_crawl_results_20250302_100000.json", "resend/parallel_crawl_results_20250301_100000.json",
             "parallel_crawl_results_latest.json", "notes.txt"]
    for n in names:
        (folder / n).write_text("{}")
    os.utime(folder / "parallel_crawl_results_latest.json", (1_900_000_000, 1_900_000_000))
    got = [(r.file_name.rsplit("/", 1)[-1], r.load_rank) for r in
           list_snapshot_files(spark, str(folder)).orderBy("load_rank").collect()]
    assert [n for n, _ in got] == ["parallel_crawl_results_20250301_100000.json",
                                   "parallel_crawl_results_20250302_100000.json",
                                   "parallel_crawl_results_latest.json"]


def test_unreadable_category_list_is_empty(spark, tmp_path):
    assert categories.read_categories(spark, str(tmp_path / "missing.parquet")).count() == 0
    doc = tmp_path / "categories.json"
    doc.write_text('{"categories": [{"id": 1, "name": "A", "url": "u"}]}')
    assert [tuple(r) for r in categories.read_categories(spark, str(doc)).collect()] == [(1, "A", "u")]


def test_command_line_runs_a_job(spark, sf_dir, tmp_path):
    from shelfwatch.__main__ import jobs, main
    assert {"product_features", "build_warehouse", "stream_ingest"} <= set(jobs())
    out = str(tmp_path / "target")
    main(["target_variable", sf_dir, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_dir}/products.parquet").count()
