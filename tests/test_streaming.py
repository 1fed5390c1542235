import tempfile

from pyspark.sql import functions as F

from shelfwatch.plans import warehouse as w
from shelfwatch.streaming import ingest
from tests.landing_fixture import frames


def test_stream_each_file_once_and_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    runs, items = frames(spark)
    landing_dir = f"{root}/landing"
    # land the first two files, run, land a late third, run, then run again with nothing new
    files = sorted({r.file_name for r in items.select("file_name").distinct().collect()})
    items.where(F.col("file_name").isin(files[:2])).write.parquet(f"{landing_dir}/part1.parquet")
    out, ckpt = f"{root}/tables", f"{root}/ckpt"

    def run():
        ingest.run_ingest(spark, ingest.item_stream(spark, landing_dir), lambda s: runs, out, ckpt)

    run()
    first = ingest.ingested(spark, out).count()
    items.where(~F.col("file_name").isin(files[:2])).write.parquet(f"{landing_dir}/part2.parquet")
    run()
    second = ingest.ingested(spark, out).count()
    run()
    assert ingest.ingested(spark, out).count() == second > first
    batch = w.stored(w.classified_items(runs, items)).select("file_name", "position").collect()
    streamed = ingest.ingested(spark, out).select("file_name", "position").collect()
    assert sorted(batch) == sorted(streamed)
    ids = [r.id for r in spark.read.parquet(f"{out}/price_history").collect()]
    assert len(ids) == len(set(ids)) == second
    # the second batch continues the first batch's ids without gaps
    assert sorted(ids) == list(range(1, second + 1))


def test_document_stream_equals_batch_load(spark, tmp_path):
    import json
    runs, items = frames(spark)
    landing_dir = tmp_path / "docs"
    landing_dir.mkdir()
    by_file = {}
    for r in items.dropDuplicates(["file_name", "position"]).collect():
        by_file.setdefault(r.file_name, []).append(r)
    for i, (file_name, run) in enumerate(sorted((r.file_name, r) for r in runs.collect())):
        doc = {"start_time": run.start_time, "end_time": run.end_time, "duration_seconds": run.duration_seconds,
               "all_products": [{"product_id": it.product_id, "success": it.success, "category_id": it.category_id,
                                 "category_name": it.category_name, "error": it.error,
                                 "details": json.loads(it.details) if it.details and it.details.startswith("{")
                                 else it.details}
                                for it in sorted(by_file.get(file_name, []), key=lambda x: x.position)]}
        name = file_name.rsplit("/", 1)[-1]
        (landing_dir / f"{i}_{name}").write_text(json.dumps(doc, indent=2))
    (landing_dir / "broken_parallel_crawl_results_20250309_000000.json").write_text('{"start_time": "2025-03')
    out, ckpt = str(tmp_path / "tables"), str(tmp_path / "ckpt")
    ingest.run_ingest(spark, ingest.document_stream(spark, str(landing_dir)), None, out, ckpt)
    streamed = ingest.ingested(spark, out).collect()
    batch = w.stored(w.classified_items(runs, items)).collect()
    # the stream keys files by their landed path; compare positions per landed file name
    assert sorted((r.file_name.rsplit("_", 4)[-4:], r.position) for r in streamed) == sorted(
        (r.file_name.rsplit("_", 4)[-4:], r.position) for r in batch)


def test_late_runs_and_later_copies_give_one_row(spark, tmp_path):
    """Items that land before their run are stored once it lands, and copies in a later batch are dropped."""
    runs, items = frames(spark)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "tables"), str(tmp_path / "ckpt")

    def run(known):
        ingest.run_ingest(spark, ingest.item_stream(spark, landing), lambda s: known, out, ckpt)
        return ingest.ingested(spark, out).select("file_name", "position").collect()

    items.write.parquet(f"{landing}/part1.parquet")
    assert run(runs.limit(0)) == []
    want = sorted(w.stored(w.classified_items(runs, items)).select("file_name", "position").collect())
    assert sorted(run(runs)) == want
    items.write.parquet(f"{landing}/part2.parquet")
    assert sorted(run(runs)) == want
    ids = sorted(r.id for r in spark.read.parquet(f"{out}/price_history").collect())
    assert ids == list(range(1, len(want) + 1))


def test_item_tables_stored_as_folders_are_taken_in(spark, tmp_path):
    from shelfwatch import queries as q
    from shelfwatch.sources.tables import table_path
    runs, items = frames(spark)
    runs.write.parquet(table_path(str(tmp_path), "crawl_runs"))
    items.repartition(3).write.parquet(table_path(str(tmp_path), "snapshot_items"))
    want = w.stored(w.classified_items(runs, items)).select("file_name", "position").collect()
    assert sorted(q.stream_ingest(spark, str(tmp_path)).select("file_name", "position").collect()) == sorted(want)
