"""Exactly-once ingestion of landed snapshot items as a file stream.

The stream's source is the folder where landed item files arrive.  Spark's
file source records every file it has taken in the checkpoint, so each file
is processed once, across stops and restarts.  Each micro-batch is written by
``foreachBatch`` into a folder named after its batch id with overwrite
semantics: if a batch is replayed after a failure, it rewrites the same
folder instead of adding rows twice.

Every batch notes the keys of the items it took in, so a copy that lands in a
later batch is dropped.  Items that land before their run envelope wait in a
pending table and are taken in by the first batch, or the end of the first
call of ``run_ingest``, that finds the envelope; items of a run that can't be
read are taken in and skipped, as in a batch load.

There is no watermark: a late file (one whose run started before runs already
stored) simply adds its rows, and nothing is aggregated across batches.  Run
envelopes (start times) are read fresh for every batch, so a run that lands
with its items is visible to the batch that takes them in.

Output tables below ``out_root``: ``observations`` (the stream's result),
``price_history``, ``sales_history``, ``rating_history`` and
``product_details``, each with a ``batch_id`` partition.  History ids continue
the largest id of earlier batches in load order; a small ledger keeps each
batch's largest ids so no batch rescans the histories.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.plans import warehouse
from shelfwatch.sources.snapshots import DOCUMENT_SCHEMA, distinct_items, landed_items
from shelfwatch.sources.tables import SNAPSHOT_ITEMS

OBSERVATION_COLUMNS = ["file_name", "position", "product_id", "crawl_timestamp", "price", "all_time_quantity_sold",
                       "review_count"]


def item_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed item rows from Parquet files arriving in ``folder``."""
    reader = (spark.readStream.schema(SNAPSHOT_ITEMS)
              .option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def document_stream(spark: SparkSession, folder: str, file_glob: str = "*.json",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed items read from whole snapshot documents arriving in
    ``folder``; each row carries its document's run envelope, so a batch
    needs no separate run table.  A document that does not parse yields no
    start time and its items are skipped as unreadable."""
    reader = (spark.readStream.schema(DOCUMENT_SCHEMA).option("multiLine", True)
              .option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.json(folder).withColumn("file_name", F.col("_metadata.file_path"))
    return (docs.select("file_name", "start_time", "end_time", "duration_seconds",
                        F.posexplode_outer("all_products").alias("position", "item"))
            .select("file_name", F.col("position").cast("int"), "item.*", "start_time", "end_time",
                    "duration_seconds"))


def runs_in_batch(batch: DataFrame) -> DataFrame:
    """Run envelopes carried by a document-stream batch."""
    return batch.select("file_name", "start_time", "end_time", "duration_seconds").distinct()


def _max_ids_before(spark: SparkSession, out_root: str, batch_id: int) -> dict:
    """Largest history ids written by earlier batches, from the id ledger.

    Every batch records its largest id per table in a one-row-per-table
    ledger, so a batch reads a few rows instead of scanning the growing
    histories.  A replayed batch ignores its own earlier entry.
    """
    try:
        ledger = spark.read.parquet(f"{out_root}/_id_ledger").where(F.col("batch_id") != batch_id)
        found = {r["table"]: r["max_id"] for r in
                 ledger.groupBy("table").agg(F.max("max_id").alias("max_id")).collect()}
    except AnalysisException:  # batches processed without run_ingest: no ledger yet
        found = {}
    return {t: int(found.get(t) or 0) for t in warehouse.HISTORY_PROJECTIONS}


KEY = ["file_name", "position"]
#: Most landed files whose names are sent along to read only their keys.
MOST_FILES = 10_000


def _others(spark: SparkSession, out_root: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """Rows that other batches wrote to a bookkeeping table; a replayed batch ignores its own."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out_root}/{name}").where(F.col("batch_id") != batch_id).drop("batch_id")


def _waiting(spark: SparkSession, out_root: str, batch_id: int) -> DataFrame:
    """Items of other batches that had no run envelope and haven't been taken in since."""
    pending = _others(spark, out_root, "_pending", batch_id, _ddl(SNAPSHOT_ITEMS))
    return pending.join(_others(spark, out_root, "_taken", batch_id, "file_name string, position int"), KEY, "left_anti")


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _taken_of(spark: SparkSession, out_root: str, batch_id: int, items: DataFrame) -> DataFrame:
    """Keys that other batches took in, of the files that ``items`` come from.

    The table is partitioned by file, so only these files' keys are read.
    """
    taken = _others(spark, out_root, "_taken", batch_id, "file_name string, position int")
    files = [r[0] for r in items.select("file_name").distinct().limit(MOST_FILES + 1).collect()]
    return taken.where(F.col("file_name").isin(files)) if len(files) <= MOST_FILES else taken


def _ready_items(batch: DataFrame, batch_id: int, runs: DataFrame, out_root: str) -> DataFrame:
    """The new and waiting items whose run has landed, each once over all batches; the others go on waiting."""
    spark = batch.sparkSession
    known = runs.select("file_name").distinct()
    batch.join(known, "file_name", "left_anti").write.mode("overwrite").parquet(f"{out_root}/_pending/batch_id={batch_id}")
    pending = _others(spark, out_root, "_pending", batch_id, _ddl(SNAPSHOT_ITEMS))
    ready = batch.unionByName(pending).join(known, "file_name", "left_semi")
    ready = distinct_items(ready.join(_taken_of(spark, out_root, batch_id, ready), KEY, "left_anti"))
    path = f"{out_root}/_staging_ready/batch_id={batch_id}"
    ready.write.mode("overwrite").parquet(path)
    ready = spark.read.schema(ready.schema).parquet(path)
    ready.select(*KEY).write.mode("overwrite").partitionBy("file_name").parquet(f"{out_root}/_taken/batch_id={batch_id}")
    return ready


def _take_waiting(spark: SparkSession, runs_loader, out_root: str) -> None:
    """Take in waiting items whose run has landed since, under a batch id below those of all earlier such calls.

    The id follows from the ledger, which a batch writes last, so a call that
    failed half-way is repeated under its own id.
    """
    ready = _waiting(spark, out_root, 0x7FFFFFFF).join(runs_loader(spark).select("file_name").distinct(), "file_name", "left_semi")
    if not ready.isEmpty():
        lowest = spark.read.parquet(f"{out_root}/_id_ledger").agg(F.min("batch_id")).first()[0]
        process_batch(spark.createDataFrame([], SNAPSHOT_ITEMS), min(lowest if lowest is not None else -1, -1) - 1, runs_loader, out_root)


def process_batch(batch: DataFrame, batch_id: int, runs_loader, out_root: str) -> None:
    """Classify one micro-batch and write its rows under ``batch_id``."""
    spark = batch.sparkSession
    runs = runs_in_batch(batch) if runs_loader is None else runs_loader(spark)
    batch = _ready_items(batch.select(*SNAPSHOT_ITEMS.fieldNames()).where(F.col("position").isNotNull()), batch_id, runs, out_root)
    classified = warehouse.with_payload_fields(warehouse.classify(landed_items(runs, batch, distinct=False)),
                                               warehouse.LOADER_FIELDS).drop("v", "details")
    path = f"{out_root}/_staging/batch_id={batch_id}"
    warehouse.stored(classified).write.mode("overwrite").parquet(path)
    st = spark.read.parquet(path)
    keys = warehouse.with_load_sequence(st.select("file_name", "position", "load_rank")).select(
        "file_name", "position", "seq")
    st = st.join(keys, ["file_name", "position"])
    obs = st.select("file_name", "position", F.col("pid").alias("product_id"), "crawl_timestamp",
                    F.col("f_price").alias("price"), F.col("f_lifetime_raw").alias("all_time_quantity_sold"),
                    F.col("f_review_count").alias("review_count"))
    outputs = {"observations": obs}
    maxima = _max_ids_before(spark, out_root, batch_id)
    for table in warehouse.HISTORY_PROJECTIONS:
        max_df = spark.createDataFrame([(maxima[table],)], "_max long")
        outputs[table] = warehouse.history_rows(st, max_df, table)
    # independent outputs of the batch: written as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(df.write.mode("overwrite").parquet, f"{out_root}/{name}/batch_id={batch_id}")
                   for name, df in outputs.items()]
        for f in futures:
            f.result()
    stored_count = st.count()
    rows = [(t, maxima[t] + stored_count) for t in warehouse.HISTORY_PROJECTIONS]
    (spark.createDataFrame(rows, "table string, max_id long")
     .write.mode("overwrite").parquet(f"{out_root}/_id_ledger/batch_id={batch_id}"))


def run_ingest(spark: SparkSession, items: DataFrame, runs_loader, out_root: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Take in every file not yet processed, then stop (``availableNow``).

    ``runs_loader(spark)`` returns the run table for item-file streams; pass
    ``None`` for a :func:`document_stream`, whose batches carry their runs.
    """
    # an empty ledger entry, so the first batch finds a ledger to read
    for name, schema in (("_id_ledger", "table string, max_id long"), ("_taken", "file_name string, position int"),
                         ("_pending", SNAPSHOT_ITEMS)):
        seed = spark.createDataFrame([], schema).write.mode("overwrite")
        (seed.partitionBy("file_name") if name == "_taken" else seed).parquet(f"{out_root}/{name}/batch_id=-1")
    query = (items.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, runs_loader, out_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    if runs_loader is not None:
        _take_waiting(spark, runs_loader, out_root)


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """All observations taken in so far."""
    return spark.read.parquet(f"{out_root}/observations").select(*OBSERVATION_COLUMNS)
