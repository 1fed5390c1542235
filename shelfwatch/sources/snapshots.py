"""Landed snapshot runs and their items.

A crawl run lands one JSON document: an envelope (start and end time,
duration, statistics) and an ``all_products`` array of items.  The loader sees
them as two tables: one row per file (``crawl_runs``) and one row per array
element (``snapshot_items``, with the payload kept as JSON text).
:func:`read_snapshot_documents` produces both from the documents themselves;
warehouses that already shred documents on landing store the tables directly.

A file is readable when its start time parses as a full ISO date-time.
Items re-delivered with the same file and position are copies and count once.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.json_text import parse_strict, is_object
from shelfwatch.functions.timestamps import file_name_time, parse_iso_timestamp
from shelfwatch.operators.load_order import file_rank
from shelfwatch.session import work_dir
from shelfwatch.sources.tables import read_table

ITEM_KEY = ["file_name", "position"]
#: Most keys of repeated items that are sent to every task, about 150 MB there.
MOST_REPEATED = 1_000_000

ITEM_STRUCT = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("success", T.BooleanType()),
    T.StructField("category_id", T.LongType()), T.StructField("category_name", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("details", T.StringType())])

# Explicit document schema.  ``categories[].products`` repeats ``all_products``
# and is left out so it is never parsed; ``details`` is kept as raw JSON text.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("start_time", T.StringType()), T.StructField("end_time", T.StringType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("all_products", T.ArrayType(ITEM_STRUCT)),
    T.StructField("_corrupt_record", T.StringType())])


SNAPSHOT_GLOB = "parallel_crawl_results_*.json"


def _below(path, folder: str) -> Column:
    """A file's name below the landing folder, from its full path."""
    root = urlsplit(folder).path.rstrip("/") + "/"
    return F.substr(path, F.instr(path, root) + len(root))


def _document_files(spark: SparkSession, path: str | list[str], glob: str) -> DataFrame:
    return (spark.read.schema(DOCUMENT_SCHEMA)
            .option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("pathGlobFilter", glob).option("recursiveFileLookup", True)
            .json(path))


def read_snapshot_documents(spark: SparkSession, path: str, glob: str = SNAPSHOT_GLOB):
    """Read landed multi-line JSON documents into ``(crawl_runs, snapshot_items)``.

    Each document is one task (multi-line JSON cannot be split).  A document
    that does not parse yields a run row with NULL times, so it is reported as
    unreadable and skipped by the loaders while the rest continue.
    """
    docs = _document_files(spark, path, glob).withColumn("file_name", F.col("_metadata.file_path"))
    runs = docs.select("file_name", "start_time", "end_time", "duration_seconds")
    items = (docs.select("file_name", F.posexplode("all_products").alias("position", "item"))
             .select("file_name", F.col("position").cast("int"), "item.*"))
    return runs, items


def choose_snapshot_files(spark: SparkSession, folder: str, files: str | list[str] = "all", glob: str = SNAPSHOT_GLOB) -> list[str]:
    """Paths to read for ``files``: ``"all"``, ``"latest"`` in load order, or names below ``folder``.

    A named file that isn't there is an error.
    """
    if files == "all":
        return [folder]
    listed = list_snapshot_files(spark, folder, glob).select(_below(F.col("file_name"), folder).alias("name"), "load_rank")
    if files == "latest":
        chosen = [r.name for r in listed.orderBy(F.desc("load_rank")).limit(1).collect()]
    else:
        found = {r.name for r in listed.where(F.col("name").isin(list(files))).collect()}
        missing = sorted(set(files) - found)
        if missing:
            raise FileNotFoundError(f"no landed snapshot document: {', '.join(missing)}")
        chosen = sorted(found)
    return [f"{folder.rstrip('/')}/{name}" for name in chosen]


def shred_documents(spark: SparkSession, folder: str, files: str | list[str] = "all", glob: str = SNAPSHOT_GLOB):
    """Shred the chosen documents into ``(crawl_runs, snapshot_items)``, parsing each once.

    Files are named by their path below ``folder``.  The rows are written to the
    work folder, so later steps don't read the documents again.
    """
    shredded = work_dir(spark, "shredded_documents")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    paths = choose_snapshot_files(spark, folder, files, glob)
    docs = _document_files(spark, paths, glob) if paths else spark.createDataFrame([], DOCUMENT_SCHEMA).withColumn("_metadata", F.struct(F.lit("").alias("file_path")))
    rows = docs.select(_below(path, folder).alias("file_name"), "start_time", "end_time", "duration_seconds",
                       F.posexplode_outer("all_products").alias("position", "item"))
    rows = rows.select("file_name", "start_time", "end_time", "duration_seconds", F.col("position").cast("int"), "item.*")
    rows.write.parquet(shredded)
    rows = spark.read.schema(rows.schema).parquet(shredded)
    return (rows.select("file_name", "start_time", "end_time", "duration_seconds").distinct(),
            rows.where("position is not null").drop("start_time", "end_time", "duration_seconds"))


def list_snapshot_files(spark: SparkSession, path: str, glob: str = SNAPSHOT_GLOB) -> DataFrame:
    """Landed snapshot files below ``path`` in load order, without reading them.

    The ``binaryFile`` source lists files with their size and modification
    time; the content column is never selected, so no file is opened.  The
    load time is the save time in the name, else the modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path)
             .select(F.col("path").alias("file_name"), "length", "modificationTime"))
    named = files.withColumn("file_time", F.coalesce(file_name_time(F.col("file_name")),
                                                     F.col("modificationTime").cast("timestamp_ntz")))
    return file_rank(named)


def parsed_runs(crawl_runs: DataFrame) -> DataFrame:
    """One row per file with parsed times, the time in its name and readability."""
    return (crawl_runs
            .withColumn("start_ts", parse_iso_timestamp(F.col("start_time")))
            .withColumn("end_ts", parse_iso_timestamp(F.col("end_time")))
            .withColumn("file_time", file_name_time(F.col("file_name")))
            .withColumn("readable", F.col("start_ts").isNotNull()))


def readable_runs(crawl_runs: DataFrame) -> DataFrame:
    """Readable files with their ``load_rank`` among readable files."""
    runs = parsed_runs(crawl_runs).where(F.col("readable"))
    return file_rank(runs.select("file_name", "start_ts", "end_ts", "duration_seconds", "file_time"))


def distinct_items(snapshot_items: DataFrame) -> DataFrame:
    """Item rows with copies (same file and position) counted once.

    Repeated keys are found on the key columns alone.  While they are few, they
    go to every task, and only their rows are shuffled: payloads of all other
    items stay where they are read.
    """
    spark = snapshot_items.sparkSession
    path = work_dir(spark, "repeated_items")
    keys = snapshot_items.groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*ITEM_KEY)
    keys.write.parquet(path)
    repeated = spark.read.schema(keys.schema).parquet(path)
    n = repeated.count()
    if n == 0:
        return snapshot_items
    if n > MOST_REPEATED:
        return snapshot_items.dropDuplicates(ITEM_KEY)
    once = snapshot_items.join(F.broadcast(repeated), ITEM_KEY, "left_anti")
    return once.unionByName(snapshot_items.join(F.broadcast(repeated), ITEM_KEY, "left_semi").dropDuplicates(ITEM_KEY))


def landed_items(crawl_runs: DataFrame, snapshot_items: DataFrame, distinct: bool = True) -> DataFrame:
    """Items of readable files, stamped with the run start and the file's load rank."""
    runs = readable_runs(crawl_runs).select(
        "file_name", F.col("start_ts").alias("crawl_timestamp"), "load_rank", "file_time")
    items = distinct_items(snapshot_items) if distinct else snapshot_items
    return items.join(runs, "file_name")


def details_variant(col: str = "details") -> Column:
    return parse_strict(F.col(col))


def observations(crawl_runs: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    """Successful items of readable files with the parsed payload ``v`` and
    ``product_id`` taken from the payload's own ``id``."""
    items = landed_items(crawl_runs, snapshot_items).where(F.col("success") == F.lit(True))
    v = details_variant()
    return (items.withColumn("v", v)
            .withColumn("outer_id", F.col("product_id"))
            .withColumn("product_id", F.when(is_object(F.col("v")), F.try_variant_get("v", "$.id", "bigint"))))


def landed_tables(spark: SparkSession, base: str):
    """``(crawl_runs, snapshot_items)`` stored below ``base``."""
    return read_table(spark, base, "crawl_runs"), read_table(spark, base, "snapshot_items")
