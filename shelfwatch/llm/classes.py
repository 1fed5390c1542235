"""Connected classes of linked items, and tables that hold intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import work_dir

#: Most ids sent to every task to filter by; about 80 MB there.
MAX_SENT = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage.

    The rows survive the loss of any executor.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest) of each document; ``rest`` holds its other columns, so their names can't clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True), *others).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Packed documents with their own ``columns`` in order."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns])


def having(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``ids``, a table of that one column without repeats.

    Up to ``MAX_SENT`` ids go to every task, so the rows, wide as they may be,
    are filtered where they are read; more ids are joined by a shuffle.
    """
    ids = stored(ids, "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= MAX_SENT else ids, key, "left_semi")


def connected(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(node, root) of every item in ``links`` (a, b); the root is the smallest item of its class.

    Each round an item and its root both take the smallest root among the
    item's neighbours, and then that root's own root, so far ends of a class
    meet in few rounds.  ``known`` are the roots found for a part of the links.
    """
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
    if known is not None:
        roots = (roots.join(known.withColumnRenamed("root", "had"), "node", "left")
                 .select("node", F.least("root", "had").alias("root")))
    roots = stored(roots, "roots")
    while True:
        root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
        near = (both.join(root_of("a"), "a").join(root_of("b"), "b")
                .select(F.explode(F.array("a", "root_a")).alias("node"), "root_b").groupBy("node").agg(F.min("root_b").alias("near")))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("up"), F.col("root").alias("was"))
        jump = lower.join(roots.select(F.col("node").alias("up"), F.col("root").alias("top")), "up")
        found = stored(jump.select("node", F.least("up", "top").alias("root"), "was"), "roots")
        roots = found.select("node", "root")
        if found.where(F.col("root") != F.col("was")).isEmpty():
            return roots
