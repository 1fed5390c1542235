"""Bounded samples of labelled documents for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id) -> F.Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int,
                    max_chars: int = 20_000) -> list[tuple[str, int]]:
    """At most ``max_docs`` (text, label) pairs outside the held-out fold.

    The pairs are the first by a hash of the id, so they spread evenly over
    the labels.  Texts over ``max_chars`` are not learnt from; both bounds keep
    what reaches the driver below ``max_docs * max_chars`` characters.  Labels
    that are null, or whose document or text is missing, are left out; repeated
    ids count once for each matching pair of rows, up to the same bound.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = (known.where(F.col("_id").isNotNull() & F.col("_label").isNotNull() & ~held_out(F.col("_id")))
              .orderBy(F.xxhash64("_id"), "_label").limit(max_docs))
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    texts = texts.where(F.col("_text").isNotNull() & (F.length("_text") <= max_chars))
    # The chosen ids are at most max_docs narrow rows, so sending them to every task is safe.
    rows = (texts.join(F.broadcast(chosen), "_id")
            .orderBy(F.xxhash64("_id"), "_label", "_text").limit(max_docs).select("_text", "_label").collect())
    return [(r[0], r[1]) for r in rows]
