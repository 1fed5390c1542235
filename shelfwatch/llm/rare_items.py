"""Pairs of sets that may overlap almost wholly, found by their rarest items.

If two sets lack only a few of each other's items, then among any few more of
the first items of both, taken in one common order, there is a shared one.  In
order of rarity these shared items are held by few sets, so even sets that have
most of their items in common meet only where they may be alike, and none that are alike
miss each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.classes import stored

#: Sets under one item that a task pairs with all others there.
BLOCK = 1000
#: Items are counted by bins, so that the counts stay small enough for every task.
BINS = 1 << 16
#: Bins for items of whole texts, which are many more; 8 MB in every task.
FINE_BINS = 1 << 20


def bin_counts(items: DataFrame, bins: int = BINS) -> np.ndarray:
    """How many of the rows (item) fall into each of the ``bins``, by the remainder.

    An order by these counts puts rare items first, but for the few in a bin with a common one.
    """
    found = items.groupBy(F.pmod("item", F.lit(bins)).cast("int").alias("bin")).agg(F.count("*").alias("n")).where("bin is not null").toArrow()
    counts = np.zeros(bins, np.int64)
    counts[found["bin"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(items: np.ndarray, n: int, counts: np.ndarray) -> np.ndarray:
    """The first ``n`` items by how full their bins are, in an order that is the same for every set."""
    return items[np.lexsort((items, counts[items % len(counts)]))[:n]]


def sharing_rare_items(sets: DataFrame) -> DataFrame:
    """Pairs (one, other) of the structs ``of`` in rows (of, class, size, items, lead, lead_longer), repeats included.

    ``items`` holds no item twice.  A set's first ``lead`` items by rarity are
    compared with the first ``lead_longer`` of sets at least as large, which come as ``other``.
    Only sets of different classes meet, so an item that one class has to itself costs nothing.
    """
    sets = stored(sets, "sets")
    counts = bin_counts(sets.select(F.explode("items").alias("item")), FINE_BINS)
    first_of = F.pandas_udf(lambda items, n: pd.Series([rarest(x, k, counts) for x, k in zip(items, n)], dtype=object), "array<bigint>")
    first = sets.select("of", "class", "size", "lead", F.posexplode(first_of("items", F.greatest("lead", "lead_longer"))).alias("at", "item"))
    first = stored(first, "rarest")
    held = (first.groupBy("item").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
            .where("low < high").select("item", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    first = stored(first.join(held, "item"), "shared")
    block = F.pmod(F.xxhash64("of"), "blocks").cast("int")
    one = first.where("at < lead").select("item", block.alias("block"), F.col("of").alias("one"), F.col("class").alias("class_one"), F.col("size").alias("smaller"))
    other = first.select("item", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("of").alias("other"), "class", "size")
    return one.join(other, ["item", "block"]).where("smaller <= size and class_one != class").select("one", "other")
