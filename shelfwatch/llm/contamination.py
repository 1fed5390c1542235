"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Texts are compared as words: runs of ASCII letters, digits and any non-ASCII
characters, with A-Z in lower case.  A document word is *hit* when it lies in a
run of ``WINDOW`` consecutive words that some benchmark item also holds; an
item shorter than that must occur whole.

The automaton does not hold every window.  It holds each item cut into blocks
of ``BLOCK`` words: any 13 consecutive words cover one whole block of 7, so
each shared run meets at least one block, and from there the run is extended
word by word in both directions.  That keeps the automaton about as large as
the benchmark's text instead of thirteen times that.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.classes import packed, unpacked
from shelfwatch.llm.words import word_spans, words_of

WINDOW = 13
BLOCK = 7
#: Benchmark words scanned for at once; larger benchmarks are scanned in several passes.
MAX_WORDS = 500_000

RUNS = T.ArrayType(T.StructType([T.StructField("item", T.StringType())]
                               + [T.StructField(n, T.IntegerType()) for n in ("first", "last", "start", "end")]))


class Finder:
    """Finds the runs of words that a text shares with benchmark items."""

    def __init__(self, items: tuple[tuple[str | None, tuple[bytes, ...]], ...]):
        self.items = items
        blocks = defaultdict(list)
        for n, (_, words) in enumerate(items):
            size = BLOCK if len(words) >= WINDOW else len(words)
            for at in range(0, len(words) - size + 1, size):
                blocks[words[at:at + size]].append((n, at))
        self.automaton = ahocorasick.Automaton()
        for words, places in blocks.items():
            key = " " + b" ".join(words).decode("latin-1") + " "
            self.automaton.add_word(key, (len(key), places))
        if blocks:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes]) -> list[tuple[str | None, int, int]]:
        """(item id, first word, last word) of each shared run, whole and once."""
        if not words or not len(self.automaton):
            return []
        text = " " + b" ".join(words).decode("latin-1") + " "
        found, word, at, reached = [], 0, 0, {}
        for end, (length, places) in self.automaton.iter(text):
            start = end - length + 1
            if start < at:
                word, at = word - text.count(" ", start, at), start
            else:
                word, at = word + text.count(" ", at, start), start
            for n, offset in places:
                if reached.get((n, word - offset), -1) >= word:
                    continue
                item_id, item = self.items[n]
                a, b = word, offset
                while a and b and words[a - 1] == item[b - 1]:
                    a, b = a - 1, b - 1
                c, d = word, offset
                while c < len(words) and d < len(item) and words[c] == item[d]:
                    c, d = c + 1, d + 1
                reached[n, word - offset] = c - 1
                if c - a >= min(WINDOW, len(item)):
                    found.append((item_id, a, c - 1))
        return found


@lru_cache(maxsize=1)
def _finder(items) -> Finder:
    return Finder(items)


def _blocks(items: DataFrame, max_words: int) -> Iterator[tuple]:
    """The items as tuples of (id, words), with about ``max_words`` words in each."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = tuple(words_of(text))
        if words:
            block.append((item_id, words))
            size += len(words)
        if size >= max_words:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def _scan(spark, items):
    known = spark.sparkContext.broadcast(items)

    @F.pandas_udf(RUNS)
    def scan(texts: pd.Series) -> pd.Series:
        finder, out = _finder(known.value), []
        for text in texts:
            runs = finder.runs(words_of(text))
            if runs:
                spans = word_spans(text)
                runs = [(i, a, b, spans[a][0], spans[b][1]) for i, a, b in runs]
            out.append([dict(zip(("item", "first", "last", "start", "end"), r)) for r in runs])
        return pd.Series(out, dtype=object)

    return scan


@F.pandas_udf(T.LongType())
def count_words(texts: pd.Series) -> pd.Series:
    return pd.Series([len(words_of(t)) for t in texts], dtype="int64")


@F.pandas_udf(T.StructType().add("n_hit", "long").add("n_items", "long").add("items_sha256", "string"))
def _measure(runs: pd.Series) -> pd.DataFrame:
    out, none = [], (0, 0, hashlib.sha256(b"").hexdigest())
    for found in runs:
        if found is None or not len(found):
            out.append(none)
            continue
        hit, reached = 0, -1
        for first, last in sorted((r["first"], r["last"]) for r in found):
            hit += max(0, last - max(first - 1, reached))
            reached = max(reached, last)
        ids = sorted({r["item"] for r in found if r["item"] is not None})
        out.append((hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest()))
    return pd.DataFrame(out, columns=["n_hit", "n_items", "items_sha256"])


def shared_runs(docs: DataFrame, items: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with a column ``_runs``: every run of words shared with an item.

    ``first`` and ``last`` count words, ``start`` and ``end`` are code points of
    the original text (end exclusive).  A benchmark of more than ``max_words``
    words is scanned for in several passes, each written before the next, so
    neither the driver nor a task holds more than one pass's automaton.
    """
    found = None
    for items_block in _blocks(items, max_words):
        runs = _scan(docs.sparkSession, items_block)("text")
        if found is not None:
            docs = docs.withColumn("_runs", found).checkpoint()
            runs = F.concat("_runs", runs)
        found = runs
    return docs.withColumn("_runs", found if found is not None else F.array().cast(RUNS))


def _measured(docs: DataFrame, items: DataFrame, max_words: int) -> DataFrame:
    found = shared_runs(docs, items, max_words)
    found = found.withColumn("_words", count_words("text")).withColumn("_found", _measure("_runs"))
    hit = F.col("_found.n_hit")
    return found.withColumn("_contaminated", (hit > 0) & (20 * hit >= F.col("_words")))


def find_contamination(docs: DataFrame, items: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """One row for each document: how much of it stands in the benchmark.

    A document is contaminated when hit words make up a twentieth of it or
    more.  Null and empty texts have no words and are clean.  Items without
    words match nothing; items with a null id count as hits but are not listed;
    repeated ids are listed once.  Repeated documents give repeated rows, and
    other columns of ``docs`` are left out, so their names can't clash.
    """
    found = _measured(docs.select("doc_id", "text"), items, max_words)
    return found.select("doc_id", F.col("_words").alias("n_words"), "_found.n_hit", "_found.n_items",
                        "_found.items_sha256", F.col("_contaminated").alias("contaminated"),
                        F.transform("_runs", lambda r: F.struct(r.item.alias("item_id"), r.start, r.end)).alias("spans"))


def drop_contaminated(docs: DataFrame, items: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their own columns.

    Null and empty texts are clean; repeated rows are judged alike and all stay or all go.
    """
    return unpacked(_measured(packed(docs), items, max_words).where(~F.col("_contaminated")), docs.columns)
