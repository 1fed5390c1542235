"""Near copies by order MinHash, verified by banded alignment.

A text is its sequence of five-word shingles.  One sketch hashes every shingle
together with its occurrence number, takes the few smallest, and keeps them in
text order; two texts share a sketch the more likely, the fewer edits turn one
into the other.  Texts that share a sketch are candidates.

Where few texts share a sketch, all of them meet.  Where many do, they all meet
the most typical one, the one whose sketches are shared most, and are then split
by two, four, eight and sixteen sketches in a row until few are left together.
That brings most copies together in few comparisons.  What is left of a crowd,
texts that are in different classes so far, is then compared wherever two of
them share one of their rarest shingles, as all texts above the threshold do, so
no class stays in parts.  A link counts when the longest common subsequence of
shingles, aligned within the band that the threshold allows, makes up 0.8 of
both texts together.
"""

from collections import defaultdict
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.classes import connected, having, stored
from shelfwatch.llm.rare_items import sharing_rare_items
from shelfwatch.llm.words import words_of

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches for each text, and shingles in each: texts at the threshold share a sketch with
#: chance 0.8 ** 3, so sixteen sketches miss one pair in about a hundred thousand.
SKETCHES, PICKED = 16, 3
#: Numbers hashed at once; a very long text takes its sketches in turn.
CELLS = 1 << 20
#: Texts that share their sketches and still all meet one another.
FEW = 24
#: Numbers of 64 bits that tell most texts apart before they are aligned.
PARITIES = 8

_ODD = np.random.default_rng(11).integers(1, 2 ** 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_codes(words: list[bytes]) -> np.ndarray:
    """Two bytes for each word; five in a row tell shingles apart."""
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.uint16)


def shingles(codes: np.ndarray) -> np.ndarray:
    """A number for each run of five words; a shorter text is one shingle, an empty one has none."""
    n, size = len(codes), min(SHINGLE, len(codes))
    out = np.zeros(max(0, n - size + 1) if n else 0, np.uint64)
    for k in range(size):
        out = (out + codes[k:k + len(out)].astype(np.uint64) + np.uint64(1)) * _MIX
        out ^= out >> np.uint64(29)
    return out


def numbered(found: np.ndarray) -> np.ndarray:
    """The shingles, each mixed with its occurrence number, so that none repeats."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    starts = np.r_[True, ranked[1:] != ranked[:-1]]
    places = np.arange(len(found))
    labelled = np.empty_like(found)
    labelled[order] = ranked + (places - np.maximum.accumulate(np.where(starts, places, 0))).astype(np.uint64) * _MIX
    return labelled


def sketches(found: np.ndarray) -> list[int]:
    """The order MinHash sketches of a sequence of shingles."""
    if not len(found):
        return []
    labelled = numbered(found)
    size, group = min(PICKED, len(found)), max(1, CELLS // len(found))
    out = []
    for first in range(0, SKETCHES, group):
        odd = _ODD[first:first + group, None]
        mixed = labelled * odd
        mixed ^= mixed >> np.uint64(32)
        mixed *= odd
        picked = labelled[np.sort(np.argpartition(mixed, size - 1, axis=1)[:, :size], axis=1)]
        key = odd[:, 0].copy()
        for n in range(size):
            key = (key ^ picked[:, n]) * _MIX
            key ^= key >> np.uint64(31)
        out += key.view(np.int64).tolist()
    return out


def common_length(a: list, b: list, band: int) -> int:
    """Longest common subsequence over alignments that stray at most ``band`` from the diagonal.

    One bit of ``row`` stands for each item of ``a`` inside the band; an item of
    ``b`` updates all of them at once.
    """
    places = defaultdict(list)
    for n, x in enumerate(a):
        places[x].append(n)
    width = 2 * band + 1
    full = (1 << width) - 1
    row, low, done = full, 0, 0
    for n, x in enumerate(b):
        if n - band > low:
            done += 1 - (row & 1)
            row = (row >> 1) | (1 << (width - 1))
            low += 1
        hits = 0
        for at in places.get(x, ()):
            if low <= at < low + width:
                hits |= 1 << (at - low)
        if hits:
            used = row & hits
            row = ((row + used) | (row - used)) & full
    return done + width - row.bit_count()


def least_common(total, least: float = SIMILARITY):
    """Shingles that two texts with ``total`` shingles together must have in common."""
    return np.ceil(least / (1 + least) * total - 1e-9).astype(int)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Common shingles in order over all shingles of both; 0 where that is below ``least``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    total, short = len(a) + len(b), min(len(a), len(b))
    needed = int(least_common(total, least))
    if short < needed:
        return 0.0
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - (short - head):][::-1] != b[len(b) - (short - head):][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    common = head + tail
    rest_a, rest_b = a[head:len(a) - tail], b[head:len(b) - tail]
    if len(rest_a) and len(rest_b):
        common += common_length(rest_a.tolist(), rest_b.tolist(), min(total - 2 * needed, max(len(rest_a), len(rest_b))))
    return common / (total - common) if common >= needed else 0.0


_SKETCHED = T.StructType([T.StructField("text_id", T.BinaryType()), T.StructField("codes", T.BinaryType()),
                          T.StructField("sketches", T.ArrayType(T.LongType()))])


@F.pandas_udf(_SKETCHED)
def _sketch(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        words = words_of(text)
        codes = word_codes(words)
        out.append((blake2b(b" ".join(words), digest_size=16).digest(), codes.tobytes(), sketches(shingles(codes))))
    return pd.DataFrame(out, columns=_SKETCHED.names)


def parities(items: np.ndarray) -> np.ndarray:
    """Whether an odd number of the items falls into each of ``64 * PARITIES`` bins, as bits.

    An item that only one of two sets has changes one bit, so two sets differ in at least as many items as bits.
    """
    odd = np.bincount((items % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@F.pandas_udf(T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("items", "parities")]))
def _numbered(codes: pd.Series) -> pd.DataFrame:
    found = [numbered(shingles(np.frombuffer(data, np.uint16))) for data in codes]
    return pd.DataFrame({"items": [x.view(np.int64) for x in found], "parities": [parities(x) for x in found]})


@F.pandas_udf(T.DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    read = lambda data: shingles(np.frombuffer(data, np.uint16))
    return pd.Series([similarity(read(a), read(b)) for a, b in zip(left, right)], dtype="float64")


def _shared(members: DataFrame) -> DataFrame:
    """The rows (key, ...) whose key others have too, with their number ``n``."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return stored(members.join(sizes, "key"), "members")


def _members(texts: DataFrame) -> DataFrame:
    """(key, text_id, first, n): the shared sketches of texts (text_id, sketches); ``first`` numbers a text's sketches."""
    return _shared(texts.select("text_id", F.posexplode("sketches").alias("first", "key")))


def _candidates(texts: DataFrame, exact: bool, members: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) to compare first, from texts (text_id, sketches); with ``exact`` all that share a sketch."""
    def all_meet(members: DataFrame) -> DataFrame:
        side = lambda name: members.select("key", F.col("text_id").alias(name))
        return side("a").join(side("b"), "key").where("a < b").select("a", "b")

    members = members or _members(texts)
    if exact:
        return all_meet(members).distinct()
    # Few texts are in crowds, so only these carry all their sketches along.
    typical = members.groupBy("text_id").agg(F.sum("n").alias("typical"))
    crowded = having(texts, members.where(F.col("n") > FEW).select("text_id").distinct(), "text_id")
    known = stored(crowded.join(typical, "text_id"), "crowded")
    pairs, in_a_row = [all_meet(members.where(F.col("n") <= FEW))], 1
    crowd = members.where(F.col("n") > FEW).select("key", "text_id", "first").join(known, "text_id")
    while not crowd.isEmpty():
        leaders = crowd.groupBy("key").agg(F.max(F.struct("typical", "text_id"))["text_id"].alias("leader"))
        pairs.append(crowd.join(leaders, "key").where("text_id <> leader")
                     .select(F.least("text_id", "leader").alias("a"), F.greatest("text_id", "leader").alias("b")))
        if in_a_row == SKETCHES:
            break
        in_a_row *= 2
        row = F.slice(F.concat("sketches", "sketches"), F.col("first") + 1, in_a_row)
        members = _shared(crowd.select("text_id", "first", "sketches", "typical", F.xxhash64("first", row).alias("key")))
        pairs.append(all_meet(members.where(F.col("n") <= FEW)))
        crowd = members.where(F.col("n") > FEW).drop("n")
    return reduce(DataFrame.unionByName, pairs).distinct()


def _between_classes(members: DataFrame, links: DataFrame, sketched: DataFrame) -> DataFrame | None:
    """Pairs (a, b) of crowded texts that may match though ``links`` leave them in different classes; none if no crowd has two.

    Two texts that match have four fifths of the larger one's shingles in
    common, and eight ninths of the smaller one's.
    """
    crowds = members.where(F.col("n") > FEW).select("key", "text_id")
    if crowds.isEmpty():
        return None
    classed = crowds.join(connected(links).withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("class", F.coalesce("root", "text_id"))
    mixed = classed.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b").select("key")
    apart = stored(classed.join(mixed, "key").select("text_id", "class").distinct(), "apart")
    if apart.isEmpty():
        return None
    codes = having(sketched.select("text_id", "codes"), apart.select("text_id"), "text_id").groupBy("text_id").agg(F.any_value("codes").alias("codes"))
    sets = codes.select("text_id", _numbered("codes").alias("set")).select("text_id", "set.*").join(apart, "text_id").withColumn("size", F.size("items"))
    lead = lambda share: (F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1).cast("int")
    pairs = sharing_rare_items(sets.select(F.struct("text_id", "size", "parities").alias("of"), "class", "size", "items",
                                           lead(2 * SIMILARITY / (1 + SIMILARITY)).alias("lead"), lead(SIMILARITY).alias("lead_longer")))
    total = F.col("one.size") + F.col("other.size")
    differ = reduce(Column.__add__, [F.bit_count(F.col("one.parities")[n].bitwiseXOR(F.col("other.parities")[n])) for n in range(PARITIES)])
    near = differ <= total * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9
    return (pairs.where(near)
            .select(F.least("one.text_id", "other.text_id").alias("a"), F.greatest("one.text_id", "other.text_id").alias("b")).distinct())


def _links(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs that alignment confirms; only texts in some pair are fetched."""
    pairs = stored(pairs, "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    codes = (having(sketched.select("text_id", "codes"), asked, "text_id")
             .groupBy("text_id").agg(F.any_value("codes").alias("codes")))
    both = (pairs.join(codes.select(F.col("text_id").alias("a"), F.col("codes").alias("left")), "a")
            .join(codes.select(F.col("text_id").alias("b"), F.col("codes").alias("right")), "b"))
    return both.where(_similarity("left", "right") >= SIMILARITY).select("a", "b")


def _sketched_and_linked(docs: DataFrame, exact: bool) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_hash, text_id, codes, sketches) of each document, and the links (a, b) between text ids."""
    sketched = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketch("text").alias("_s"))
                      .select("doc_id", "text_hash", "_s.*"), "sketched")
    texts = sketched.groupBy("text_id").agg(F.any_value("sketches").alias("sketches"))
    members = _members(texts)
    links = stored(_links(_candidates(texts, exact, members), sketched), "links")
    rest = None if exact else _between_classes(members, links, sketched)
    return sketched, links if rest is None else links.unionByName(stored(_links(rest, sketched), "links"))


def _grouped(docs: DataFrame, exact: bool = False) -> DataFrame:
    """(doc_id, text_hash, text_id, class) of each document; ``class`` is a text id."""
    sketched, links = _sketched_and_linked(docs, exact)
    return (sketched.select("doc_id", "text_hash", "text_id").join(connected(links).withColumnRenamed("node", "text_id"), "text_id", "left")
            .select("doc_id", "text_hash", "text_id", F.coalesce("root", "text_id").alias("class")))


def near_links(docs: DataFrame, exact: bool = False) -> DataFrame:
    """(a, b): pairs of different texts that match, each text named by its smallest document id.

    They join every class; ``exact`` gives all pairs inside large classes too.
    """
    sketched, links = _sketched_and_linked(docs, exact)
    first = sketched.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
    return (links.join(first.select(F.col("text_id").alias("a"), F.col("doc_id").alias("left")), "a")
            .join(first.select(F.col("text_id").alias("b"), F.col("doc_id").alias("right")), "b")
            .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")))


def near_copies(docs: DataFrame, exact: bool = False) -> DataFrame:
    """One row for each document: its class of near copies.

    ``class_id`` is the smallest id in the class and ``class_size`` counts its
    documents.  ``exact`` gives the same classes by comparing every two texts that
    share a sketch, which takes time with the square of the largest crowd.  Case
    and punctuation don't count.  Null texts and texts without words are copies of one another.
    A null id is smaller than any other.  Repeated rows are copies, and other
    columns of ``docs`` are left out, so their names can't clash.
    """
    found = stored(_grouped(docs, exact), "classes")
    sizes = found.groupBy("class").agg(F.min(F.struct("doc_id")).alias("first"), F.count("*").alias("class_size"))
    return found.join(sizes, "class").select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size")


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near copies, the one with the smallest id, with all its own columns.

    Null and empty texts are one class, so one row of them stays; a null id is
    smaller than any other.  Of repeated rows one stays.
    """
    kept = (_grouped(docs).groupBy("class").agg(F.min(F.struct("doc_id", "text_hash")).alias("_one"))
            .select(F.col("_one.doc_id").alias("_id"), F.col("_one.text_hash").alias("_hash")))
    # The row travels whole in one column, so no name in it can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = rows["id"].eqNullSafe(kept["_id"]) & (rows["hash"] == kept["_hash"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
