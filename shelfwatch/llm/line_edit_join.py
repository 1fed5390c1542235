"""Removes lines that repeat across documents, exactly, up to one edit, or up to a few changed words.

Two lines within ``EDITS`` edits, each cut into ``EDITS + 1`` segments, share a
whole segment at nearly the same place.  Every line therefore looks up its own
segments and those that a line shorter by an edit would have, and lines that
meet are compared by banded edit distance.  Segments that many lines share are
looked up again by everything but one of ``PARTS`` finer parts, which two lines
within one edit also share, so common halves of lines don't multiply into pairs.
Where many lines agree in all but one part, they are grouped by that part
without one of its characters: lines of such a group are all within one edit,
and its earliest line settles the others without any pairs.

Long lines are joined a second time with words in place of characters: one
changed, added or missing word is allowed for every ``WORDS_PER_EDIT``, up to
``MOST_WORDS``, and for the distance every word is coded as one character.  Two
lines that differ in so few words share two of their rarest ones, so they meet
under pairs of these.  Where many lines share such a pair, all meet the
earliest one first; those that it doesn't settle meet every earlier line there.

The earliest of the alike lines stays, in order of document id and line.
"""

from __future__ import annotations

from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.classes import MAX_SENT, having, packed, stored, unpacked
from shelfwatch.llm.rare_items import BINS, bin_counts

EDITS = 1
#: Shorter lines must be equal, as they come within an edit by chance; still shorter ones are even equal by chance and are left alone.
LEAST_CHARS, LEAST_EQUAL_CHARS = 40, 16
#: Words of a line for each word that may differ, and the most that may.
WORDS_PER_EDIT, MOST_WORDS = 20, 3
#: Lines that share a segment and still all meet one another.
FEW = 16
#: Finer parts for segments that more lines share.
PARTS = 12
#: Numbers of 64 bits that tell most crowded lines apart before they are compared.
PARITIES = 4


def _segment_keys(line, size, longer: int, edits: int) -> F.Column:
    """Hashes of the segments that a line within ``edits``, and shorter by ``longer``, may share with this one."""
    keys, other = [], size - longer
    width = F.floor(other / (edits + 1)).cast("int")
    for n in range(edits + 1):
        start, length = width * n + 1, width if n < edits else other - width * n
        for shift in range(max(-n, longer - (edits - n)), min(n, longer + (edits - n)) + 1):
            keys.append(F.xxhash64(other, F.lit(n), F.substring(line, start + shift, length)))
    return F.array(*keys)


def _character_keys(line) -> F.Column:
    """Keys of a line compared by characters: its own segments and those of lines shorter by an edit."""
    return F.array_distinct(F.concat(*[_segment_keys(line, F.length(line), longer, EDITS) for longer in range(EDITS + 1)]))


def _coded(line) -> F.Column:
    """The line with one character for each word, from a range of 32,768 without surrogates."""
    code = lambda word: F.hex(F.lit(0x4E00) + F.pmod(F.xxhash64(word), F.lit(0x8000)))
    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " +"), code), "")), "UTF-16BE")


def _words_apart(size) -> F.Column:
    """How many words may differ where the shorter line has ``size``."""
    return F.least(F.floor(size / WORDS_PER_EDIT), F.lit(MOST_WORDS))


def rare_word_pairs(line: str, counts: list[int]) -> list[int]:
    """Keys of which a line has one in common with every line that it is within the allowed words of; none for short lines.

    ``counts`` tells how common the words of each bin are.  If each of two lines
    has at most n words that the other lacks, two of the common words are among
    the n + 2 rarest of both.  Two marks after the last word stand for common
    words where a line repeats nearly all of its own.
    """
    words = line.split(" ")
    apart = min((len(words) + 1) // WORDS_PER_EDIT, MOST_WORDS)
    if not apart:
        return []
    ranked = sorted({counts[code % BINS] << 32 | code for code in map(crc32, {word.encode("utf-8", "replace") for word in words})})
    rarest = [code & 0xFFFFFFFF for code in ranked[:apart + 2]] + [0, 1]
    return [(a << 32 | b) - (1 << 63) for a, b in combinations(rarest[:apart + 2], 2)]


def _word_keys(docs: DataFrame, line: Column) -> Column:
    """``rare_word_pairs`` of a line by how common words are in ``docs``."""
    words = docs.select(F.explode(F.split("text", "[ \n]+")).alias("word"))
    counts = bin_counts(words.select(F.crc32("word").alias("item"))).tolist()
    keys = F.pandas_udf(lambda lines: pd.Series([None if x is None else np.array(rare_word_pairs(x, counts), np.int64) for x in lines], dtype=object), "array<bigint>")
    return keys(line)


def _part(size, number) -> tuple[F.Column, F.Column]:
    """Where a part of a line of ``size`` characters starts and ends."""
    return F.floor(size * number / PARTS).cast("int"), F.floor(size * (number + 1) / PARTS).cast("int")


def _finer_keys(line, size) -> F.Column:
    """Hashes of the line without each part, as it is and then as a line shorter by one would be cut."""
    keys = []
    for longer in (0, 1):
        other = size - longer
        for n in range(PARTS):
            start, end = _part(other, F.lit(n))
            keys.append(F.xxhash64(other, F.lit(n), F.substring(line, F.lit(1), start),
                                   F.substring(line, end + 1 + longer, other - end)))
    return F.array(*keys)


def _without_one(key, number, line) -> F.Column:
    """Array of (key, side) for the part that ``_finer_keys`` left out as item ``number``.

    Lines under a key of side 0 differ in one character.  Other keys join one
    line (side 1) with those that have one character more (side 2).
    """
    longer = F.floor(number / PARTS).cast("int")
    start, end = _part(F.length(line) - longer, number % PARTS)
    part = F.substring(line, start + 1, end - start + longer)
    places = F.sequence(F.lit(1), end - start + longer)
    cut = lambda at: F.concat(F.substring(part, F.lit(1), at - 1), F.substring(part, at + 1, F.length(part)))
    sided = lambda hashed, side: F.struct(hashed.alias("key"), F.lit(side).alias("side"))
    same_size = F.concat(F.transform(places, lambda at: sided(F.xxhash64(key, at, cut(at)), 0)),
                         F.array(sided(F.xxhash64(key, F.lit(0), part), 1)))
    return F.when(longer == 0, same_size).otherwise(
        F.array_distinct(F.transform(places, lambda at: sided(F.xxhash64(key, F.lit(0), cut(at)), 2))))


def _lines(docs: DataFrame, least: int = LEAST_CHARS) -> DataFrame:
    """(place, line_id, line) of every line long enough; ``place`` orders lines by document and position."""
    # Hashed before the split, so that no line carries its whole text along.
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    split = hashed.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return (split.where(F.length("line") >= least)
            .select(F.struct("doc_id", "text_hash", "at").alias("place"), F.unhex(F.md5("line")).alias("line_id"), "line"))


def _meetings(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of lines under a key that few lines share, and the rows of keys that more share.

    Most keys belong to one line or two, which the smallest and largest id under
    the key tell, so only the rows of other keys are looked up again.
    """
    shared = stored(keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n")).where("a < b"), "keys")
    more = shared.where("n > 2").select("key", "n")
    rows = stored(keyed.join(F.broadcast(more) if more.count() <= MAX_SENT else more, "key"), "shared")
    few = rows.where(F.col("n") <= FEW)
    pairs = few.select("key", F.col("id").alias("a")).join(few.select("key", F.col("id").alias("b")), "key").where("a < b")
    return shared.where("n = 2").select("a", "b").unionByName(pairs.select("a", "b")), rows.where(F.col("n") > FEW)


def _with_earliest(crowds: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of each crowded line with the earliest line of each of its crowds."""
    first = crowds.join(places, "id").groupBy("key").agg(F.min_by("id", "place").alias("first"))
    return (crowds.join(first, "key").where("id != first")
            .select(F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b")).distinct())


def _parities(line) -> F.Column:
    """Whether an odd number of the line's words falls into each of ``64 * PARITIES`` bins, as bits; a changed word changes two at most."""
    bins = F.transform(F.split(line, " +"), lambda word: F.pmod(F.xxhash64(word), F.lit(64 * PARITIES)).cast("int"))
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)
    return F.array(*[F.aggregate(F.filter(bins, lambda at, n=n: F.floor(at / 64) == n), F.lit(0).cast("long"), lambda bits, at: bits.bitwiseXOR(bit(at)))
                     for n in range(PARITIES)])


def _with_all_earlier(crowds: DataFrame, texts: DataFrame, settled: DataFrame) -> DataFrame:
    """Pairs of each crowded line that isn't among the ``settled`` ones with every earlier line of its crowds that may be alike."""
    known = having(texts, crowds.select("id").distinct(), "id").select(
        "id", F.struct("id", "line_id", "place", F.size(F.split("line", " +")).alias("size"), _parities(F.col("line")).alias("parities")).alias("of"))
    crowds = stored(crowds.join(known, "id").select("key", "of"), "crowds")
    one = crowds.join(settled, F.col("of.line_id") == settled["line_id"], "left_anti").select("key", F.col("of").alias("one"))
    differ = sum((F.bit_count(F.col("of.parities")[n].bitwiseXOR(F.col("one.parities")[n])) for n in range(PARITIES)), F.lit(0))
    apart = _words_apart(F.least("of.size", "one.size"))
    near = (F.abs(F.col("of.size") - F.col("one.size")) <= apart) & (differ <= 2 * apart)
    return (one.join(crowds, "key").where((F.col("of.place") < F.col("one.place")) & near)
            .select(F.least("of.id", "one.id").alias("a"), F.greatest("of.id", "one.id").alias("b")).distinct())


def _alike(one, other) -> F.Column:
    """Whether two lines are within ``EDITS`` characters, or within the words allowed for the shorter one."""
    apart = F.levenshtein(_coded(one), _coded(other), MOST_WORDS)
    size = lambda line: F.size(F.split(line, " +"))
    return (F.levenshtein(one, other, EDITS) >= 0) | ((apart >= 0) & (apart <= _words_apart(F.least(size(one), size(other)))))


def _later_of(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(line_id) of the later line of each pair (a, b) of alike lines."""
    side = lambda name: texts.select(F.col("id").alias(name), F.struct("line_id", "place", "line").alias(f"of_{name}"))
    alike = pairs.join(side("a"), "a").join(side("b"), "b").where(_alike(F.col("of_a.line"), F.col("of_b.line")))
    return alike.select(F.when(F.col("of_a.place") < F.col("of_b.place"), F.col("of_b.line_id")).otherwise(F.col("of_a.line_id")).alias("line_id"))


def _later_in_crowds(crowds: DataFrame) -> DataFrame:
    """Lines within one edit of an earlier one under the same key, from rows (key, number, line_id, line, place)."""
    cut = crowds.select("line_id", "place", F.explode(_without_one(F.col("key"), F.col("number"), F.col("line"))).alias("cut"))
    cut = cut.select("line_id", "place", "cut.*")
    firsts = cut.groupBy("key").agg(F.min(F.when(F.col("side") < 2, F.col("place"))).alias("first"),
                                    F.min(F.when(F.col("side") == 2, F.col("place"))).alias("first_longer"))
    earlier = F.when(F.col("side") == 1, F.col("first_longer")).otherwise(F.col("first"))
    return cut.join(firsts, "key").where(F.col("place") > earlier).select("line_id")


def _later(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line_id) of the lines that are alike to a different, earlier line.

    Lines meet under short ids; where two lines have the same one, both are compared.
    """
    short = F.xxhash64("line_id").alias("id")
    pairs, crowded = _meetings(distinct.select(short, F.explode("keys").alias("key")))
    again = having(_lines(docs).select("line_id", "line", short), crowded.select("id").distinct(), "id").dropDuplicates(["line_id"])
    finer, still = _meetings(again.select("id", F.posexplode(_finer_keys(F.col("line"), F.length("line"))).alias("number", "key")))
    by_words, alike_words = _meetings(distinct.select(short, F.explode("word_keys").alias("key")))
    crowds = stored(alike_words.select("key", "id"), "crowds")
    earliest = _with_earliest(crowds, distinct.select(short, "place"))
    pairs = stored(pairs.unionByName(finer).unionByName(by_words).unionByName(earliest).distinct(), "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(still.select("id")).distinct()
    texts = having(_lines(docs).select("line_id", "line", short), asked, "id").groupBy("line_id").agg(F.any_value("line").alias("line"))
    texts = stored(texts.join(distinct.select("line_id", "place"), "line_id").select("*", short), "texts")
    later = stored(_later_of(pairs, texts).unionByName(_later_in_crowds(still.join(texts, "id"))).distinct(), "later")
    return later.unionByName(_later_of(_with_all_earlier(crowds, texts, later), texts)).distinct()


def _repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, removed) of the documents that hold repeated lines; ``removed`` lists line numbers from 0."""
    lines = _lines(docs, LEAST_EQUAL_CHARS)
    long = F.length("line") >= LEAST_CHARS
    keys, word_keys = F.when(long, _character_keys(F.col("line"))), _word_keys(docs, F.when(long, F.col("line")))
    distinct = stored(
        lines.select("place", "line_id", keys.alias("keys"), word_keys.alias("word_keys"))
        .groupBy("line_id").agg(F.min("place").alias("place"), F.count("*").alias("n"), F.any_value("keys").alias("keys"), F.any_value("word_keys").alias("word_keys")),
        "lines")
    later = stored(_later(docs, distinct), "later").withColumn("later", F.lit(True))
    repeated = (distinct.join(later, "line_id", "left").where((F.col("n") > 1) | F.col("later"))
                .select("line_id", F.col("place").alias("first"), F.coalesce("later", F.lit(False)).alias("later")))
    gone = lines.select("place", "line_id").join(repeated, "line_id").where(F.col("later") | ~F.col("place").eqNullSafe(F.col("first")))
    return gone.groupBy("place.doc_id", "place.text_hash").agg(F.collect_set("place.at").alias("removed"))


def _marked(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines that stay as ``_text`` and the removed line numbers as ``_removed``."""
    repeated = _repeated(docs.select("doc_id", "text")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.array_sort("removed").alias("_removed"))
    joined = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["_id"]) & (F.xxhash64(docs["text"]) == repeated["_hash"]), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_removed", at))
    return joined.withColumn("_text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """One row for each document: its text without repeated lines, and which lines went.

    Lines under ``LEAST_CHARS`` characters go only where they repeat exactly,
    and those under ``LEAST_EQUAL_CHARS`` stay.  A document whose lines all
    stand in earlier ones keeps an empty text; null texts stay null.  Repeated
    rows of one document count as one, so each keeps the same lines; null ids
    come first.  Other columns of ``docs`` are left out, so their names can't
    clash.
    """
    removed = F.coalesce("_removed", F.array().cast("array<int>"))
    return _marked(docs.select("doc_id", "text")).select(
        "doc_id", F.col("_text").alias("text"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; every row stays, with all its other columns.

    Null texts stay null.  Repeated rows of one document keep the same lines.
    """
    return unpacked(_marked(packed(docs)).withColumn("text", F.col("_text")), docs.columns)
