"""Packs documents into training sequences of several permitted lengths.

Lengths are counted in UTF-8 bytes, which is what byte-level models read and
the most tokens that any byte-level vocabulary makes.  Each task packs the
documents it reads, so no text is shuffled; only the last sequences of a task
can stay part empty.  Within a task, best fit by decreasing length is tried
with every permitted length for new sequences; the cheapest outcome is taken,
and each sequence then shrinks to the shortest length that holds it.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LENGTHS = (4096, 8192, 16384, 32768)
#: Length at which attention costs as much as everything else in a sequence.
ATTENTION = 65536
#: Bytes of text packed together; more gives fuller sequences and takes more memory.
BUFFER = 24 << 20


def cost(length: int) -> float:
    return length * (1 + length / ATTENTION)


def best_fit(sizes: list[int], lengths: tuple[int, ...], opening: int) -> list[list]:
    """[room used, items] of each sequence; new ones open at ``opening``, or longer where an item needs it."""
    bins, room = [], []  # room: (space left, sequence), sorted
    for item in sorted(range(len(sizes)), key=lambda n: (-sizes[n], n)):
        size = sizes[item]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = max(opening, next(x for x in lengths if x >= size)), len(bins)
            bins.append([0, []])
        bins[chosen][0] += size
        bins[chosen][1].append(item)
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def pack_sizes(sizes: list[int], lengths: tuple[int, ...]) -> list[tuple[int, int, list[int]]]:
    """(length, room used, items) of each sequence in the cheapest packing found."""
    lengths = tuple(sorted(lengths))
    tried = []
    for opening in lengths:
        found = [(next(x for x in lengths if x >= used), used, items)
                 for used, items in best_fit(sizes, lengths, opening)]
        tried.append((sum(cost(length) for length, *_ in found), opening, found))
    return min(tried)[2]


def pieces(text: str, longest: int) -> Iterator[tuple[int, int, str, int]]:
    """(start, end, piece, bytes) in code points; cut after white space where half a piece or more stays."""
    data, start, at = text.encode("utf-8", "replace"), 0, 0
    while at < len(data):
        end = min(len(data), at + longest)
        if end < len(data):
            space = max(data.rfind(b" ", at + longest // 2, end), data.rfind(b"\n", at + longest // 2, end))
            end = space + 1 if space > 0 else end
            while data[end] & 0xC0 == 0x80:
                end -= 1
        piece = data[at:end].decode("utf-8")
        yield start, start + len(piece), piece, end - at
        start, at = start + len(piece), end


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, buffer: int = BUFFER) -> DataFrame:
    """One row for each training sequence, with its text and the parts it holds.

    ``parts`` tells which code points of which document follow one another in
    ``text``.  Documents longer than the longest permitted length are cut; no
    text is dropped.  Null and empty texts take no room and appear nowhere.
    Repeated rows are packed each on its own, and other columns of ``docs`` are
    left out, so their names can't clash.
    """
    if min(lengths) < 8:
        raise ValueError("a sequence must hold at least 8 bytes")
    part = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                         T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([
        T.StructField("sequence_id", T.LongType()), T.StructField("length", T.IntegerType()),
        T.StructField("used", T.IntegerType()), T.StructField("text", T.StringType()),
        T.StructField("parts", T.ArrayType(part))])

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, made, held, size = TaskContext.get().partitionId() << 40, 0, [], 0

        def flush() -> pd.DataFrame:
            nonlocal made, held, size
            rows = []
            for length, used, items in pack_sizes([x[4] for x in held], lengths):
                rows.append((first + made, length, used, "".join(held[n][3] for n in items),
                             [dict(zip(("doc_id", "start", "end"), held[n])) for n in items]))
                made += 1
            held, size = [], 0
            return pd.DataFrame(rows, columns=schema.names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                for start, end, piece, n_bytes in pieces(text or "", max(lengths)):
                    held.append((doc_id, start, end, piece, n_bytes))
                    size += n_bytes
                    if size >= buffer:
                        yield flush()
        if held:
            yield flush()

    return docs.select("doc_id", "text").mapInPandas(task, schema)
