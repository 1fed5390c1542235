"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

The codebooks are fitted to all vectors in whole numbers, so results are exact
and don't depend on how rows are dealt out.  The nearest entry is found with a
GNAT: some entries serve as split points, every other entry belongs to the
nearest of them, and each split point stores how near and how far the entries
of every group lie from it.  A group is searched only when, for no split
point, the distances known so far rule it out.  Distances are rounded so that a
group with an equally near entry is never ruled out; entries themselves are
compared by whole squared distances, ties going to the lower index.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.classes import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components count in steps of one part in so many.
SCALE = 256
#: Larger components are taken for errors, as infinite ones are: their squares would not fit 64 bits.
LARGEST = 2.0 ** 15
SPLITS = 6
#: Rows of a batch that are searched at once.
ROWS_AT_ONCE = 4096
#: Rounding of square roots and their sums stays below this share of the distance.
SLACK = 1e-9


class Gnat:
    """Nearest of some whole-number points; ``at`` are their indexes among all entries."""

    def __init__(self, entries: np.ndarray, at: np.ndarray | None = None):
        at = np.arange(len(entries)) if at is None else at
        picked, near = [0], self._squares(entries[at], entries[at[:1]])[:, 0]
        while len(picked) < min(SPLITS, len(at)) and near.max() > 0:
            picked.append(int(near.argmax()))
            near = np.minimum(near, self._squares(entries[at], entries[at[picked[-1:]]])[:, 0])
        rest = np.setdiff1d(np.arange(len(at)), picked)
        squares = self._squares(entries[at[rest]], entries[at[picked]])
        self.splits, self.points = at[picked], entries[at[picked]]
        self.groups = []
        for n in range(len(picked)):
            mine = squares.argmin(axis=1) == n if len(rest) else np.zeros(0, bool)
            if mine.any():
                reach = np.sqrt(squares[mine].astype(float))
                inner = at[rest[mine]]
                # Equal entries can't be split any further.
                child = Gnat(entries, inner) if len(inner) > SPLITS and len(picked) > 1 else _Leaf(entries, inner)
                self.groups.append((reach.min(axis=0) * (1 - SLACK), reach.max(axis=0) * (1 + SLACK), child))

    @staticmethod
    def _squares(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
        out = np.zeros((len(vectors), len(points)), np.int64)
        for n in range(vectors.shape[1]):
            step = vectors[:, n, None] - points[None, :, n]
            out += step * step
        return out

    def search(self, vectors: np.ndarray, rows: np.ndarray, best: np.ndarray) -> None:
        """Lower ``best``, squared distance times ENTRIES plus index, for the given rows."""
        squares = self._squares(vectors[rows], self.points)
        best[rows] = np.minimum(best[rows], (squares * ENTRIES + self.splits).min(axis=1))
        reach = np.sqrt(squares.astype(float))
        for low, high, child in self.groups:
            known = np.sqrt((best[rows] // ENTRIES).astype(float))[:, None] * (1 + SLACK)
            ruled_out = (reach * (1 - SLACK) - known > high) | (reach * (1 + SLACK) + known < low)
            child.search(vectors, rows[~ruled_out.any(axis=1)], best)


class _Leaf:
    """A few points that are all compared."""

    def __init__(self, entries: np.ndarray, at: np.ndarray):
        self.points, self.at = entries[at], at

    def search(self, vectors: np.ndarray, rows: np.ndarray, best: np.ndarray) -> None:
        if len(rows):
            squares = Gnat._squares(vectors[rows], self.points)
            best[rows] = np.minimum(best[rows], (squares * ENTRIES + self.at).min(axis=1))


def assign(codebooks: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every part, from vectors (row, part, component)."""
    at, error = np.empty(vectors.shape[:2], np.int64), np.empty(vectors.shape[:2], np.int64)
    trees = [Gnat(book) for book in codebooks]
    for first in range(0, len(vectors), ROWS_AT_ONCE):
        block = vectors[first:first + ROWS_AT_ONCE]
        for part, tree in enumerate(trees):
            best = np.full(len(block), np.iinfo(np.int64).max)
            tree.search(block[:, part], np.arange(len(block)), best)
            at[first:first + len(block), part], error[first:first + len(block), part] = best % ENTRIES, best // ENTRIES
    return at, error


def _whole(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors (row, part, component) in whole steps, from a column of lists of one length."""
    flat = np.asarray(column.flatten(), dtype=float)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), parts, -1)


def usable(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Rows whose vector is complete, finite and as long as that of the smallest id; its length must divide into the parts."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)
    kept = vectors.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & F.forall("embedding", fine))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    return kept.where(F.size("embedding") == (first[0] if first else 0))


def fit_codebooks(kept: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) fitted to usable vectors.

    They start as the vectors with the smallest ids.  Only sums and counts of
    the entries leave the tasks, as many for any number of vectors.
    """
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    books = _whole(first["embedding"].combine_chunks(), parts).transpose(1, 0, 2).copy()
    shape = (*books.shape[:2], books.shape[2] + 1)

    def add_up(batches, books):
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            vectors = _whole(batch.column(0), parts)
            at, _ = assign(books, vectors)
            for part in range(parts):
                np.add.at(sums[part, :, :-1], at[:, part], vectors[:, part])
                sums[part, :, -1] += np.bincount(at[:, part], minlength=shape[1])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    for _ in range(rounds):
        totals = (kept.select("embedding").mapInArrow(lambda batches, books=books: add_up(batches, books), "cell long, total long")
                  .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
        sums = np.zeros(int(np.prod(shape)), np.int64)
        sums[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        sums = sums.reshape(shape)
        used = sums[..., -1] > 0
        books = np.where(used[..., None], sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)
    return books


def encode(kept: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error`` of usable vectors."""
    fields = [kept.schema["vec_id"], kept.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]

    def name(batches):
        for batch in batches:
            at, error = assign(codebooks, _whole(batch.column(2), len(codebooks)))
            digits = at.astype(np.uint8).tobytes().hex()
            width = 2 * len(codebooks)
            codes = [digits[n:n + width] for n in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(error.sum(axis=1))],
                                             ["vec_id", "label", "code", "error"])

    return kept.select("vec_id", "label", "embedding").mapInArrow(name, T.StructType(fields))


def compress(vectors: DataFrame) -> DataFrame:
    """Code and squared error of every usable vector, the error of its whole label, and a digest of the codebooks.

    Rows are left out when the vector is null or empty, holds null, non-finite
    or huge components, or has another length than the first.  Null labels
    count as one label.  Repeated rows stay.  An empty table gives no rows.
    Other columns are left out, so their names can't clash.
    """
    kept = usable(vectors)
    codebooks = fit_codebooks(kept)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode(kept, codebooks), "codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
