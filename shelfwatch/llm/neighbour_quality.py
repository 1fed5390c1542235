"""Quality by the votes of the nearest labelled documents.

Documents are compared by latent semantic analysis of their character
trigrams, which see wording as well as layout (separators, symbols, capitals),
and by how many of their words repeat the word before.  The labelled vectors are few and fixed, so every task holds
them all and compares each of its documents with every one of them, a block of
documents at a time; nothing is indexed or approximated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.samples import held_out, labelled_sample

#: Labelled documents that vote, at most.
MAX_DOCS = 4_000
#: Hashed trigrams, latent dimensions, neighbours that vote, documents compared at once.
TERMS, TOPICS, NEIGHBOURS, BLOCK = 4096, 64, 15, 256
#: A neighbour's vote weighs its similarity to this power.
SHARPNESS = 8
#: A document is kept from this score on.
LEAST = 0.3


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the text's hashed trigrams of bytes."""
    b = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(TERMS, np.float32)
    mixed = b[:-2] * np.uint32(2654435761) + b[1:-1] * np.uint32(2246822519) + b[2:] * np.uint32(3266489917)
    return np.bincount((mixed ^ (mixed >> np.uint32(15))) & np.uint32(TERMS - 1), minlength=TERMS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def repeats(text: str | None) -> float:
    """Share of the words that equal the word before."""
    words = (text or "").lower().split()
    return sum(map(eq, words, islice(words, 1, None))) / len(words) if words else 0.0


@dataclass
class Model:
    rarity: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        return np.log1p(counts) * self.rarity

    def place(self, counts: np.ndarray, repeated: list[float]) -> np.ndarray:
        """Latent vectors of length one, zero where a text has no terms, with repetition as a last coordinate."""
        found = unit(np.column_stack([unit(self.weigh(counts) @ self.topics), np.float32(repeated)]))
        return found.astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, by similarity."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.0
        if not texts or not len(self.labels):
            return np.full(len(texts), prior)
        near = self.place(np.stack([term_counts(t) for t in texts]), [repeats(t) for t in texts]) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(near, top, 1), 0, 1).astype(float) ** SHARPNESS
        # One part in a thousand for the overall share: it decides where nothing is similar.
        return ((weight * self.labels[top]).sum(1) + 1e-3 * prior) / (weight.sum(1) + 1e-3)


def fit(sample: list[tuple[str, int]]) -> Model:
    """Latent vectors of the sample by a randomised singular value decomposition.

    An empty sample gives a model that scores every document 0.
    """
    labels = np.array([y for _, y in sample], float)
    if not sample:
        return Model(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    counts = np.stack([term_counts(t) for t, _ in sample])
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    model = Model(rarity, np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    terms = unit(model.weigh(counts))
    size = min(TOPICS + 16, *terms.shape)
    basis = np.random.default_rng(7).standard_normal((TERMS, size)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, _, turned = np.linalg.svd(terms @ basis, full_matrices=False)
    model.topics = np.ascontiguousarray((basis @ turned.T)[:, :TOPICS], np.float32)
    model.vectors = model.place(counts, [repeats(t) for t, _ in sample])
    return model


def _scorer(docs: DataFrame, labels: DataFrame, max_docs: int):
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, "quality", max_docs)))

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [model.value.score(list(texts[a:a + BLOCK])) for a in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    return score("text")


def score_quality(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """One row for each document: how likely its quality label is 1.

    Whole texts are compared; labels come only from documents outside the
    held-out fifth.  Null and empty texts score the share of label 1 in the
    sample.  Repeated rows are scored each on its own, and other columns of
    ``docs`` are left out, so their names can't clash.
    """
    scored = docs.select("doc_id", _scorer(docs, labels, max_docs).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LEAST).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, learn_from: DataFrame | None = None, least: float = LEAST,
              max_docs: int = MAX_DOCS) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their own columns.

    The labelled texts come from ``learn_from``, or else from ``docs``.
    """
    return docs.where(_scorer(learn_from if learn_from is not None else docs, labels, max_docs) >= least)
