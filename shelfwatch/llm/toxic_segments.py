"""Toxic passages as maximum-scoring segments of token log-odds.

Each word scores its log-odds of standing in toxic rather than other text,
shrunk by a Dirichlet prior in proportion to the word's overall frequency.
A word counts once for each different word before it, so passages copied from
text to text don't pass for evidence.  Beginnings of words are scored as well,
so inflected forms share what is known of their stem.
Words whose log-odds are not significant, after allowing for how many words
were tested, cost a fixed step instead.  One linear scan finds every maximal
segment; the extreme-value distribution of such segments in ordinary text turns
each score into the number of equally good segments that chance would give
(its e-value).  A document's score is a logistic calibration of its best one.
"""

import math
from collections import Counter
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.samples import held_out, labelled_sample
from shelfwatch.llm.words import word_spans, words_of

#: Labelled documents learnt from, at most.
MAX_DOCS = 5_000
#: Score of a word that says nothing: toxic words further apart than their scores allow form separate passages.
STEP = -0.5
#: Size of the Dirichlet prior as a share of the words learnt from.
PRIOR = 0.01
#: Chance of any harmless word entering the list, over all words tested.
FALSE_WORDS = 0.05
#: A word enters the list when it is this many times as likely in toxic text, at least.
LEAST_RATIO = 3
#: Lengths in bytes of the word beginnings that are scored, longest first.
STEMS = (8, 7, 6, 5)
#: Passages expected by chance in one document above which a passage isn't reported.
MAX_CHANCE = 0.05
#: The extreme-value law's constant for how often segments may start.
STARTS = 0.1


@dataclass
class Model:
    scores: dict[bytes, float]  # by whole word, or by beginning with a leading blank
    decay: float
    weight: float
    bias: float

    def word_score(self, word: bytes) -> float | None:
        """Of the word, or else of its longest known beginning."""
        return next((self.scores[k] for k in keys_of(word) if k in self.scores), None)

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float, float]]:
        """(first word, last word, score, e-value) of every maximal segment."""
        find = {word: self.word_score(word) for word in set(words)}
        hits = [(n, s) for n, s in enumerate(map(find.get, words)) if s is not None]
        if not hits:
            return []
        steps, places, last = [], [], -1
        for n, score in hits:  # a run of steps between two hits acts as one term
            steps += [STEP * (n - last - 1), score]
            places += [n, n]
            last = n
        chances = STARTS * len(words)
        return [(places[a], places[b], s, chances * math.exp(-self.decay * s)) for a, b, s in maximal_segments(steps)]

    def score(self, passages) -> float:
        best = min((e for *_, e in passages), default=1.0)
        return 1 / (1 + math.exp(-self.weight * evidence(best) - self.bias))


def keys_of(word: bytes) -> list[bytes]:
    return [word] + [b" " + word[:n] for n in STEMS if len(word) >= n]


def evidence(e_value: float) -> float:
    return min(50.0, max(0.0, -math.log(max(e_value, 1e-30))))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, total) in one pass.

    They are disjoint, each has a positive total, and none can be extended or
    cut to a higher total.  Each open segment keeps the running total before
    and after it and the nearest earlier one that started lower, so every
    segment is merged once.
    """
    found: list[list] = []  # first, last, total before, total after, index of the nearest lower start
    total = 0.0
    for n, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        new = [n, n, before, total, -1]
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= new[2]:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= new[3]:
                break
            new[0], new[2] = found[lower][0], found[lower][2]
            del found[lower:]
            lower = new_lower = len(found) - 1
        new[4] = lower
        found.append(new)
    return [(a, b, after - before) for a, b, before, after, _ in found]


def fit(sample: list[tuple[str, int]]) -> Model:
    """Learn word scores, the extreme-value decay and the calibration.

    Without both labels in the sample nothing can be learnt: every document
    then scores the share of toxic labels seen, or 0 if there are none.
    """
    texts = [(words_of(t), int(bool(y))) for t, y in sample]
    counts, size = {}, {}
    for y in (0, 1):
        words = Counter(w for _, w in {pair for words, label in texts if label == y for pair in zip([b"", *words], words)})
        size[y] = sum(words.values())
        counts[y] = Counter()
        for word, n in words.items():
            for key in keys_of(word):
                counts[y][key] += n
    if not size[0] or not size[1]:
        share = float(np.mean([y for _, y in texts])) if texts else 0.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return Model({}, 1.0, 0.0, math.log(share / (1 - share)))
    both = counts[0] + counts[1]
    prior = PRIOR * (size[0] + size[1])
    least = NormalDist().inv_cdf(1 - FALSE_WORDS / len(both))
    scores, common = {}, []
    for word, n in counts[1].items():
        a = PRIOR * both[word]
        odds = [(counts[y][word] + a) / (size[y] + prior - counts[y][word] - a) for y in (0, 1)]
        score = math.log(odds[1] / odds[0])
        if score >= math.log(LEAST_RATIO) and score / math.sqrt(sum(1 / (counts[y][word] + a) for y in (0, 1))) >= least:
            scores[word] = score
            common.append((odds[0] / (1 + odds[0]), score))
    model = Model(scores, _decay(common), 0.0, 0.0)
    x = np.array([evidence(min((e for *_, e in model.passages(w)), default=1.0)) for w, _ in texts])
    model.weight, model.bias = _calibrate(x, np.array([y for _, y in texts], float))
    return model


def _decay(common: list[tuple[float, float]]) -> float:
    """The positive solution of sum(share * exp(decay * score)) = 1 in ordinary text."""
    rest = 1 - sum(p for p, _ in common)
    low, high = 1e-6, 50.0
    for _ in range(100):
        at = (low + high) / 2
        over = sum(p * math.exp(min(700, at * s)) for p, s in common) + rest * math.exp(at * STEP) > 1
        low, high = (low, at) if over else (at, high)
    return low


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, by Newton steps with a small ridge."""
    both, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-both @ w))
        slope = both.T @ (p - y) + 1e-2 * w
        curve = (both * (p * (1 - p))[:, None]).T @ both + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


_FOUND = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("passages", T.ArrayType(T.StructType(
        [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
         T.StructField("score", T.DoubleType()), T.StructField("chance", T.DoubleType())])))])


def score_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """One row for each document: its toxicity from 0 to 1 and its toxic passages.

    Whole texts are scanned; labels come only from documents outside the
    held-out fifth.  ``passages`` holds code point spans with their score and
    e-value.  Null and empty texts score as a text without toxic words.
    Repeated rows are scored each on its own, and other columns of ``docs`` are
    left out, so their names can't clash.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, "toxic", max_docs)))

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        known, out = model.value, []
        for text in texts:
            found = known.passages(words_of(text))
            spans = word_spans(text) if found else []
            out.append((known.score(found), [
                {"start": spans[a][0], "end": spans[b][1], "score": s, "chance": e}
                for a, b, s, e in found if e <= MAX_CHANCE]))
        return pd.DataFrame(out, columns=["score", "passages"])

    found = docs.select("doc_id", scan("text").alias("_found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "_found.score",
                        (F.col("_found.score") >= 0.5).cast("int").alias("predicted"), "_found.passages")
