"""Passages that repeat with a period, found by seeding and extending diagonals.

Word ``i`` and word ``i + p`` of a text lie on the diagonal of lag ``p``.  A
run of period ``p`` and at least three periods matches itself there over at
least two periods, and over 16 words when it has 24.  So every k-gram of that
length inside the run comes again exactly ``p`` words later, never sooner, and
pairing each k-gram with its next copy finds every run.  Longer periods take
k-grams of twice the length each time.

For each lag, a match is extended from its first pair to its end, and pairs up
to the furthest word covered so are passed over.  All comparisons are exact,
and time grows with the length of the text times its logarithm.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: The match that the shortest runs leave on their diagonal.
GRAM = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
#: Texts are searched together up to about so many words; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 19

_LISTS = T.ArrayType(T.LongType())
_FOUND = T.StructType([T.StructField("start", _LISTS), T.StructField("length", _LISTS), T.StructField("period", _LISTS),
                       T.StructField("collapsed", T.StringType())])


def _match_end(words: np.ndarray, at: int, lag: int) -> int:
    """The first word from ``at`` on that differs from the one ``lag`` further."""
    step = 64
    while at + lag < len(words):
        end = min(at + step, len(words) - lag)
        differ = np.flatnonzero(words[at:end] != words[at + lag:end + lag])
        if len(differ):
            return at + int(differ[0])
        at, step = end, step * 4
    return at


def _next_copies(grams: np.ndarray, at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places where a k-gram and its next copy in the same text start; ``grams`` are those at ``at``."""
    often = np.flatnonzero(np.bincount(grams)[grams] > 1) if len(grams) else np.zeros(0, int)
    order = often[np.argsort(grams[often], kind="stable")]
    place = at[order]
    same = (grams[order[1:]] == grams[order[:-1]]) & (text[place[1:]] == text[place[:-1]])
    return place[:-1][same], place[1:][same]


def runs_in(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in texts that lie one behind another.

    ``words`` are numbers of words, with a number of its own behind each text,
    and ``text`` counts the texts.
    """
    found = []
    at, grams, size = np.arange(len(words)), words, 1
    while len(at):
        if size >= GRAM:
            first, second = _next_copies(grams, at, text)
            lags = second - first
            seeds = (lags <= size) & ((lags > size // 2) | (size == GRAM))
            order = np.lexsort((first[seeds], lags[seeds]))
            starts, by_lag = first[seeds][order], lags[seeds][order]
            edges = np.flatnonzero(np.r_[True, by_lag[1:] != by_lag[:-1], True]) if len(by_lag) else []
            for low, high in zip(edges[:-1], edges[1:]):
                lag, n = int(by_lag[low]), int(low)
                while n < high:
                    start = int(starts[n])
                    covered = _match_end(words, start + size, lag)
                    length = covered - start + lag
                    if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                        found.append((start, length, lag))
                    n = int(low + np.searchsorted(starts[low:high], covered))
            repeated = np.zeros(len(words), bool)
            repeated[first] = repeated[second] = True
            keep = repeated[at]
            at, grams = at[keep], grams[keep]
        # A k-gram of twice the length is a pair of neighbouring ones.
        numbers = np.full(len(words) + size, -1)
        numbers[at] = grams
        both = numbers[at + size] >= 0
        pairs = grams[both] * (len(words) + 1) + numbers[at[both] + size]
        at, grams, size = at[both], pd.factorize(pairs)[0], size * 2
    return found


def _search(texts: list[list[bytes]]) -> list[tuple]:
    """Starts, lengths and periods of each text's runs, and the text without their repeats."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    numbers = np.empty(int(ends[-1]), np.int64)
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    is_word = np.ones(len(numbers), bool)
    is_word[ends - 1] = False
    every = np.empty(int(sizes.sum()), object)
    every[:] = [word for words in texts for word in words]
    numbers[is_word], known = pd.factorize(every)
    numbers[~is_word] = len(known) + np.arange(len(texts))
    _, numbers = np.unique(numbers, return_inverse=True)
    by_text = {}
    for start, length, period in runs_in(numbers, text):
        which = int(text[start])
        by_text.setdefault(which, []).append((start - int(starts[which]), length, period))
    out = []
    for which, words in enumerate(texts):
        runs = sorted(by_text.get(which, ()), key=lambda run: (run[0], run[2]))
        if runs:
            steps = np.zeros(len(words) + 1, int)
            for start, length, period in runs:
                steps[start + period] += 1
                steps[start + length] -= 1
            words = [words[n] for n in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
        out.append((*([run[n] for run in runs] for n in range(3)), b" ".join(words).decode("utf-8", "replace")))
    return out


@F.pandas_udf(_FOUND)
def _find(texts: pd.Series) -> pd.DataFrame:
    out, waiting, n_words = [], [], 0
    for text in texts:
        words = text.encode("utf-8", "replace").split() if text else []
        if waiting and n_words + len(words) > WORDS_AT_ONCE:
            out += _search(waiting)
            waiting, n_words = [], 0
        waiting.append(words)
        n_words += len(words)
    return pd.DataFrame(out + (_search(waiting) if waiting else []), columns=_FOUND.names)


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` lists start, length and period of every run in words from 0, by
    start, then period.  ``collapsed`` is the text with the first period of
    each run only, its words joined by one space.  Words are separated by ASCII
    white space.  Null and empty texts have no runs and an empty ``collapsed``;
    repeated rows stay, and other columns are left out, so their names can't
    clash.
    """
    found = docs.select("doc_id", _find("text").alias("found"))
    return found.select("doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed")


def strongest(runs: F.Column) -> F.Column:
    """The run with the most periods, by exact ratio; of equal ones the first in the list, null for none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)),
                       lambda best, run: F.when(more(run, best), run).otherwise(best))


def report_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of the runs and of the collapsed text, for every document."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = find_runs(docs).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
