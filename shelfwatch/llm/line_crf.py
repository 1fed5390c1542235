"""Quality rules: a linear-chain conditional random field labels each line.

Every line is content or boilerplate.  The field scores a line by its layout
(length, variety of words, symbols, capitals, digits, repetition) and each pair
of neighbouring lines by how often the labels follow one another; Viterbi
decoding finds the best labelling of the whole document.  A document stays when
content makes up enough of it and it passes two plain rules on length and
repetition.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.samples import labelled_sample

MAX_DOCS = 2_000
#: Least share of a document's characters that must lie in content lines.
LEAST_CONTENT = 0.5
#: Plain rules: fewest words, and most words in repeated three-word windows, in per cent.
LEAST_WORDS, MOST_REPEATED = 50, 50

SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\v\f\r"
#: Upper edges of the bins in which each property of a line is scored.
_EDGES = {
    "words": (2, 5, 10, 20, 50, 100),
    "variety": (0.3, 0.5, 0.7, 0.85, 0.95),
    "symbols": (0.0, 0.02, 0.05, 0.1, 0.2),
    "capitals": (0.0, 0.05, 0.15, 0.4),
    "digits": (0.0, 0.05, 0.2),
}
_STARTS = np.cumsum([0] + [len(e) + 1 for e in _EDGES.values()])
#: Then one feature for a full stop at the end, one for a line seen before, one always on.
FEATURES = int(_STARTS[-1]) + 3
CONTENT = 1


def line_features(lines: list[bytes]) -> np.ndarray:
    """A row of 0/1 features for each line."""
    values, flags, seen = [], [], set()
    for line in lines:
        words, size = line.split(), max(1, len(line))
        values.append((
            len(words), len(set(words)) / max(1, len(words)) ** 0.9,
            (len(line) - len(line.translate(None, SYMBOLS))) / size,
            (len(line) - len(line.translate(None, _CAPITALS))) / size,
            (len(line) - len(line.translate(None, _DIGITS))) / size))
        flags.append((line.rstrip()[-1:] in (b".", b"!", b"?", b":"), line in seen, True))
        seen.add(line)
    out = np.zeros((len(lines), FEATURES), np.float32)
    if lines:
        rows, table = np.arange(len(lines)), np.array(values)
        for n, edges in enumerate(_EDGES.values()):
            out[rows, _STARTS[n] + np.searchsorted(edges, table[:, n])] = 1
        out[:, _STARTS[-1]:] = flags
    return out


@dataclass
class Model:
    weights: np.ndarray  # features x 2 labels
    follow: np.ndarray  # label x next label

    def decode(self, lines: list[bytes]) -> list[int]:
        """The most likely labels of a document's lines together (Viterbi)."""
        if not lines:
            return []
        scores = (line_features(lines) @ self.weights).tolist()
        (a0, a1), (b0, b1) = self.follow.tolist()
        low, high = scores[0]
        back = []
        for to_low, to_high in scores[1:]:
            stay, rise, fall, hold = low + a0, low + a1, high + b0, high + b1
            back.append((fall > stay, hold >= rise))
            low, high = max(stay, fall) + to_low, max(rise, hold) + to_high
        label = int(high >= low)
        found = [label]
        for choice in reversed(back):
            label = int(choice[label])
            found.append(label)
        return found[::-1]


def fit(sample: list[tuple[str, int]], rounds: int = 100, longest: int = 30, ridge: float = 1e-3) -> Model:
    """Maximum likelihood by gradient steps over all sequences at once.

    Lines of good documents count as content, except those seen before in the
    same text; lines of bad documents count as boilerplate.  Long documents are
    cut into sequences of ``longest`` lines.  Without a sample every line is
    content.
    """
    parts = []
    for text, good in sample:
        lines = [x for x in text.encode("utf-8", "replace").split(b"\n") if x.strip()]
        if lines:
            x = line_features(lines)
            y = (x[:, -2] == 0) & bool(good)
            parts += [(x[a:a + longest], y[a:a + longest].astype(int)) for a in range(0, len(lines), longest)]
    weights, follow = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    if not parts:
        return Model(weights, follow)
    x = np.zeros((len(parts), longest, FEATURES))
    y = np.zeros((len(parts), longest), int)
    size = np.array([len(b) for _, b in parts])
    for n, (a, b) in enumerate(parts):
        x[n, :len(b)], y[n, :len(b)] = a, b
    flat = x.reshape(-1, FEATURES)
    there = np.arange(longest) < size[:, None]
    truth = np.eye(2)[y] * there[..., None]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    moments = [np.zeros_like(weights), np.zeros_like(follow), np.zeros_like(weights), np.zeros_like(follow)]
    for turn in range(1, rounds + 1):
        chance, moves = _expected((flat @ weights).reshape(y.shape + (2,)), follow, there)
        slopes = (flat.T @ (truth - chance).reshape(-1, 2) / len(parts) - ridge * weights,
                  (pairs - moves) / len(parts) - ridge * follow)
        for n, (value, slope) in enumerate(zip((weights, follow), slopes)):
            moments[n] = 0.9 * moments[n] + 0.1 * slope
            moments[n + 2] = 0.999 * moments[n + 2] + 0.001 * slope ** 2
            value += 0.1 * moments[n] / (1 - 0.9 ** turn) / (np.sqrt(moments[n + 2] / (1 - 0.999 ** turn)) + 1e-8)
    return Model(weights, follow)


def _expected(scores: np.ndarray, follow: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: chance of each label at each line, expected number of each pair."""
    steps = scores.shape[1]
    local = np.exp(scores - scores.max(-1, keepdims=True))
    step = np.exp(follow)
    ahead, behind = np.zeros_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(-1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = np.where(there[:, t, None], now / now.sum(-1, keepdims=True), ahead[:, t - 1])
    for t in range(steps - 2, -1, -1):
        now = (local[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] = np.where(there[:, t + 1, None], now / now.sum(-1, keepdims=True), 1.0)
    chance = ahead * behind
    chance = chance / chance.sum(-1, keepdims=True) * there[..., None]
    both = ahead[:, :-1, :, None] * step * (local * behind)[:, 1:, None, :]
    both = both / both.sum((-1, -2), keepdims=True) * there[:, 1:, None, None]
    return chance, both.sum((0, 1))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    spaces = len(data) - len(data.translate(None, _SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()] if b"\n" in data else []
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        first, covered = {}, bytearray(len(words))
        for n, window in enumerate(windows):
            before = first.setdefault(window, n)
            if before != n:
                covered[before:before + 3] = covered[n:n + 3] = b"\1\1\1"
        repeated = covered.count(1)
    return len(words), len(text or "") - spaces, symbols, len(lines) - len(set(lines)), repeated


_FOUND = T.StructType([T.StructField(n, T.LongType()) for n in
                       ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                      + [T.StructField("content", T.DoubleType()), T.StructField("boilerplate", T.ArrayType(T.IntegerType()))])


def apply_rules(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS,
                least_content: float = LEAST_CONTENT) -> DataFrame:
    """One row for each document: its counts, its share of content and whether it stays.

    ``boilerplate`` lists the numbers, from 0, of the lines labelled so.  Null
    and empty texts have no words, so they fail the plain rules.  Repeated rows
    are judged each on its own, and other columns of ``docs`` are left out, so
    their names can't clash.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, "quality", max_docs)))

    @F.pandas_udf(_FOUND)
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            lines = [(n, x) for n, x in enumerate((text or "").encode("utf-8", "replace").split(b"\n")) if x.strip()]
            found = model.value.decode([x for _, x in lines])
            size = sum(len(x) for _, x in lines)
            content = sum(len(x) for (_, x), label in zip(lines, found) if label == CONTENT)
            out.append((*text_counts(text), content / size if size else 0.0,
                        [n for (n, _), label in zip(lines, found) if label != CONTENT]))
        return pd.DataFrame(out, columns=_FOUND.names)

    found = docs.select("doc_id", judge("text").alias("_found")).select("doc_id", "_found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (found.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content") >= least_content)))
