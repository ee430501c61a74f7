"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and the model adds up one learned
value per feature and bin, plus one per pair of features and their coarser
bins. Boosting goes round the features in turn: a shallow tree on one feature
corrects what the others still get wrong and is added to that feature's
table, so the tables stay readable as curves. The pairs that explain most of
the rest are boosted after that in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.sampling import labelled_sample
from labelscope.llm.words import SequenceHashes, chunks, split_words, word_hashes

FEATURES = ["log_words", "word_length", "distinct_words", "repeated_runs", "capitals", "digits", "exclamations", "bars", "symbols", "lines"]
BINS = 32
COARSE = 8

_BYTE = np.arange(256)
_UPPER, _DIGIT, _SYMBOL = (np.isin(_BYTE, list(x)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@{}[]~^"))


def text_features(column: pa.Array) -> np.ndarray:
    """The FEATURES of every text, as counts over its words; 0 for texts without words."""
    words = split_words(column)
    rows, first = len(column), words.first_of_row
    n = np.diff(first).astype(float)
    per_word = 1 / np.maximum(n, 1)

    def distinct(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, row))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(row[order]) != 0)
        return np.bincount(row[order][new], minlength=rows)

    hashes = word_hashes(words)
    start = np.flatnonzero(words.row[3:] == words.row[:-3]) if len(hashes) > 3 else np.zeros(0, np.int64)
    runs = SequenceHashes(hashes)(start, start + 4)
    many = np.bincount(words.row[start], minlength=rows)
    # Bytes count for the row of the word they are in or follow.
    owner = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(owner, words.start, 1)
    owner = np.cumsum(owner[:-1]) - 1
    row_of = np.append(words.row, 0)[owner] if len(words.row) else owner * 0

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        return np.bincount(row_of[kind[words.data]], minlength=rows)[:rows] * per_word

    length = np.bincount(words.row, words.end - words.start, minlength=rows)
    letters = per_word * n / np.maximum(length, 1) * n
    return np.stack(
        [
            np.log1p(n), length * per_word, distinct(hashes, words.row) * per_word, 1 - distinct(runs, words.row[start]) / np.maximum(many, 1),
            bytes_of(_UPPER) * letters, bytes_of(_DIGIT), bytes_of(_BYTE == 33), bytes_of(_BYTE == 124), bytes_of(_SYMBOL), bytes_of(_BYTE == 10),
        ],
        1,
    ) * (n > 0)[:, None]


@dataclass
class AdditiveModel:
    """Bin edges, a table per feature, and a table per chosen pair of features."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T, strict=True)], 1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1: look up every bin and add."""
        total = np.full(len(x), self.base)
        if self.edges:
            b = self.bins(x)
            total += self.tables[np.arange(b.shape[1]), b].sum(1)
            for (i, j), table in self.pairs.items():
                total += table[b[:, i] * COARSE // BINS, b[:, j] * COARSE // BINS]
        return 1 / (1 + np.exp(-total))


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best single cut of binned gradients."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _curve(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow regression tree over one feature's bins, as a value per bin."""
    gain, at = _cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-6:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_curve(g[:at], h[:at], depth - 1), _curve(g[at:], h[at:], depth - 1)])


def _surface(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two features' bins: one cut of the first, then one of the second on either side."""
    best, where = 0.0, None
    for at in range(1, len(g)):
        sides = [_cut(x.sum(0), y.sum(0)) for x, y in ((g[:at], h[:at]), (g[at:], h[at:]))]
        gain = sum(s[0] for s in sides) + _cut(np.array([g[:at].sum(), g[at:].sum()]), np.array([h[:at].sum(), h[at:].sum()]))[0]
        if gain > best:
            best, where = gain, (at, sides[0][1], sides[1][1])
    table = np.zeros(g.shape)
    if where:
        at, low, high = where
        for rows, cut in ((slice(0, at), low), (slice(at, None), high)):
            for cols in (slice(0, cut), slice(cut, None)):
                table[rows, cols] = g[rows, cols].sum() / (h[rows, cols].sum() + 1)
    return best, table


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 6) -> AdditiveModel:
    """Boost all features in turn, then the ``pairs`` most telling pairs. One label only: a constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model.tables = np.zeros((x.shape[1], BINS))
    b, total = model.bins(x), np.full(len(x), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(x.shape[1]):
            g, h = (np.bincount(b[:, f], v, BINS) for v in pull())
            curve = rate * _curve(g, h)
            model.tables[f] += curve
            total += curve[b[:, f]]
    cells = b * COARSE // BINS

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        at = cells[:, i] * COARSE + cells[:, j]
        return _surface(*(np.bincount(at, v, COARSE**2).reshape(COARSE, COARSE) for v in pull()))

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grid(*p)[0])[:pairs]
    model.pairs = {p: np.zeros((COARSE, COARSE)) for p in chosen}
    for _ in range(rounds // 3):
        for i, j in chosen:
            table = rate * grid(i, j)[1]
            model.pairs[i, j] += table
            total += table[cells[:, i], cells[:, j]]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000) -> AdditiveModel:
    """Fit on at most ``rows_per_class`` texts of either class (``labels`` has doc_id and quality)."""
    sample = labelled_sample(docs, labels, "quality", rows_per_class)
    texts = pa.record_batch([pa.array([t for t, _ in sample], pa.string())], ["text"])
    parts = [text_features(part.column("text")) for part in chunks(iter([texts]), limit=500_000)]
    x = np.concatenate([np.zeros((0, len(FEATURES))), *parts])
    return fit_additive(x, np.array([k for _, k in sample], float))


def quality_scores(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row; null and empty texts count as texts without words."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score = pa.array(shared.value.scores(text_features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], ["doc_id", "score"])

    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
