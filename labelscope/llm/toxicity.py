"""Toxicity scores by a subsequence string kernel and a support vector machine.

The kernel compares two words by the four-letter subsequences they share,
each weighted by ``decay`` to the power of its span, so letters inserted into
an insult or left between its parts cost a little and don't hide it. Short
words are compared by subsequences of one to three letters as well. A linear
support vector machine is trained on Nyström features: the kernel between a
word and a set of landmark words, whitened by the landmarks' own kernel.

Labels belong to whole texts, so each toxic text is represented by its most
suspicious word, chosen anew after every fit. A fitted model is a weighted
sum of kernels to the landmarks, and the kernel is an inner product over
subsequences. The sum is therefore folded into one weight per subsequence,
and every word of every text is scored by table lookups on the raw bytes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.sampling import labelled_sample
from labelscope.llm.words import chunks, text_bytes

LETTERS = 4
# For subsequences of each number of letters: the places of all but the first. A letter may be inserted in every gap.
GAPS = {n: list(combinations(range(1, 2 * n - 1), n - 1)) for n in range(1, LETTERS + 1)}
# Where the weights of each number of letters begin in a table.
BEGIN = {n: sum(32**k for k in range(n + 1, LETTERS + 1)) for n in range(1, LETTERS + 1)}
SIZE = sum(32**n for n in range(1, LETTERS + 1))
# Texts are scored in pieces whose arrays fit a core's cache.
CACHED_BYTES = 300_000

DROPPED, SPACE = -1, -2
_DIGITS = dict(zip("013457$@", "oleastsa", strict=True))


def _class(char: str) -> int:
    """Letters from A to Z without case, digits often written for letters, six classes for other letters and digits."""
    if char.isspace():
        return SPACE
    if not (char.isalnum() or char in _DIGITS or unicodedata.category(char) == "Mc"):
        return DROPPED
    plain = _DIGITS.get(char, char).lower()[0]
    return ord(plain) - ord("a") if "a" <= plain <= "z" else 26 + ord(char) % 6


_ASCII = np.array([_class(chr(b)) if b < 128 else DROPPED for b in range(256)], np.int8)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every character; beyond the first two planes only the tags and selectors aren't letters."""
    out = (26 + np.arange(0x110000) % 6).astype(np.int8)
    out[:0x20000] = [_class(chr(k)) for k in range(0x20000)]
    out[0xE0000:0xE1000] = DROPPED
    return out


def _coded(data: np.ndarray) -> np.ndarray:
    """The class of each character at its first byte; its other bytes are dropped."""
    code = _ASCII[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int32)
        more = 1 + (first >= 0xE0) + (first >= 0xF0)
        char = first & (0x3F >> more)
        for k in (1, 2, 3):
            on = more >= k
            char[on] = char[on] << 6 | data[lead[on] + k] & 0x3F
        code[lead] = _classes()[char]
    return code


@dataclass
class Segments:
    """Words as runs of letter classes without punctuation; single letters in a row make one word."""

    code: np.ndarray
    first: np.ndarray
    word: np.ndarray
    row: np.ndarray


def segments(column: pa.Array) -> Segments:
    data, offsets = text_bytes(column)
    code = _coded(data)
    at = np.flatnonzero(code >= 0)
    cuts = np.zeros(len(data) + 1, np.int32)
    cuts[:-1] = code == SPACE
    np.add.at(cuts, offsets[:-1], 1)
    first = np.flatnonzero(np.diff(np.cumsum(cuts, dtype=np.int32)[at], prepend=-1))
    length = np.diff(np.append(first, len(at)))
    row = np.searchsorted(offsets, at[first], "right") - 1
    joined = np.zeros(len(first), bool)
    joined[1:] = (length[1:] == 1) & (length[:-1] == 1) & (row[1:] == row[:-1])
    word = np.repeat(np.cumsum(~joined, dtype=np.int32) - 1, length)
    return Segments(code[at].astype(np.int32), first[~joined], word, row[~joined])


def _names(s: Segments) -> list[bytes]:
    """Each word's letter classes."""
    raw, ends = s.code.astype(np.uint8).tobytes(), [*s.first[1:].tolist(), len(s.code)]
    return [raw[a:b] for a, b in zip(s.first.tolist(), ends, strict=True)] if len(s.first) else []


def _of_names(names: list[bytes]) -> Segments:
    length, order = np.array([len(x) for x in names], np.int64), np.arange(len(names))
    return Segments(np.frombuffer(b"".join(names), np.uint8).astype(np.int32), np.cumsum(length) - length, np.repeat(order, length), order)


def _patterns(s: Segments, n: int, decay: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    index: dict[tuple[int, ...], np.ndarray] = {(): s.code}
    inside = {}
    for gaps in GAPS[n]:
        span = gaps[-1] if gaps else 0
        if span >= len(s.code):
            continue
        for k in range(1, n):
            if gaps[:k] not in index:
                before = index[gaps[: k - 1]][: len(s.code) - gaps[k - 1]]
                index[gaps[:k]] = before * 32 + s.code[gaps[k - 1] :]
        if span not in inside:
            inside[span] = np.float32(decay ** (span + 1 - n)) * (s.word[: len(s.code) - span] == s.word[span:])
        yield index.pop(gaps) + BEGIN[n] if n > 1 else s.code + BEGIN[n], inside[span]


def subsequences(s: Segments, decay: float) -> Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray]]:
    """For each gap pattern: letters, the index of the subsequence starting at each, and its weight (0 past a word's end).

    Subsequences of under four letters only count in words of under four letters.
    """
    for index, weight in _patterns(s, LETTERS, decay):
        yield slice(len(index)), index, weight
    length = np.diff(np.append(s.first, len(s.code)))
    for n in range(LETTERS - 1, 0, -1):
        at = np.flatnonzero(np.repeat(length < LETTERS, length))
        short = Segments(s.code[at], s.first, s.word[at], s.row)
        for index, weight in _patterns(short, n, decay):
            yield at[: len(index)], index, weight


def word_values(s: Segments, parts: Iterable[tuple[np.ndarray | slice, np.ndarray, np.ndarray]], table: np.ndarray) -> np.ndarray:
    """Each word's sum of subsequence weights, over the square root of its length."""
    total = np.zeros(len(s.code), np.float32)
    for at, index, weight in parts:
        total[at] += weight * table.take(index, mode="clip")
    length = np.diff(np.append(s.first, len(s.code)))
    return np.add.reduceat(total, s.first) / np.sqrt(length) if len(s.first) else total


def disguised_values(s: Segments, decay: float, table: np.ndarray) -> np.ndarray:
    """Each word's value, or that of every second letter if higher: the word before a letter went into every gap."""
    value = word_values(s, subsequences(s, decay), table)
    length = np.diff(np.append(s.first, len(s.code)))
    place = np.arange(len(s.code)) - np.repeat(s.first, length)
    at = np.flatnonzero((place % 2 == 0) & np.repeat(length > LETTERS, length))
    if len(at):
        word = s.word[at]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        half = Segments(s.code[at], first, word, s.row[word[first]])
        value[word[first]] = np.maximum(value[word[first]], word_values(half, subsequences(half, decay), table))
    return value


def _landmark(word: bytes, decay: float) -> np.ndarray:
    """The subsequences of one word, weighted, as a table."""
    table, s = np.zeros(SIZE, np.float32), _of_names([word])
    for _, index, weight in subsequences(s, decay):
        np.add.at(table, index, weight / np.sqrt(len(s.code)))
    return table


@dataclass
class ToxicityModel:
    """A weight per subsequence and a logistic curve from a text's highest word value to its score."""

    table: np.ndarray
    slope: float
    shift: float
    decay: float
    floor: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 per row; texts without words get the score of an innocent word."""
        s = segments(column)
        worst = np.full(len(column), self.floor)
        np.maximum.at(worst, s.row, disguised_values(s, self.decay, self.table))
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -500, 500)))


def _svm(x: np.ndarray, y: np.ndarray, cost: float, rounds: int = 30) -> np.ndarray:
    """Weights (the last is the intercept) of a squared-hinge linear classifier, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(ridge + cost * a.T @ x[inside], cost * a.T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def _logistic(value: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that best turns values into the probability of label 1."""
    x, w = np.stack([value, np.ones(len(value))], 1), np.zeros(2)
    target = np.where(y == 1, 1 - 1 / ((y == 1).sum() + 2), 1 / ((y == 0).sum() + 2))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * w)
        w -= step
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(sample: list[tuple[str, int]], landmarks: int = 200, decay: float = 0.7, cost: float = 10.0, rounds: int = 6) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0. Without both labels every text scores their share."""
    y = np.array([label for _, label in sample], np.int64)
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(SIZE, np.float32), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))), decay, 0.0)
    ids: dict[str, int] = {}
    members = [np.array([ids.setdefault(w, len(ids)) for w in sorted(set(_names(segments(pa.array([t])))))], np.int64) for t, _ in sample]
    names = list(ids)
    clean, toxic = (np.bincount(np.concatenate([m for m, k in zip(members, y, strict=True) if k == label]), minlength=len(names)) for label in (0, 1))
    innocent = np.argsort(-clean, kind="stable")[:3_000]
    innocent = innocent[clean[innocent] > 0]
    suspects = np.argsort(np.where(clean > 0, 0, -toxic), kind="stable")[:1_000]
    suspects = suspects[(toxic[suspects] > min(2, toxic[suspects].max() - 1)) & (clean[suspects] == 0)]
    everything, value = _of_names(names), np.zeros(len(names))
    for _ in range(rounds):
        if not len(suspects) or not len(innocent):
            break
        marks = [names[k] for k in (*suspects[: landmarks * 3 // 4], *innocent[: landmarks // 4])]
        train, middle = _of_names([names[k] for k in (*suspects, *innocent)]), _of_names(marks)
        parts, inner = list(subsequences(train, decay)), list(subsequences(middle, decay))
        near, among = np.zeros((len(train.first), len(marks))), np.zeros((len(marks), len(marks)))
        for k, mark in enumerate(marks):
            own = _landmark(mark, decay)
            near[:, k], among[:, k] = word_values(train, parts, own), word_values(middle, inner, own)
        scale, way = np.linalg.eigh((among + among.T) / 2)
        whiten = (way * np.where(scale > 1e-5 * scale.max(), 1 / np.sqrt(np.maximum(scale, 1e-12)), 0)) @ way.T
        w = whiten @ _svm(near @ whiten, np.where(np.arange(len(near)) < len(suspects), 1.0, -1.0), cost)[:-1]
        table = np.zeros(SIZE, np.float32)
        for weight, mark in zip(w, marks, strict=True):
            table += np.float32(weight) * _landmark(mark, decay)
        value = word_values(everything, subsequences(everything, decay), table)
        worst = [(m[np.argmax(value[m])], k) for m, k in zip(members, y, strict=True) if len(m)]
        found, times = np.unique([m for m, k in worst if k and not clean[m]], return_counts=True)
        suspects = found[np.argsort(-times, kind="stable")].astype(np.int64)[:2_000]
        innocent = np.unique(np.concatenate([innocent, [m for m, k in worst if not k]]).astype(np.int64))
        innocent = innocent[np.argsort(-value[innocent], kind="stable")]
    floor, value = float(np.median(value)), disguised_values(everything, decay, table)
    top = np.array([value[m].max() if len(m) else floor for m in members])
    return ToxicityModel(table, *_logistic(top, y), decay, floor)


def with_scores(docs: DataFrame, model: ToxicityModel, name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a score from 0 to 1 in a further column; null and empty texts score as an innocent word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.record_batch([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        parts = [shared.value.scores(c.column("text")) for c in chunks(iter([batch]), limit=CACHED_BYTES)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn(name, score(F.col(text_col).cast("string")))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` texts of either class (``labels`` has doc_id and toxic)."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", rows_per_class))
